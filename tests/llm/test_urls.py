import random
import re

from quotemarket.llm.urls import (
    LOW_VALUE_RULES,
    Rule,
    classify_urls,
    create_rule_table,
    site_rule,
)
from tests.llm.support import assert_extra_columns_preserved, assert_native_plan, table
from tests.support import records

PAGES_SCHEMA = "page_id bigint, url string"


def test_longest_site_rule_takes_precedence_with_pattern_fallback(spark, capsys):
    rules = [
        site_rule("block", "net"),
        site_rule("allow", "example.net", "/en/"),
        *LOW_VALUE_RULES,
        Rule("bad", None),
    ]
    long_path = "/x" * 50_000
    expected = {
        "https://A.Example.NET/en/login?x#y": (
            "a.example.net",
            "/en/login",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net?to=/en/": ("example.net", "", None, "allow"),
        "x://É.org/?u=http://example.net/": ("É.org", "/", None, "allow"),
        f"://example.org{long_path}/cart": (
            "example.org",
            f"{long_path}/cart",
            "shopping cart",
            "block",
        ),
        "http://example.org/cartoon": ("example.org", "/cartoon", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        table(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA),
        create_rule_table(spark, rules),
    )
    actual = records(classified_df)
    assert len(actual) == 2 * len(expected)
    assert all(
        (row["host"], row["path"], row["rule"], row["verdict"]) == expected[row["url"]]
        for row in actual
    )
    assert_extra_columns_preserved(actual)
    assert_native_plan(classified_df, capsys)


def test_host_keywords_match_any_token_of_any_label(spark):
    # These URLs are synthetic.
    expected = {
        "http://m.casino-win.example.com/en/": "gambling",
        "http://casino.example.com/": "gambling",
        "https://Free-BETS.example.com": "gambling",
        "https://example.casino:8080/": "gambling",
        "https://example.poker": "gambling",
        "https://m.ads-track.example.com/": "ad server",
        "https://ads.example.com/": "ad server",
        "https://eu.my_ads_1.example.com?x": "ad server",
        "http://www.spam-farm.example.com/": "spam",
        "http://jo@buy-pills-now.example.com/": "spam",
        "http://roads.example.com/": None,
        "http://adsl-alphabets.example.com/": None,
        "http://example.com/a-casino-story?from=m.ads.example.com": None,
        "http://casino.fan@example.com/": None,
    }
    classified_df = classify_urls(
        table(spark, list(enumerate(expected)), PAGES_SCHEMA),
        create_rule_table(spark, LOW_VALUE_RULES),
    )
    actual = {
        row["url"]: (row["rule"], row["verdict"]) for row in records(classified_df)
    }
    assert actual == {
        url: (rule, "block" if rule else "allow") for url, rule in expected.items()
    }


def matches_url_pattern(pattern: str, url: str) -> bool:
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", pattern
    ).groups()
    wildcard_regexes = {"*": ".*", "^": r"(?:[^A-Za-z0-9_.%-]|\Z)"}
    body_regex = "".join(
        wildcard_regexes.get(character, re.escape(character)) for character in body
    )
    return bool(
        re.search(
            {"": "", "|": "^", "||": r"^([^/?#]*\.)?"}[start_anchor]
            + body_regex
            + (end_anchor and r"\Z"),
            url,
        )
    )


def test_token_index_finds_all_matching_rules(spark, as_if_large):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "7", ".", "/", "/", "?", "=", "\\", "$"]

    def generate_pattern() -> str:
        body = "".join(rng.choices([*fragments, "*", "^"], k=rng.randint(2, 5)))
        return rng.choice(["", "", "|", "||"]) + body + rng.choice(["", "", "|"])

    urls = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(300)]
    pages = [(page_id, f"http://{url}") for page_id, url in enumerate(urls)]
    # Give more selective rules higher priority so that a broad rule cannot mask a missed match on a narrow one.
    rules = [
        Rule(
            f"rule {i}",
            pattern,
            rng.choice(["allow", "block"]),
            -sum(matches_url_pattern(pattern, url) for url in urls),
        )
        for i, pattern in enumerate(generate_pattern() for _ in range(150))
    ]
    actual = records(
        classify_urls(
            table(spark, pages, PAGES_SCHEMA),
            create_rule_table(spark, rules + rules[:9]),
        )
    )
    for row in actual:
        matching_rules = [
            rule
            for rule in rules
            if matches_url_pattern(rule.pattern, row["url"].removeprefix("http://"))
        ]
        best_match = max(
            (
                (rule.priority, len(rule.pattern), rule.verdict, rule.name)
                for rule in matching_rules
            ),
            default=None,
        )
        assert (row["verdict"], row["rule"]) == (
            best_match[2:] if best_match else ("allow", None)
        )
    assert len({row["rule"] for row in actual}) > 20


def test_handles_empty_pages_or_rules(spark):
    assert (
        records(
            classify_urls(
                table(spark, [], PAGES_SCHEMA),
                create_rule_table(spark, LOW_VALUE_RULES),
            )
        )
        == []
    )
    [row] = records(
        classify_urls(
            table(spark, [(1, "http://example.org/")], PAGES_SCHEMA),
            create_rule_table(spark, []),
            "block",
        )
    )
    assert (row["rule"], row["verdict"]) == (None, "block")
