"""Allow or block URLs with pattern rules, using only built-in DataFrame functions.

Each rule is indexed by the rarest token that every matching URL must contain. URLs are joined to rules on their tokens,
and only those candidate rules have their regexes evaluated, so the cost barely grows with the number of rules.

Patterns use ad-blocker filter syntax and are matched against the text after ``://``, with the host lowercased:

- a leading ``||`` anchors at the host or any of its parent domains, and a leading ``|`` anchors at the very start;
- a leading ``|||``, an extension to that syntax, matches the rest as a host word delimited by ``.``, ``-`` or ``_``;
- a trailing ``|`` anchors at the end;
- ``*`` matches any text, and ``^`` matches the end or a separator: anything but a letter, a digit or one of ``_-.%``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
)

from quotemarket.llm.frames import join_results, create_literal_table
from quotemarket.llm.words import ascii_lower
from quotemarket.operators.bounded import checkpoint_join_side

# Catch-all token added to every URL. It is the join key for rules that have no literal token.
_ANY = ""


class Rule(NamedTuple):
    """A URL rule whose ``verdict`` is ``allow`` or ``block``. The matching rule with the highest ``priority`` wins."""

    name: str
    pattern: str
    verdict: str = "block"
    priority: int = 0


_HOST_KEYWORDS = {
    "ad server": ("ads", "adserver", "adservice", "adtrack"),
    "gambling": ("casino", "casinos", "bets", "betting", "gambling", "poker"),
    "spam": ("spam", "pills", "viagra"),
}

# Pages with no useful training text: account and checkout pages, listings, downloads, ads, gambling and spam.
LOW_VALUE_RULES = (
    Rule("login page", "/login^"),
    Rule("login page", "/wp-login.php^"),
    Rule("admin page", "/wp-admin^"),
    Rule("shopping cart", "/cart^"),
    Rule("shopping cart", "/checkout^"),
    Rule("search results", "/search?"),
    Rule("session link", "^sessionid="),
    Rule("comment reply form", "^replytocom="),
    Rule("download", "/*.exe|"),
    Rule("download", "/*.zip|"),
    *(
        Rule(name, f"|||{word}")
        for name, words in _HOST_KEYWORDS.items()
        for word in words
    ),
)


def site_rule(verdict: str, host: str, path: str = "/", priority: int = 1) -> Rule:
    """Build a rule that matches the ``path`` prefix on a host and all of its subdomains."""
    return Rule(host + path, f"||{host}{path or '^'}", verdict, priority)


def create_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame of rules. For large rule sets, prefer reading files with the same schema."""
    return create_literal_table(
        spark, rules, "name string, pattern string, verdict string, priority int"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the name of the best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, and the path from there to ``?``, ``#`` or
    the end. A URL that is null or lacks ``://`` has an empty host and path and matches no rule. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Priority ties are broken by longest pattern, then ``block`` over
    ``allow``, then the name that sorts last. Rules with a null pattern or verdict are ignored. Duplicate rows get the
    same result. URLs are matched in full regardless of length, and empty input returns no rows.
    """
    url = col("url")
    urls = pages.where(url.contains("://")).select(
        url.alias("key"),
        concat(_extract_host(url), _extract_after_host(url)).alias("subject"),
    )
    tokens = array_distinct(
        regexp_extract_all(ascii_lower(col("subject")), lit("[a-z0-9]+"), 0)
    )
    url_tokens = urls.withColumn("token", explode(array_append(tokens, _ANY)))

    candidates = url_tokens.join(
        checkpoint_join_side(_build_rule_index(rules, url_tokens)), "token"
    )
    matches = candidates.where(regexp_like("subject", col("regex")))
    best_matches = matches.groupBy("key").agg(F.max("rule").alias("rule"))

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "host": _extract_host(url),
            "path": regexp_extract(_extract_after_host(url), "^[^?#]*", 0),
            "rule": result["rule"]["name"],
            "verdict": coalesce(result["rule"]["verdict"], lit(default)),
        }

    return join_results(pages, url, best_matches, build_output_columns)


def _extract_host(url: Column) -> Column:
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def _extract_after_host(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), "(?s)://[^/?#]*(.*)", 1)


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``regex`` and its most selective ``token``, the one found in the fewest URLs."""
    rule = struct(
        "priority", length("pattern").alias("length"), "verdict", "name", "pattern"
    )
    rule_tokens = rules.dropna(subset=["pattern", "verdict"]).select(
        rule.alias("rule"),
        explode_outer(_extract_literal_tokens(col("pattern"))).alias("token"),
    )
    rule_tokens = rule_tokens.fillna({"token": _ANY})
    distinct_tokens = checkpoint_join_side(rule_tokens.select("token").distinct())
    url_counts = (
        url_tokens.join(distinct_tokens, "token", "left_semi")
        .groupBy("token")
        .agg(count("*").alias("urls"))
    )
    frequency_order = struct(coalesce("urls", lit(0)), "token")
    rule_token_counts = rule_tokens.join(
        checkpoint_join_side(url_counts), "token", "left"
    )
    rarest_tokens = rule_token_counts.groupBy("rule").agg(
        min_by("token", frequency_order).alias("token")
    )
    return rarest_tokens.withColumn("regex", _pattern_to_regex(col("rule.pattern")))


def _extract_literal_tokens(pattern: Column) -> Column:
    """Extract the alphanumeric tokens that every matching URL must contain as whole tokens.

    Tokens next to a wildcard or an unanchored end are skipped because they could match part of a longer URL token.
    """
    padded = concat(lit("*"), ascii_lower(pattern), lit("*"))
    return regexp_extract_all(padded, lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0)


def _pattern_to_regex(pattern: Column) -> Column:
    """Convert a rule pattern to a regex by escaping all punctuation, then translating anchors and wildcards."""
    replacements = {
        r"(?s)^\\\|\\\|\\\|(.+)": r"\\A(?:[^/?#]*@)?+(?:[^/?#]*[._-])?$1(?![^._:/?#-])",
        r"^\\\|\\\|": r"\\A(?:[^/?#]*\\.)?",
        r"^\\\|": r"\\A",
        r"\\\|\z": r"\\z",
        r"(?:\\\*)+": r"(?s:.*)",
        r"\\\^": r"(?:[^\\w.%-]|\\z)",
    }
    regex = regexp_replace(pattern, r"\p{Punct}", r"\\$0")
    for escaped, replacement in replacements.items():
        regex = regexp_replace(regex, escaped, replacement)
    return regex
