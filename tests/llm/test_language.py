import random
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, struct

from quotemarket.llm import language
from quotemarket.llm.language import (
    TrainingConfig,
    drop_unidentified,
    identify_language,
    train_language_model,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    generate_random_words,
    table,
)
from tests.support import records

# Synthetic languages that share most of their letters.
LETTERS_BY_LANGUAGE = {"aa": "aaeeinnrsstu", "bb": "aeiilnoorstt", "cc": "aeeillnrsuuß"}


def generate_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(generate_random_words(rng, num_words, LETTERS_BY_LANGUAGE[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["aa"] * 300 + ["bb"] * 80 + ["cc"] * 40
    rows = [(generate_text(rng, lang, 60), lang) for lang in langs]
    rows += [rows[0]] * 200 + [
        (None, "dd"),
        ("12 34", "dd"),
        (generate_text(rng, "aa", 60), None),
        (rows[1][0], "bb"),
    ]
    return train_language_model(
        table(spark, rows, "text string, lang string"),
        TrainingConfig(max_rows=200, hash_bits=15),
    )


def test_identifies_language_of_unseen_texts(model):
    rng = random.Random(2)
    assert model.languages == ("aa", "bb", "cc")
    preds = [
        (lang, model.guess(generate_text(rng, lang, 30), 0.6))
        for lang in LETTERS_BY_LANGUAGE
        for _ in range(100)
    ]
    assert (
        np.mean([pred.lang_pred == lang and not pred.rejected for lang, pred in preds])
        >= 0.98
    )


def test_scores_are_calibrated_on_short_texts(model):
    rng = random.Random(3)
    preds = [
        (lang, model.guess(generate_text(rng, lang, rng.randint(1, 3)), 0.6))
        for lang in [*LETTERS_BY_LANGUAGE] * 400
    ]
    correct, scores, rejected = np.array(
        [(pred.lang_pred == lang, pred.score, pred.rejected) for lang, pred in preds]
    ).T
    assert abs(correct.mean() - scores.mean()) < 0.1
    assert correct[rejected == 1].mean() < correct[rejected == 0].mean() - 0.15


def test_prediction_is_softmax_of_mean_subword_embedding(model):
    padded, vectors = " süße rast in no ", []
    for ngram in (
        padded[start : start + size]
        for size in range(1, 5)
        for start in range(len(padded) - size + 1)
    ):
        if ngram != " ":
            hashed = reduce(
                lambda acc, char: (acc ^ ord(char)) * 0x9E3779B1 % 2**32, ngram, 0
            )
            vectors.append(model.embeddings[hashed * len(model.embeddings) >> 32])
    logits = (
        np.mean(vectors, axis=0)
        @ model.output
        * model.sharpness
        * len(vectors)
        / (len(vectors) + model.damping)
    )
    probs = np.exp(logits) / np.exp(logits).sum()
    pred = model.guess("Süße  RAST, in 12 no!", 0.6)
    assert (pred.lang_pred, pred.score) == (
        model.languages[probs.argmax()],
        pytest.approx(probs.max(), rel=1e-4),
    )


def test_tie_resolves_to_first_language(model):
    uniform_model = replace(model, output=np.zeros_like(model.output))
    assert uniform_model.guess("any text", 0.6) == ("aa", pytest.approx(1 / 3), True)


def test_long_text_is_not_truncated(model, monkeypatch):
    rng = random.Random(4)
    text = f"{generate_text(rng, 'aa', 15_000)} {generate_text(rng, 'bb', 60_000)}"
    assert model.guess(text, 0.6).lang_pred == "bb"
    expected_logits, count = model.logits(text)
    monkeypatch.setattr(language, "_CHARS_PER_STEP", 999)
    assert model.logits(text) == (pytest.approx(expected_logits, abs=0.01), count)


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    rng = random.Random(5)
    known_text = generate_text(rng, "cc", 50)
    cyrillic_text = " ".join(generate_random_words(rng, 50, "абвгдежзиклмнопрстуф"))
    docs = table(
        spark,
        [
            (1, known_text),
            (1, known_text),
            (None, known_text),
            (2, None),
            (3, ""),
            (4, "12 _ ²!"),
            (5, cyrillic_text),
        ],
    )
    labeled_rows = records(identify_language(docs, model))
    assert {row["doc_id"] for row in labeled_rows if row["lang_pred"] == "und"} == {
        2,
        3,
        4,
    }
    assert {row["doc_id"] for row in labeled_rows if row["rejected"]} == {2, 3, 4, 5}
    filtered_rows = records(drop_unidentified(docs, model))
    assert [row["text"] for row in filtered_rows] == [known_text] * 3
    assert_extra_columns_preserved(labeled_rows + filtered_rows)


def test_empty_model_predicts_undetermined_without_rejecting(spark):
    empty_df = table(spark, [], "text string, lang string")
    model = train_language_model(empty_df)
    assert model.guess("some words", 0.6) == ("und", 0.0, False)
    assert records(identify_language(empty_df, model)) == []


def test_drop_unidentified_uses_small_arrow_batches_and_preserves_session_config(
    spark, model, monkeypatch
):
    def reject_large_batches(*_):
        too_large = arrow_udf(
            lambda texts: pa.array([texts.nbytes > 4 * 2**20] * len(texts)), "boolean"
        )
        return struct(too_large("text").alias("rejected"))

    monkeypatch.setattr(language, "_guess", reject_large_batches)
    docs = spark.range(1000, numPartitions=1).selectExpr(
        "concat(id, repeat('word ', 2000)) as text"
    )
    assert drop_unidentified(docs, model).count() == 1000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
