"""Language identification from averaged subword embeddings, with calibrated rejection.

A text's character n-grams are hashed to rows of an embedding table. Their average goes through a linear softmax layer
(Joulin et al., "Bag of Tricks for Efficient Text Classification"). Both are trained by stochastic gradient descent on a
bounded sample. Inference runs on full texts within each partition, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from quotemarket.functions.numbers import deterministic_uniform
from quotemarket.llm.frames import filter_by_keys, unique_column_name
from quotemarket.operators.bounded import checkpoint_join_side
from quotemarket.sources.workspace import checkpoint, small_batches

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_HAS_LETTER = regex.compile(_LETTER)
# Single spaces between words are not matched, which avoids most replacements.
_WORD_SEPARATOR = regex.compile(r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]")
_MAX_NGRAM_SIZE = 4
_CHARS_PER_STEP = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_rows`` distinct, untruncated texts and ``max_bytes`` in total.

    Sampling is balanced across languages, so rare ones are represented as well as possible. Every
    ``calibrate_every``-th text of each language is held out for confidence calibration.
    """

    max_rows: int = 2000
    max_bytes: int = 32 * 2**20
    calibrate_every: int = 5
    hash_bits: int = 17
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 0.5
    seed: int = 0


class LanguagePrediction(NamedTuple):
    lang_pred: str
    score: float
    rejected: bool


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A linear language classifier over averaged n-gram embeddings.

    An average over few n-grams is noisy, so logits are scaled by ``sharpness * n / (n + damping)`` for ``n`` n-grams.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    damping: float = 0.0

    def logits(self, text: str) -> tuple[np.ndarray, int]:
        """Return the uncalibrated logits and the n-gram count of a text."""
        embedding_sum = np.zeros(self.embeddings.shape[1])
        ngram_count = 0
        for subword_ids in _iter_subword_ids(text, len(self.embeddings)):
            embedding_sum += np.ones(
                len(subword_ids), np.float32
            ) @ self.embeddings.take(subword_ids, axis=0)
            ngram_count += len(subword_ids)
        return embedding_sum / ngram_count @ self.output, ngram_count

    def guess(self, text: str | None, min_confidence: float) -> LanguagePrediction:
        if not text or not _HAS_LETTER.search(text):
            return LanguagePrediction(UNDETERMINED, 0.0, True)
        if not self.languages:
            return LanguagePrediction(UNDETERMINED, 0.0, False)
        logits, ngram_count = self.logits(text)
        probs = _softmax(
            logits * self.sharpness * ngram_count / (ngram_count + self.damping)
        )
        return LanguagePrediction(
            self.languages[probs.argmax()],
            float(probs.max()),
            bool(probs.max() < min_confidence),
        )


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping duplicates, null labels and texts without letters."""
    sample = _sample_training_texts(docs, config)
    languages = tuple(sorted({language for language, _ in sample}))
    train_set, holdout_set = [], []
    for label, (_, group) in enumerate(groupby(sample, key=itemgetter(0))):
        for position, (_, text) in enumerate(group, start=1):
            (train_set if position % config.calibrate_every else holdout_set).append(
                (label, text)
            )
    rng = np.random.default_rng(config.seed)
    return _calibrate(_fit(train_set, languages, config, rng), holdout_set, rng)


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Add the most likely language ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag.

    A text is rejected if its score is below ``min_confidence``. Null texts and texts without letters are labelled
    ``und`` with score 0 and rejected. A model trained on no data labels every text ``und`` but does not reject those
    with letters. Ties are broken by language name. Only ``text`` is read, so ids may be null or duplicated.
    Texts are never truncated, and empty input returns no rows.
    """
    temp_col = unique_column_name(docs, "_guess")
    predictions = docs.withColumn(temp_col, _guess(model, min_confidence))
    return predictions.withColumns(
        {field: col(temp_col)[field] for field in LanguagePrediction._fields}
    ).drop(temp_col)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.6
) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects, leaving the rest unchanged.

    Texts are classified eagerly in small batches, and rejected ones are tracked by their 64-bit hashes.
    """
    text_hash = xxhash64("text")
    rejected_hashes = (
        docs.where(_guess(model, min_confidence)["rejected"])
        .select(text_hash)
        .distinct()
    )
    with small_batches(docs.sparkSession):
        return filter_by_keys(docs, text_hash, rejected_hashes, "left_anti")


def _guess(model: LanguageModel, min_confidence: float) -> Column:
    prediction_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.guess(text.as_py(), min_confidence) for text in texts],
            prediction_type,
        )

    return predict_language("text")


def _iter_subword_ids(text: str, num_buckets: int) -> Iterator[np.ndarray]:
    """Yield chunks of embedding indices for all character 1- to 4-grams of the lower-cased, space-padded words."""
    normalised = _WORD_SEPARATOR.sub(" ", f" {text.lower()} ")
    for start in range(0, len(normalised), _CHARS_PER_STEP):
        chunk = normalised[start : start + _CHARS_PER_STEP + _MAX_NGRAM_SIZE - 1]
        codes = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        hashes = [codes * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_SIZE):
            hashes.append((hashes[-1][:-1] ^ codes[offset:]) * _HASH_MULTIPLIER)
        unigrams, *longer = (ngrams[:_CHARS_PER_STEP] for ngrams in hashes)
        # Skip the space unigram: it occurs in every language and would make the model overconfident on unseen scripts.
        yield np.concatenate(
            [unigrams[codes[:_CHARS_PER_STEP] != ord(" ")], *longer]
        ) >> (33 - num_buckets.bit_length())


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_training_texts(
    docs: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Return a balanced sample of (language, text) pairs, sorted by language.

    Sampling runs on hashes, so only the selected texts are shuffled. A uniform random value times the language's text
    count approximates a text's rank within that language. Taking the lowest ranks overall samples the languages
    roughly round-robin, without ranking a whole language in one task.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    labelled = labelled.select("lang", xxhash64("lang", "text").alias("hash"), "text")
    text_sizes = checkpoint(
        labelled.select("lang", "hash", octet_length("text").alias("bytes")).distinct()
    )
    with_counts = text_sizes.join(
        checkpoint_join_side(text_sizes.groupBy("lang").count()), "lang"
    )
    approx_rank = deterministic_uniform(f"languages:{config.seed}", "hash") * (
        col("count") - 1
    )
    rows = sorted(
        with_counts.orderBy(approx_rank, "hash").limit(config.max_rows).collect(),
        key=lambda row: row.bytes,
    )
    cumulative_bytes = accumulate(row.bytes for row in rows)
    hashes = [
        f"{row.hash}L"
        for row, total in zip(rows, cumulative_bytes, strict=True)
        if total <= config.max_bytes
    ]
    sample = labelled.where(f"hash in ({', '.join(hashes) or 'null'})").distinct()
    return [(row.lang, row.text) for row in sorted(sample.collect())]


def _fit(
    examples: Sequence[tuple[int, str]],
    languages: tuple[str, ...],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimise cross-entropy with plain SGD. Embeddings are zero-initialised, so unseen n-grams favour no language."""
    embeddings = np.zeros((2**config.hash_bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)
    ngram_bags = []
    for label, text in examples:
        ids, counts = np.unique(
            np.concatenate(list(_iter_subword_ids(text, len(embeddings)))),
            return_counts=True,
        )
        ngram_bags.append((label, ids, (counts / counts.sum()).astype(np.float32)))

    example_order = [
        index
        for _ in range(config.epochs)
        for index in rng.permutation(len(ngram_bags))
    ]
    for step, index in enumerate(example_order):
        label, ids, frequencies = ngram_bags[index]
        vectors = embeddings.take(ids, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ output_weights)
        error[label] -= 1
        error *= config.learning_rate * (1 - step / len(example_order))
        # Divide by the squared norm of the frequencies so the mean embedding's step is independent of the n-gram count.
        embeddings[ids] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(mean_embedding, error) / (
            1 + mean_embedding @ mean_embedding
        )
    return LanguageModel(languages, embeddings, output_weights)


def _calibrate(
    model: LanguageModel,
    holdout_set: Sequence[tuple[int, str]],
    rng: np.random.Generator,
) -> LanguageModel:
    """Return the model with the logit scaling that minimises the Brier score on held-out texts.

    Long texts are rarely misclassified and reveal little about uncertainty, so a short excerpt of each is also scored.
    Unlike log loss, the Brier score is not dominated by a few mislabelled texts.
    """
    examples = list(holdout_set)
    for label, text in holdout_set:
        start = rng.integers(len(text))
        examples.append((label, text[start : start + 2 ** rng.integers(2, 8)]))
    examples = [
        (label, *model.logits(text))
        for label, text in examples
        if _HAS_LETTER.search(text)
    ]
    if not examples:
        return model
    labels, logits, counts = map(np.array, zip(*examples, strict=True))
    one_hot_labels = np.eye(len(model.languages))[labels]

    def brier_score(scaling: tuple[float, float]) -> float:
        sharpness, damping = scaling
        return np.square(
            _softmax(logits * (sharpness * counts / (counts + damping))[:, None])
            - one_hot_labels
        ).sum()

    sharpness, damping = min(
        product(np.geomspace(0.25, 4, 17), (0, 10, 30, 100, 300)), key=brier_score
    )
    return replace(model, sharpness=float(sharpness), damping=float(damping))
