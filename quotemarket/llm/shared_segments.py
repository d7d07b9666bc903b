"""Find the buckets where a segment of one line matches a probe from another."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemarket.llm.key_exchange import KeyBatch, find_shared_buckets
from quotemarket.sources.workspace import Materializer, checkpoint

_CHARS_PER_KEY = 3
# Characters per batch, chosen so that the intermediate arrays fit in the CPU cache.
_RUN_CHARS = 2**15

KeyExtractor = Callable[[Sequence[str]], Sequence[KeyBatch]]


def shared_segments(
    lines: DataFrame,
    keys_of: KeyExtractor,
    total_chars: int,
    materializer: Materializer = checkpoint,
) -> DataFrame:
    """Run ``find_shared_buckets`` on ``member`` and ``text`` rows. Fastest when partitions are sorted by text length.

    ``keys_of`` takes equal-length texts and returns their keys, using each text's zero-based index as the member.
    ``total_chars`` is only used to size the shards.
    """
    return find_shared_buckets(
        lines.select("member", "text"),
        partial(_extract_keys, keys_of),
        total_chars // _CHARS_PER_KEY,
        materializer,
    )


def batch_by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Sequence[str]]]:
    """Yield ``member`` ids and texts in small batches of consecutive, equal-length lines."""
    for batch in batches:
        members = batch["member"].to_numpy()
        for length, group in groupby(batch["text"].to_numpy(zero_copy_only=False), len):
            for texts in batched(group, _RUN_CHARS // (length + 1) + 1):
                yield members[: len(texts)], texts
                members = members[len(texts) :]


def _extract_keys(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[KeyBatch]:
    for members, texts in batch_by_length(batches):
        yield from (
            KeyBatch(hashes, members[indices], active)
            for hashes, indices, active in keys_of(texts)
        )
