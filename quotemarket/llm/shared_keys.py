"""Find texts that share keys with other texts, when almost all keys are unique.

A similarity join would spend most of its shuffle on keys that match nothing. This prefilter shuffles keys in packed
batches through the key exchange, so only texts that share keys reach the full join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemarket.llm.key_exchange import (
    KeyBatch,
    decode_members,
    decode_shard,
    shuffle_keys_twice,
)

# Distributes keys across all shards even if they cover only part of the hash space.
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)
_BYTES_PER_BATCH = 2**18


def count_shared_keys(texts: DataFrame, expected_keys: int) -> DataFrame:
    """Return each ``owner`` that shares keys with another, with an upper bound (``shared``) on its shared key count.

    ``texts`` has the columns ``owner`` (a hash of the text) and ``keys`` (its distinct int64 hash keys as bytes).
    The bound overcounts when a text is duplicated or when two keys in a shard collide on 31 bits.
    ``expected_keys`` is only used to size the shards.
    """
    return (
        compute_partial_counts(texts, expected_keys)
        .groupBy("owner")
        .agg(F.sum("shared").alias("shared"))
    )


def compute_partial_counts(texts: DataFrame, expected_keys: int) -> DataFrame:
    """Compute partial counts that sum to the result of ``count_shared_keys``.

    An owner's keys span many shards. Its shared keys are shuffled back to a single shard so that the row count does not
    grow with the shard count. An owner has multiple rows only if a packed batch held a very large number of its keys.
    """
    grouped_owners = shuffle_keys_twice(
        texts.select("owner", "keys"),
        _extract_keys,
        expected_keys,
        _get_shared_key_owners,
    )
    return grouped_owners.applyInArrow(_count_by_owner, "owner bigint, shared bigint")


def _extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyBatch]:
    """Yield each text's keys, deduplicating texts within each input batch."""
    for batch in filter(len, batches):
        owners, first_indices = np.unique(batch["owner"].to_numpy(), return_index=True)
        packed_keys = batch["keys"].take(first_indices).to_numpy(zero_copy_only=False)
        sizes = np.fromiter(map(len, packed_keys), np.int64)
        for chunk in np.split(
            np.arange(len(owners)),
            np.flatnonzero(np.diff(sizes.cumsum() // _BYTES_PER_BATCH)) + 1,
        ):
            hashes = (
                np.frombuffer(b"".join(packed_keys[chunk]), np.int64) * _HASH_MULTIPLIER
            )
            yield KeyBatch(
                hashes,
                owners[chunk].repeat(sizes[chunk] // 8),
                np.ones(len(hashes), bool),
            )


def _get_shared_key_owners(pieces: pa.Table) -> KeyBatch:
    """Return the owner of each shared key in a shard, sorted to minimise shuffle cost."""
    owners = np.sort(decode_shard(pieces)["member"].to_numpy())
    return KeyBatch(owners * _HASH_MULTIPLIER, owners, np.ones(len(owners), bool))


def _count_by_owner(pieces: pa.Table) -> pa.Table:
    return pa.table(list(np.unique_counts(decode_members(pieces))), ["owner", "shared"])
