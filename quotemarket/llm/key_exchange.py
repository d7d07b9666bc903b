"""Multi-hop shuffle for finding keys shared by multiple members when nearly all keys are unique.

Keys are shuffled in compact packets that omit the bits implied by the shard and delta-encode the member ids.
A batch is split into at most ``FAN_OUT`` packets. If there are more shards than that, routing takes extra hops, each
of which resolves one digit of the shard id. This keeps packets large regardless of corpus size.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from quotemarket.sources.workspace import Materializer, checkpoint

KEYS_PER_SHARD = 1_000_000
FAN_OUT = 256
# Buckets with more members than this are large. A batch sends the shard only enough members to detect that.
LARGE_BUCKET = 1024

_PACKET_SCHEMA = "node bigint, surplus boolean, base bigint, shards binary, keys binary, steps binary, leaps binary"
_BUNDLE_SCHEMA = "kind string, member array<bigint>, bucket array<bigint>, active array<boolean>, key array<bigint>"
_MEMBERSHIP_SCHEMA = "member bigint, bucket bigint, active boolean"
_BUNDLE_ROWS = 2**14
# Escape byte for deltas outside 0-254, which are stored in full in the ``leaps`` column.
_DELTA_ESCAPE = 255
# Small enough for a sort to fit in one core's CPU cache.
_ENTRIES_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


class KeyBatch(NamedTuple):
    """Parallel arrays of uniformly distributed int64 key hashes, their member ids, and their active flags."""

    hashes: np.ndarray
    members: np.ndarray
    active: np.ndarray


KeyExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[KeyBatch]]


@dataclass(frozen=True)
class ShuffleNetwork:
    """A routing network of ``fan_out ** hops`` nodes. After the last hop, each node corresponds to one shard.

    An *entry* is an int64 that packs the shard id (upper 32 bits), 31 hash bits, and a low bit that is 0 if active.
    """

    fan_out: int
    hops: int

    @classmethod
    def spanning(cls, shards: int) -> Self:
        hops = max(math.ceil(math.log(shards, FAN_OUT)), 1)
        return cls(min(math.ceil(shards ** (1 / hops)), FAN_OUT), hops)

    def entries(self, keys: KeyBatch) -> np.ndarray:
        high_bits = keys.hashes >> 32 & 0xFFFFFFFF
        return (
            high_bits * self.fan_out**self.hops & -(2**32)
            | (keys.hashes ^ high_bits) & 0xFFFFFFFE
            | ~keys.active
        )

    def post(self, entries: np.ndarray, members: np.ndarray) -> pa.Table:
        """Split a new batch into first-hop packets. The source node is chosen by hashing the leading member ids."""
        return self._sent(
            0,
            xxh3_64_intdigest(members[:99].tobytes()) % self.fan_out**self.hops,
            entries,
            members,
        )

    def forward(self, hop: int, pieces: pa.Table) -> pa.Table:
        """Repartition the packets received by a node for the next hop. Overflow packets pass through unchanged."""
        overflow, regular = (
            pieces.filter(pieces["surplus"].to_numpy() == flag)
            for flag in (True, False)
        )
        forwarded = (
            [self._sent(hop, regular["node"][0].as_py(), *_unpack_packets(regular))]
            if len(regular)
            else []
        )
        return pa.concat_tables([overflow, *forwarded])

    def _sent(
        self, hop: int, node: int, entries: np.ndarray, members: np.ndarray
    ) -> pa.Table:
        stride = self.fan_out ** (self.hops - hop - 1)
        packets = []
        if len(overflow := _find_overflow_indices(entries)):
            packets.append(
                {
                    "node": node,
                    "surplus": True,
                    **_packed(entries[overflow], members[overflow]),
                }
            )
            entries = np.delete(entries, overflow)
            members = np.delete(members, overflow)
        chunks_by_digit = defaultdict(list)
        for start in range(0, len(entries), _ENTRIES_PER_BATCH):
            data = np.array(
                [
                    entries[start : start + _ENTRIES_PER_BATCH],
                    members[start : start + _ENTRIES_PER_BATCH],
                ]
            )
            shards = data[0] >> 32 if stride == 1 else data[0] // (stride << 32)
            digits = shards.astype(np.uint8) - np.uint8(
                node // stride // self.fan_out * self.fan_out % 256
            )
            order = np.argsort(digits, kind="stable")
            bounds = (
                digits.take(order)
                .searchsorted(np.arange(self.fan_out, dtype=np.uint8), "right")
                .tolist()
            )
            data = data.take(order, axis=1, mode="clip")
            for digit, (first, end) in enumerate(pairwise([0, *bounds])):
                if first < end:
                    chunks_by_digit[digit].append(data[:, first:end])
        for digit, data in chunks_by_digit.items():
            target = node + (digit - node // stride % self.fan_out) * stride
            packets.append(
                {
                    "node": target,
                    "surplus": False,
                    **_packed(*np.concatenate(data, axis=1)),
                }
            )
        return pa.Table.from_pylist(packets)


def shuffle_keys(
    rows: DataFrame, keys_of: KeyExtractor, expected_keys: int
) -> GroupedData:
    """Shuffle all keys into packets grouped by shard, for ``decode_shard``. ``expected_keys`` only sizes the shards."""
    network = _build_network(rows, expected_keys)
    return _route_to_shards(
        network,
        rows.mapInArrow(partial(_encode_packets, network, keys_of), _PACKET_SCHEMA),
    )


def shuffle_keys_twice(
    rows: DataFrame,
    keys_of: KeyExtractor,
    expected_keys: int,
    rekey: Callable[[pa.Table], KeyBatch],
) -> GroupedData:
    """Run ``shuffle_keys``, then shuffle the new keys that ``rekey`` derives from each shard's packets.

    Decoding and re-encoding share one UDF. With two, every core would keep two Python workers and their memory.
    """
    network = _build_network(rows, expected_keys)

    def rekey_shard(pieces: pa.Table) -> pa.Table:
        keys = rekey(pieces)
        return network.post(network.entries(keys), keys.members)

    return _route_to_shards(
        network,
        shuffle_keys(rows, keys_of, expected_keys).applyInArrow(
            rekey_shard, _PACKET_SCHEMA
        ),
    )


def _build_network(rows: DataFrame, expected_keys: int) -> ShuffleNetwork:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return ShuffleNetwork.spanning(
        max(math.ceil(expected_keys / KEYS_PER_SHARD), parallelism)
    )


def _route_to_shards(network: ShuffleNetwork, pieces: DataFrame) -> GroupedData:
    for hop in range(1, network.hops):
        pieces = pieces.groupBy("node").applyInArrow(
            _make_forwarder(network, hop), _PACKET_SCHEMA
        )
    return pieces.groupBy("node")


def decode_shard(pieces: pa.Table) -> pa.Table:
    """Return ``member``, ``bucket``, ``active`` and ``key`` for each shard entry shared with an active member.

    ``key`` is only set for members of large buckets. Overflow entries have a null ``bucket``, resolved later by key.
    """
    (entries, members), regular = (
        _unpack_packets(pieces.filter(pieces["surplus"].to_numpy() == flag))
        for flag in (True, False)
    )
    matched = _match_entries(*regular)
    overflow_columns = [
        members,
        pa.nulls(len(members), pa.int64()),
        entries & 1 == 0,
        entries >> 1,
    ]
    return pa.concat_tables([matched, pa.table(overflow_columns, matched.column_names)])


def decode_members(pieces: pa.Table) -> np.ndarray:
    """Return the member id of every entry in a shard, whether or not its key is shared."""
    return _unpack_packets(pieces)[1]


def find_shared_buckets(
    rows: DataFrame,
    keys_of: KeyExtractor,
    expected_keys: int,
    materialize: Materializer = checkpoint,
) -> DataFrame:
    """Return ``member``, ``bucket``, ``active`` and ``large`` for each key shared with an active member.

    The result may contain duplicate rows. Small buckets with the same members get the same id, and a large bucket
    takes the id of one of its smallest members. Truncated keys can collide, which may add a pair but never loses one.
    ``expected_keys`` only sizes the shards. Consecutive member ids compress best in the shuffle. The disk space used
    by the shuffled keys is released before this returns.
    """
    bundles = shuffle_keys(rows, keys_of, expected_keys).applyInArrow(
        _bundle_shard, _BUNDLE_SCHEMA
    )
    bundles = materialize(bundles.withColumn("bundle", monotonically_increasing_id()))
    kind = col("kind")
    resolved = bundles.where(kind.isin("small", "large"))
    resolved = resolved.select(
        inline(arrays_zip("member", "bucket", "active")),
        (kind == "large").alias("large"),
    )
    if (overflow := bundles.where(kind == "surplus")).isEmpty():
        return resolved
    lookup = bundles.where(kind == "names").select(inline(arrays_zip("key", "bucket")))
    return resolved.union(
        materialize(_resolve_overflow_memberships(overflow, lookup)).withColumn(
            "large", lit(True)
        )
    )


def _resolve_overflow_memberships(surplus: DataFrame, names: DataFrame) -> DataFrame:
    """Assign overflow entries to buckets, looking up each distinct key once per bundle rather than once per member.

    Near duplicates share most of their keys, which usually map to the same bucket, so each member produces a few rows
    rather than one per key.
    """
    matches = surplus.select(
        "bundle", explode(array_distinct("key")).alias("key")
    ).join(names, "key")
    lookups = matches.groupBy("bundle").agg(
        sort_array(collect_list(struct("key", "bucket"))).alias("names")
    )
    return (
        surplus.drop("kind", "bucket")
        .join(lookups, "bundle")
        .mapInArrow(_map_keys_to_buckets, _MEMBERSHIP_SCHEMA)
    )


def _map_keys_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each bundle's keys to bucket ids. Unmatched keys have no active member and are dropped."""
    for batch in batches:
        for members, active, keys, lookup in zip(
            *batch.select(["member", "active", "key", "names"]), strict=True
        ):
            lookup_keys, buckets = lookup.values.flatten()
            buckets = buckets.take(pc.index_in(keys.values, lookup_keys))
            memberships = pa.table(
                {"member": members.values, "bucket": buckets, "active": active.values}
            )
            yield from _drop_duplicates(memberships.drop_null()).to_batches()


def _drop_duplicates(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _encode_packets(
    network: ShuffleNetwork, keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries, members, buffered_count = [], [], 0
    for keys in keys_of(batches):
        entries.append(network.entries(keys))
        members.append(keys.members)
        buffered_count += len(keys.members)
        if buffered_count >= KEYS_PER_SHARD:
            yield from network.post(
                np.concatenate(entries), np.concatenate(members)
            ).to_batches()
            entries, members, buffered_count = [], [], 0
    if buffered_count:
        yield from network.post(
            np.concatenate(entries), np.concatenate(members)
        ).to_batches()


def _make_forwarder(
    network: ShuffleNetwork, hop: int
) -> Callable[[pa.Table], pa.Table]:
    return lambda pieces: network.forward(hop, pieces)


def _find_overflow_indices(entries: np.ndarray) -> np.ndarray:
    """Return the indices of entries beyond those needed to detect a large bucket. Active entries are kept first."""
    hash_bins = entries.astype(np.uint16) >> 1
    limit = LARGE_BUCKET + 1
    exceeds_limit = np.bincount(hash_bins) > limit
    indices = np.flatnonzero(exceeds_limit[hash_bins] if exceeds_limit.any() else ())
    indices = indices[np.argsort(entries[indices], kind="stable")]
    keys = entries[indices] >> 1
    return indices[limit:][keys[limit:] == keys[:-limit]]


def _packed(entries: np.ndarray, members: np.ndarray) -> dict:
    """Encode a packet's payload. Shard ids are stored as offsets from a base, or omitted if they are all equal."""
    base = int(entries.min()) >> 32
    max_offset = (int(entries.max()) >> 32) - base
    shards = (
        ((entries >> 32) - base).astype(np.min_scalar_type(max_offset)).tobytes()
        if max_offset
        else b""
    )
    deltas = np.ediff1d(members, to_begin=members[0])
    codes = np.minimum(deltas.view(np.uint64), _DELTA_ESCAPE).astype(np.uint8)
    keys = entries.astype(np.uint32).tobytes()
    compressed = pa.compress(codes, "zstd", asbytes=True)
    return {
        "base": base,
        "shards": shards,
        "keys": keys,
        "steps": compressed,
        "leaps": deltas[codes == _DELTA_ESCAPE].tobytes(),
    }


def _unpack_packets(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    entries = [np.empty(0, np.int64)]
    members = [np.empty(0, np.int64)]
    for packet in pieces.to_pylist():
        keys = np.frombuffer(packet["keys"], np.uint32)
        shards = np.int64(packet["base"])
        if packet["shards"]:
            shards = shards + np.frombuffer(
                packet["shards"], f"u{len(packet['shards']) // len(keys)}"
            )
        entries.append(shards << 32 | keys)
        codes = np.frombuffer(
            pa.decompress(packet["steps"], len(keys), "zstd"), np.uint8
        )
        deltas = codes.astype(np.int64)
        deltas[codes == _DELTA_ESCAPE] = np.frombuffer(packet["leaps"], np.int64)
        members.append(deltas.cumsum())
    return np.concatenate(entries), np.concatenate(members)


def _bundle_shard(pieces: pa.Table) -> pa.Table:
    """Decode a shard into a few rows of arrays, which are much faster to write and read than one row per entry.

    ``kind`` is 'small' or 'large' for bucket memberships, 'names' for the key-to-bucket lookup of large buckets, or
    'surplus' for overflow entries, which are sorted by member. Arrays that a kind does not use are empty.
    """
    decoded = decode_shard(pieces)
    keyed = decoded.filter(decoded["key"].is_valid())
    large = keyed.drop_null()
    tables_by_kind = {
        "small": decoded.drop_columns("key").filter(decoded["key"].is_null()),
        "large": _drop_duplicates(large.drop_columns("key")),
        "names": _drop_duplicates(large.select(["bucket", "key"])),
        "surplus": keyed.drop_columns("bucket")
        .filter(keyed["bucket"].is_null())
        .sort_by("member"),
    }
    bundles = []
    for kind, table in tables_by_kind.items():
        offsets = np.append(np.arange(0, len(table), _BUNDLE_ROWS), len(table)).astype(
            np.int32
        )
        columns = {
            field.name: pa.array([[]] * (len(offsets) - 1), pa.list_(field.type))
            for field in decoded.schema
        }
        columns |= {
            name: pa.ListArray.from_arrays(offsets, table[name].combine_chunks())
            for name in table.column_names
        }
        bundles.append(pa.table({"kind": pa.repeat(kind, len(offsets) - 1), **columns}))
    return pa.concat_tables(bundles)


def _match_entries(entries: np.ndarray, members: np.ndarray) -> pa.Table:
    sort_keys = entries.view(np.uint64) << 32
    sort_keys |= np.arange(len(entries), dtype=np.uint32)
    sort_keys.sort()
    matches_previous = np.zeros(len(sort_keys) + 1, bool)
    np.less(sort_keys[1:] ^ sort_keys[:-1], 2**33, out=matches_previous[1:-1])
    indices = sort_keys[matches_previous[1:] | matches_previous[:-1]].astype(np.uint32)
    entries = entries[indices]
    members = members[indices]

    _, starts, group_ids, sizes = np.unique_all(entries >> 1)
    is_large = sizes > LARGE_BUCKET
    is_active = entries & 1 == 0
    hashes = (members + 1) * _HASH_MULTIPLIER
    min_members = np.minimum.reduceat(members, starts)
    max_members = np.maximum.reduceat(members, starts)
    bucket_ids = np.where(
        is_large,
        min_members,
        np.add.reduceat((hashes ^ hashes >> 32) * _HASH_MULTIPLIER, starts),
    )
    columns = [
        members,
        bucket_ids[group_ids],
        is_active,
        pa.array(entries >> 1, mask=~is_large[group_ids]),
    ]
    matched = pa.table(columns, ["member", "bucket", "active", "key"])
    return matched.filter(
        (is_active[starts] & (is_large | (min_members < max_members)))[group_ids]
    )
