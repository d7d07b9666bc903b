"""Corpus-wide line deduplication, by exact match or edit distance.

A line that allows k edits is split into k + 1 segments. Any line within k edits contains one of those segments
unchanged, in a narrow position range determined by the two lengths (Li et al., "Pass-Join: A Partition-based Method for
Similarity Joins"). Segments are indexed, and the substrings in that range probe the index. Candidates are filtered with
compact sketches, and only those that pass are shuffled with their text and verified, once. When many lines share a
segment, each is compared with only one block of them, which resolves most near duplicates. The remaining lines are
reindexed by their rarest short segments.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, islice
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    length,
    lit,
    log2,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from quotemarket.llm.edit_distance import (
    within_edit_distance_batch,
    filter_candidate_pairs,
)
from quotemarket.llm.frames import join_results, filter_by_keys, scratch_table
from quotemarket.llm.key_exchange import KeyBatch
from quotemarket.llm.line_sketches import screened
from quotemarket.llm.rare_segments import rare_segment_memberships
from quotemarket.llm.segment_index import ALL_LENGTHS, SegmentIndex, EditTolerance
from quotemarket.llm.shared_segments import shared_segments
from quotemarket.llm.tiles import Tile, Tiling
from quotemarket.operators.bounded import estimated_bytes, checkpoint_join_side
from quotemarket.sources.files import union_snapshots
from quotemarket.sources.workspace import (
    TemporaryCheckpoints,
    checkpoint,
    small_batches,
)

# Index keys for all lines would use more disk than the text itself, so lines are indexed by length in up to MAX_PASSES
# passes, sized by WAVE_CHARS. Only one pass's keys and unfiltered matches are stored at a time.
MAX_PASSES = 8
WAVE_CHARS = 2**28

# Target input size per task. Lines of equal length are indexed together, so each task needs many lines of each length.
TASK_BYTES = 48 * 2**20

# When a segment's lines span more blocks than this, a second index is cheaper than replicating each line to all blocks.
CROWDED_BLOCKS = 8

_MAX_ID = 2**63 - 1
_MAX_TASKS = 2**31 - 1
_WHITESPACE = " \t\n\v\f\r"
_POSITION_COLUMNS = ("doc", "version", "line_no")
_DIGEST_COLUMNS = ["hash", "second_hash"]

# Candidates are buffered for verification until their count, or the characters in their tiles, reach these limits.
_VERIFY_BATCH_LINES = 8192
_VERIFY_BATCH_CHARS = 2**24


def dedupe_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line, even if that line is itself removed.

    Text is split on line feeds, and lines are ordered by ``doc_id``, then line number. Every row is returned, with new
    columns ``exact_repeats`` and ``near_repeats`` listing the zero-based line numbers removed from ``text``. Blank
    lines and null or empty texts are preserved. Null ids sort last, and rows that share an id are ordered by text hash.
    Rows with the same id and text are treated as one document and get the same result. Lines are never truncated for
    comparison, and empty input returns no rows.
    """

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        line_numbers = {
            name: coalesce(duplicates[name], array())
            for name in ("exact_repeats", "near_repeats")
        }
        return {"text": _remove_lines(duplicates), **line_numbers}

    return join_results(
        docs,
        _document_version_key(),
        _find_duplicate_lines(docs, tolerance),
        build_output_columns,
    )


def drop_repeated_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Deduplicate lines like ``dedupe_lines``, but add no columns and drop rows with no non-blank text left."""
    duplicates_df = _find_duplicate_lines(docs, tolerance)
    deduped_df = join_results(
        docs,
        _document_version_key(),
        duplicates_df,
        lambda dups: {"text": _remove_lines(dups)},
    )
    return deduped_df.where(_not_blank())


def _not_blank() -> Column:
    return ltrim("text", lit(_WHITESPACE)) != ""


def _document_version_key() -> Column:
    return struct(
        coalesce("doc_id", lit(_MAX_ID)).alias("doc"), xxhash64("text").alias("version")
    )


def _remove_lines(duplicates: Column) -> Column:
    """Remove the duplicate lines from ``text``. Using a mask instead of list lookups keeps the cost linear."""
    removed = sort_array(
        concat(duplicates["exact_repeats"], duplicates["near_repeats"])
    )
    previous = F.slice(array_prepend(removed, -1), 1, size(removed))
    masks = zip_with(
        previous,
        removed,
        lambda prev, cur: array_append(array_repeat(lit(0), cur - prev - 1), 1),
    )
    retained = zip_with(
        split("text", "\n"),
        flatten(masks),
        lambda line, drop: when(~drop.eqNullSafe(1), line),
    )
    return when(duplicates.isNull(), col("text")).otherwise(concat_ws("\n", retained))


def _find_duplicate_lines(docs: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the line numbers to remove for each document ``key`` that contains duplicates."""
    lines = docs.select(_document_version_key().alias("key"), "text").select(
        "key.*", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    digest_cols = dict(
        zip(_DIGEST_COLUMNS, [xxhash64("text"), xxhash64(lit(1), "text")], strict=True)
    )
    lines = lines.where(_not_blank()).withColumns(digest_cols)
    with small_batches(docs.sparkSession):
        duplicates_df = lines.drop("text").join(
            _find_duplicate_texts(lines, tolerance, _max_partitions(docs)),
            _DIGEST_COLUMNS,
        )
    duplicates_df = duplicates_df.withColumn(
        "exact", struct(*_POSITION_COLUMNS) != col("first")
    )
    return checkpoint_join_side(
        duplicates_df.where("exact or near")
        .groupBy(struct("doc", "version").alias("key"))
        .agg(
            expr(
                "sort_array(collect_set(line_no) filter (where exact)) as exact_repeats"
            ),
            expr(
                "sort_array(collect_set(line_no) filter (where not exact)) as near_repeats"
            ),
        )
    )


def _max_partitions(docs: DataFrame) -> int:
    """Return the partition limit for these documents' lines, as a multiple of the core count."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return min(cores * (estimated_bytes(docs) // (cores * TASK_BYTES) + 1), _MAX_TASKS)


def _find_duplicate_texts(
    lines: DataFrame, tolerance: EditTolerance, num_partitions: int
) -> DataFrame:
    """Return the digest and ``first`` position of each text that repeats or is ``near`` an earlier one."""
    # A single, nearly unique sort key orders lines by length, so the sort rarely has to compare full rows.
    sort_key = shiftleft(length("text").cast("bigint"), 32) + shiftrightunsigned(
        "hash", 32
    )
    counts_df = lines.groupBy(sort_key.alias("rank"), *_DIGEST_COLUMNS, "text").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("first"), count("*").alias("n")
    )
    numbered_df = (
        counts_df.coalesce(num_partitions)
        .sortWithinPartitions("rank")
        .withColumns(
            {
                "member": monotonically_increasing_id(),
                "length": shiftright("rank", 32).cast("int"),
            }
        )
    )
    with scratch_table(
        numbered_df.drop("rank"), "distinct-lines", "zstd"
    ) as distinct_df:
        near_dups_df = _find_near_duplicates(
            distinct_df.where(col("length") >= tolerance.chars_per_edit),
            tolerance,
            num_partitions,
        )
        flagged_df = distinct_df.join(
            checkpoint_join_side(near_dups_df.distinct().withColumn("near", lit(True))),
            "member",
            "left",
        )
        return checkpoint_join_side(
            flagged_df.where("n > 1 or near").select(*_DIGEST_COLUMNS, "first", "near")
        )


def _find_near_duplicates(
    lines: DataFrame, tolerance: EditTolerance, num_partitions: int
) -> DataFrame:
    """Return the ``member`` id of each distinct line that is a near duplicate of an earlier one. Ids may repeat."""
    pass_dfs = []
    for lengths, num_chars in _plan_length_ranges(lines):
        probe_df = lines.where(
            col("length").between(
                lengths[0], lengths[-1] + int(tolerance.edits(lengths[-1]))
            )
        )
        # Workers reuse their copy of a broadcast across tasks, so it serves as a per-worker cache of probes by length.
        probes = lines.sparkSession.sparkContext.broadcast({})
        with TemporaryCheckpoints() as checkpoints:
            matches_df = shared_segments(
                probe_df,
                partial(_extract_segment_keys, tolerance, lengths, probes),
                num_chars,
                checkpoints.add,
            )
            pass_dfs.append(
                screened(matches_df.coalesce(num_partitions), probe_df, tolerance.edits)
            )
    memberships_df = union_snapshots(pass_dfs).coalesce(num_partitions)
    candidates_df = filter_by_keys(
        lines, col("member"), memberships_df.select("member").distinct()
    )
    candidates_df = checkpoint(candidates_df.select("member", "text", "first.*"))

    def find_duplicates(tiling: Tiling, members_df: DataFrame) -> DataFrame:
        return tiling.compare_together(
            members_df, partial(_find_tile_duplicates, tolerance), "member bigint"
        )

    tiling = Tiling(_merge_buckets(memberships_df, candidates_df), CROWDED_BLOCKS)
    if (skewed_df := tiling.crowded_members()) is None:
        return find_duplicates(tiling, candidates_df)
    duplicates_df = checkpoint(find_duplicates(tiling, candidates_df))
    skewed_df = checkpoint(candidates_df.join(skewed_df, "member", "left_semi"))
    rare_segments_df = rare_segment_memberships(
        skewed_df, duplicates_df, tolerance.max_edits, tolerance.chars_per_edit
    )
    return duplicates_df.union(
        find_duplicates(
            Tiling(
                _merge_buckets(
                    _label_buckets_by_min_member(rare_segments_df), skewed_df
                )
            ),
            skewed_df,
        )
    )


def _plan_length_ranges(lines: DataFrame) -> list[tuple[range, int]]:
    """Split all lengths into (range, character count) passes. A pair is found in the range of its shorter line."""
    histogram = (
        lines.groupBy(floor(16 * log2("length")))
        .agg(F.min("length"), F.sum("length"))
        .collect()
    )
    total_chars = sum(num_chars for _, _, num_chars in histogram)
    chars_per_pass = total_chars / min(
        max(math.ceil(total_chars / WAVE_CHARS), 1), MAX_PASSES
    )
    ranges, start, range_chars = [], 0, 0
    for _, min_length, num_chars in sorted(histogram):
        if range_chars >= chars_per_pass:
            ranges.append((range(start, min_length), range_chars))
            start, range_chars = min_length, 0
        range_chars += num_chars
    return [*ranges, (ALL_LENGTHS[start:], range_chars)]


def _label_buckets_by_min_member(memberships_df: DataFrame) -> DataFrame:
    """Return the memberships of buckets with a candidate pair, labeling each bucket with its minimum member id."""
    buckets_df = memberships_df.groupBy("bucket").agg(
        F.min("member").alias("least"),
        ((count("*") > 1) & F.max("active")).alias("paired"),
    )
    paired_df = memberships_df.join(
        checkpoint(buckets_df.where("paired").drop("paired")), "bucket"
    )
    return paired_df.selectExpr("member", "least as bucket", "active")


def _merge_buckets(memberships_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge buckets labeled with the same member id, preserving every candidate pair.

    Near duplicates share most of their segments and would otherwise be shuffled to one tile per segment. Each row also
    lists the lower-numbered buckets its member belongs to (``met``) and is active in (``led``), so that each pair is
    verified in only one bucket.
    """
    deduped_df = (
        memberships_df.repartition("member")
        .groupBy("member", "bucket")
        .agg(F.max("active").alias("active"))
    )
    members_df = deduped_df.groupBy("member").agg(
        collect_list("bucket").alias("met"),
        expr("collect_list(bucket) filter (where active) as led"),
    )
    members_df = members_df.join(
        lines.select("member", length("text").alias("weight")), "member"
    )
    bucket = col("bucket")
    lower_buckets = {
        name: F.filter(name, lambda other: other < bucket) for name in ("met", "led")
    }
    merged_df = checkpoint(members_df).withColumn("bucket", explode("met"))
    return merged_df.withColumn("active", array_contains("led", bucket)).withColumns(
        lower_buckets
    )


def _extract_segment_keys(
    tolerance: EditTolerance, lengths: range, probes: Broadcast, lines: Sequence[str]
) -> list[KeyBatch]:
    return SegmentIndex(tolerance, lengths, probes.value).keys(lines)


class _Candidate(NamedTuple):
    """A possible near-duplicate line and the earlier texts to compare it with."""

    line: SimpleNamespace
    earlier: Iterator[str]


def _find_tile_duplicates(
    tolerance: EditTolerance, tiles: Iterator[Tile]
) -> Iterator[tuple[int]]:
    """Yield the member id of each line that is a near duplicate of an earlier line in its tile."""
    candidates, buffered_chars = [], 0
    for tile in tiles:
        candidates += _iter_candidates(tolerance, tile)
        buffered_chars += sum(line.weight for line in tile.members) + len(tile.left)
        if (
            len(candidates) >= _VERIFY_BATCH_LINES
            or buffered_chars >= _VERIFY_BATCH_CHARS
        ):
            yield from _verify_candidates(tolerance, candidates)
            candidates, buffered_chars = [], 0
    yield from _verify_candidates(tolerance, candidates)


def _iter_candidates(tolerance: EditTolerance, tile: Tile) -> Iterator[_Candidate]:
    """Yield a tile's pairs grouped by their later line, skipping pairs covered by a lower-numbered bucket."""
    _, lines, left, right = tile
    if len(left) > 4 * len(lines):
        lengths = np.array([line.weight for line in lines])
        max_edits = tolerance.edits(np.minimum(lengths[left], lengths[right]))
        selected = filter_candidate_pairs(
            [line.text for line in lines], left, right, max_edits
        )
        left, right = left[selected], right[selected]
    positions = [(line.doc, line.version, line.line_no) for line in lines]
    order = sorted(range(len(lines)), key=positions.__getitem__)
    adjacency = np.zeros((len(lines), len(lines)), bool)
    adjacency[left, right] = adjacency[right, left] = True
    lines, adjacency = [lines[i] for i in order], adjacency.take(order, axis=0).take(
        order, axis=1
    ).tobytes()

    def iter_earlier_texts(line: SimpleNamespace, mask: bytes) -> Iterator[str]:
        buckets = set(line.met.tolist())
        active_buckets = set(line.led.tolist())
        for other in compress(lines, mask):
            if (
                not active_buckets or active_buckets.isdisjoint(other.met.tolist())
            ) and (not buckets or buckets.isdisjoint(other.led.tolist())):
                yield other.text

    for rank, line in enumerate(lines):
        if 1 in (
            earlier_mask := adjacency[rank * len(lines) : rank * len(lines) + rank]
        ):
            yield _Candidate(line, iter_earlier_texts(line, earlier_mask))


def _verify_candidates(
    tolerance: EditTolerance, candidates: list[_Candidate]
) -> Iterator[tuple[int]]:
    """Compare each candidate with earlier lines in batches of doubling size, yielding its id at the first match."""
    batch_size = 1
    while batch := [
        (i, text)
        for i, candidate in enumerate(candidates)
        for text in islice(candidate.earlier, batch_size)
    ]:
        indices, pairs = np.array([i for i, _ in batch]), [
            (candidates[i].line.text, text) for i, text in batch
        ]
        is_match = within_edit_distance_batch(
            pairs, tolerance.edits(np.array([min(map(len, pair)) for pair in pairs]))
        )
        yield from ((candidates[i].line.member,) for i in np.unique(indices[is_match]))
        candidates = [candidates[i] for i in np.setdiff1d(indices, indices[is_match])]
        batch_size = min(
            2 * batch_size, _VERIFY_BATCH_LINES // (len(candidates) + 1) + 1
        )
