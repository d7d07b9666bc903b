"""A secondary segment index for lines that share a long substring with many others, such as templated lines.

Given any ``edits + 1`` disjoint segments of a line, a near-duplicate contains at least one of them unchanged and
shifted by at most ``edits`` positions. Each line is therefore split into many short segments and indexed by the rarest
ones, which fall outside the common substring.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from quotemarket.llm.frames import filter_by_keys
from quotemarket.sources.workspace import checkpoint

# Minimum number of candidate segments per required segment in a long line.
_CHOICE = 4
_MIN_WIDTH = 4


def rare_segment_memberships(
    lines: DataFrame,
    resolved_members: DataFrame,
    max_edits: int | None,
    chars_per_edit: int,
) -> DataFrame:
    """Build ``Tiling`` memberships that pair any two near-duplicate lines, unless both are in ``resolved_members``.

    ``lines`` has one row per ``member`` with its ``text``, and ``resolved_members`` has a ``member`` column. Each line
    allows one edit per ``chars_per_edit`` characters, capped at ``max_edits`` if set.
    """
    lines = lines.select("member", "text", F.length("text").alias("weight"))
    length = col("weight")
    start = col("start")
    width = col("width")
    group_size = col("group_size")

    def get_allowed_edits(line_length: Column) -> Column:
        edits = floor(line_length / chars_per_edit).cast("int")
        return edits if max_edits is None else least(edits, lit(max_edits))

    def get_segment_layout(line_length: Column) -> Column:
        """Return the segment width and group size, rounded to powers of two so lines of similar length share them.

        Group size grows with the allowed edits, so a substring probes only a few groups regardless of line length.
        """
        edits = get_allowed_edits(line_length)
        target_width = _floor_power_of_two(line_length / (_CHOICE * (edits + 1)))
        segment_width = greatest(
            target_width, lit(min(_MIN_WIDTH, chars_per_edit // 2))
        )
        return struct(
            segment_width.alias("width"),
            _floor_power_of_two(edits / segment_width).alias("group_size"),
        )

    def bucket_substrings(max_distance: Column) -> DataFrame:
        """Compute the ``bucket`` of each substring that could be a segment of a line within ``max_distance`` edits."""
        layouts = array_distinct(
            transform(
                sequence(length - max_distance, length + max_distance),
                get_segment_layout,
            )
        )
        first = greatest(ceil((start - max_distance) / width), lit(0))
        last = floor((start + max_distance) / width)
        return (
            lines.select("*", inline(layouts))
            .withColumn("start", explode(sequence(lit(0), length - width)))
            .where(start.between(0, length - width) & (first <= last))
            .withColumn("content", substr("text", start + 1, width))
            .withColumn(
                "group",
                explode(sequence(floor(first / group_size), floor(last / group_size))),
            )
            .select(
                "member",
                "weight",
                xxhash64("width", "group_size", "group", "content").alias("bucket"),
            )
        )

    segments = bucket_substrings(lit(0))
    probes = bucket_substrings(get_allowed_edits(length))
    bucket_counts = checkpoint(probes.groupBy("bucket").count().where("count > 1"))
    segment_counts = segments.join(resolved_members, "member", "left_anti").join(
        bucket_counts, "bucket", "left"
    )
    buckets_by_count = sort_array(collect_list(struct("count", "bucket")))["bucket"]
    num_required = get_allowed_edits(length) + 1
    rarest = segment_counts.groupBy("member", "weight").agg(
        F.slice(buckets_by_count, 1, num_required).alias("buckets")
    )
    indexed = checkpoint(
        rarest.select("member", "weight", explode("buckets").alias("bucket"))
    )

    probes = filter_by_keys(probes, col("bucket"), indexed.select("bucket").distinct())
    memberships = indexed.withColumn("active", lit(True)).unionByName(
        probes.withColumn("active", lit(False))
    )
    return checkpoint(
        memberships.groupBy("member", "weight", "bucket").agg(
            F.max("active").alias("active")
        )
    )


def _floor_power_of_two(value: Column) -> Column:
    """Round down to the nearest power of two, with a minimum of 1."""
    return F.pow(2, F.length(F.bin(greatest(floor(value), lit(1)))) - 1).cast("int")
