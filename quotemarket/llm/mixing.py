"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, expected copy counts are accumulated from a single random offset, and a document is sampled once for
each integer that its interval of the running sum crosses. Documents are sorted by size, so a source's sampled word
count differs from its target by less than its largest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quotemarket.llm.frames import unique_column_name
from quotemarket.llm.words import NON_WHITESPACE_TOKEN, word_count
from quotemarket.operators.bounded import checkpoint_join_side
from quotemarket.operators.ordering import with_row_ids
from quotemarket.sources.workspace import checkpoint

# Target maximum documents per cell. Each cell is sorted in a single task, so larger cells are split.
CELL_DOCUMENTS = 20_000

# Expected copy counts are decimals, so their sums don't depend on aggregation order.
_RATE_TYPE = "decimal(18, 12)"
_SUM_TYPE = "decimal(30, 12)"
# Documents with the same source and size are salted across at least 2 ** _SALT_BITS cells.
_SALT_BITS = 8

WeightFn = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFn:
    """Return a function that assigns the given weights, defaulting to 0 for unlisted sources."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


def cycling_weights(weights: Sequence[float]) -> WeightFn:
    """Return a function that assigns weights round-robin to sources in code point order, with null last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_ids(sources_df, [asc_nulls_last("source")], "rank")
        return ranked_df.withColumn(
            "weight", lit(list(map(float, weights)))[col("rank") % len(weights)]
        )

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Settings for a mix of ``budget`` times the corpus's words, split by weight with at most ``max_epochs`` per source.

    ``weigh`` adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size`` in words. A
    capped source's shortfall is redistributed among the others. If they can't cover it, the mix is under budget.
    """

    weigh: WeightFn
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or not 0 < self.max_epochs < 10**6:
            raise ValueError(
                "budget must not be negative, and max_epochs must be above 0 and below a million"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    Words are delimited by ASCII whitespace. Null, empty or blank text has size 0 and no copies. A null ``source`` is
    treated as a separate source. Duplicate rows count as separate documents, and ids may be null or duplicated. Results
    are deterministic regardless of partitioning, except for which of several rows with the same id and text gets an
    extra copy. Text is never truncated, and empty input returns no rows.
    """
    sampled_df, plan = _sample_copy_counts(docs, mixture)
    output_cols = {
        name: plan[name] for name in ("size", "source_size", "target", "copies")
    }
    return sampled_df.withColumns(output_cols).drop(
        *sampled_df.columns[len(docs.columns) :]
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, adding a one-based ``copy_no``."""
    sampled_df, plan = _sample_copy_counts(docs, mixture)
    copy_numbers = explode(when(plan["copies"] > 0, sequence(lit(1), plan["copies"])))
    return sampled_df.withColumn("copy_no", copy_numbers).drop(
        *sampled_df.columns[len(docs.columns) :]
    )


def compute_source_targets(sources_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``source``, ``source_size`` and a ``target`` word count proportional to weight, up to the epoch cap."""
    weighted_df = checkpoint(
        mixture.weigh(sources_df).withColumn("weight", greatest("weight", lit(0.0)))
    )
    max_words = col("source_size") * mixture.max_epochs
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (
            max_words <= col("weight") * words_per_weight
        )
        totals = weighted_df.agg(
            count_if(is_capped).alias("capped"),
            F.sum("source_size").alias("words"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias(
                "capped_words"
            ),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))).alias(
                "open_weight"
            ),
        ).first()
        if totals.capped <= num_capped or not totals.open_weight:
            target = least(max_words, col("weight") * words_per_weight)
            return weighted_df.select("source", "source_size", target.alias("target"))
        num_capped = totals.capped
        words_per_weight = (
            mixture.budget * totals.words - mixture.max_epochs * totals.capped_words
        ) / float(totals.open_weight)


def count_cells(docs: DataFrame, draw: Column) -> tuple[Column, DataFrame]:
    """Return the cell key (a struct of ``source``, ``size`` and ``salt``) and a DataFrame of each cell's ``count``.

    The salt is the leading bits of the bigint ``draw``, using enough bits to split the largest cell. Ordering cells by
    salt therefore also orders them by draw, so the number of bits does not affect the mix.
    """

    def count_by_cell(salt_bits: int) -> tuple[Column, DataFrame]:
        size = word_count(col("text"), NON_WHITESPACE_TOKEN)
        salt = shiftright(draw, 64 - salt_bits)
        cell_key = struct(
            col("source").alias("source"), size.alias("size"), salt.alias("salt")
        )
        cells_df = (
            docs.select(cell_key.alias("cell"))
            .groupBy("cell.source", "cell.size", "cell.salt")
            .count()
        )
        return cell_key, checkpoint(cells_df)

    cell_key, cells_df = count_by_cell(_SALT_BITS)
    skew_factor = (cells_df.agg(F.max("count")).first()[0] or 0) // CELL_DOCUMENTS
    return (
        count_by_cell(_SALT_BITS + skew_factor.bit_length())
        if skew_factor
        else (cell_key, cells_df)
    )


def split_skewed_cells(
    rows: DataFrame, cells_df: DataFrame, cell: str, draw: str
) -> tuple[DataFrame, DataFrame]:
    """Split cells that more salt bits can't, such as those of heavily duplicated rows. Return the new rows and cells.

    ``cell`` and ``draw`` are column names in ``rows``. A skewed cell's salt is extended with the full draw and a chunk
    id shared by adjacent rows. These rows are checkpointed with their salts, so retried tasks see the same chunks.
    """
    is_skewed = col("count") > 2 * CELL_DOCUMENTS
    if cells_df.where(is_skewed).isEmpty():
        return rows, cells_df
    temp_col = unique_column_name(rows, "_crowded")
    cell_key = col(cell)
    skewed_keys_df = checkpoint_join_side(
        cells_df.where(is_skewed).select(
            struct("source", "size", "salt").alias(temp_col)
        )
    )
    skewed_df, regular_df = (
        rows.join(skewed_keys_df, cell_key == col(temp_col), how)
        for how in ("left_semi", "left_anti")
    )

    def extend_salt(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.withColumn(
            cell, cell_key.withField("salt", array(cell_key["salt"], *extra_cols))
        ).drop(temp_col)

    skewed_df = skewed_df.withColumn(
        temp_col, expr(f"monotonically_increasing_id() div {CELL_DOCUMENTS}")
    )
    skewed_df = checkpoint(extend_salt(skewed_df, draw, temp_col))
    chunk_counts_df = (
        skewed_df.select(f"{cell}.*").groupBy("source", "size", "salt").count()
    )
    cells_df = (
        cells_df.where(~is_skewed)
        .withColumn("salt", array("salt"))
        .union(chunk_counts_df)
    )
    return extend_salt(regular_df).union(skewed_df), checkpoint(cells_df)


def _sample_copy_counts(docs: DataFrame, mixture: Mixture) -> tuple[DataFrame, Column]:
    """Return the rows with temporary columns appended, and a struct of ``size``, ``source_size``, ``target``, ``copies``.

    The running sum is computed at three levels so that no task processes a whole source: rows within a cell, cells
    within a size, and sizes within a source.
    """
    draw = xxhash64(lit(mixture.seed), "doc_id", "text")
    cell_key, cells_df = count_cells(docs, draw)

    cell_col, draw_col, join_col, plan_col = (
        unique_column_name(docs, name)
        for name in ("_cell", "_draw", "_other", "_start")
    )
    keyed_df, cells_df = split_skewed_cells(
        docs.withColumns({cell_col: cell_key, draw_col: draw}),
        cells_df,
        cell_col,
        draw_col,
    )
    offsets_df = _compute_cell_offsets(cells_df, mixture).select(
        struct("source", "size", "salt").alias(join_col),
        struct("size", "source_size", "target", "expected", "before").alias(plan_col),
    )
    joined_df = keyed_df.join(offsets_df, col(cell_col) == col(join_col), "left")
    window = (
        Window.partitionBy(cell_col)
        .orderBy(draw_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expected = col(plan_col)["expected"]
    running_total = col(plan_col)["before"] + F.sum(expected).over(window)
    copies = (floor(running_total) - floor(running_total - expected)).cast("int")
    return joined_df.withColumn(
        plan_col, col(plan_col).withField("copies", copies)
    ), col(plan_col)


def _compute_cell_offsets(cells_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each cell's ``expected`` copies per document and ``before``, the random offset plus all preceding copies."""
    sources_df = cells_df.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets_df = checkpoint_join_side(
        compute_source_targets(sources_df, mixture).withColumnRenamed("source", "named")
    )
    expected = (
        when(col("size") > 0, try_divide("target", "source_size"))
        .otherwise(0)
        .cast(_RATE_TYPE)
    )
    rates_df = cells_df.join(
        targets_df, col("source").eqNullSafe(col("named"))
    ).withColumn("expected", expected)
    rates_df = rates_df.withColumn(
        "copies",
        (col("expected") * col("count").cast("decimal(18, 0)")).cast(_SUM_TYPE),
    )

    def sum_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("copies").over(window), lit(0)).cast(_SUM_TYPE)

    sizes_df = rates_df.groupBy("source", "size").agg(F.sum("copies").alias("copies"))
    sizes_df = sizes_df.select(
        struct("source", "size").alias("level"),
        sum_preceding(["source"], "size").alias("smaller"),
    )
    offset = (pmod(xxhash64(lit(mixture.seed), "source"), lit(10**9)) / 10**9).cast(
        _RATE_TYPE
    )
    joined_df = rates_df.withColumn("level", struct("source", "size")).join(
        sizes_df, "level"
    )
    return joined_df.withColumn(
        "before", offset + col("smaller") + sum_preceding(["level"], "salt")
    )
