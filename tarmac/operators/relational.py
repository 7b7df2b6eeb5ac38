"""General-purpose DataFrame operations that are robust to key skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.storage import checkpoint


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def dedupe_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Partial aggregation deduplicates before the shuffle."""
    return _dedupe_by_key(df, keys, order_by, F.min_by)


def dedupe_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key."""
    return _dedupe_by_key(df, keys, order_by, F.max_by)


def _dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, agg_func: Callable
) -> DataFrame:
    """Deduplicate by key. Aggregating each column instead of a single struct avoids a sort for numeric rows."""
    aggs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def top_k_by_count(
    df: DataFrame, key: str, k: int, weight_col: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent values of ``key`` with their ``count`` and ``rank``, breaking ties by value.

    If ``weight_col`` is given, sum that column instead of counting rows.
    """
    order_by = [F.desc("count"), F.asc(key)]
    counts = df.groupBy(key).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("count")
    )
    return rank_rows(counts.orderBy(*order_by).limit(k), order_by)


def rank_rows(small_df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based row number as ``rank`` to a DataFrame of bounded size. Use ``running_totals`` for larger data."""
    return small_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def stack(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    variants: Sequence[Mapping[str, object]],
) -> DataFrame:
    """Explode each row into one row per variant in a single scan. A variant maps new column names to values."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return df.select(*keep_cols, F.inline(F.array(*structs)))


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it. Such filters cannot
    be pushed through a generator, so a single-element ``explode`` prevents a parser from running twice.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Split rows into similarly sized range partitions by ``keys`` and ``order_by``, with the ID in ``slice``.

    Range boundaries are sampled, so the result is checkpointed to keep them stable across task retries.
    """
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add an exclusive running sum (``<count>_before``) and total (``<count>_total``) per key for each count column.

    A plain window would sort all rows for a key in one task. Instead, each task sums within one range
    partition, and the per-key window processes only one subtotal per partition. ``order_by`` must be
    unique within a key.
    """
    partitioned = range_partition(df, keys, order_by).withColumn(
        "slice", F.struct(*keys, "slice")
    )

    key_window = Window.partitionBy(*[f"slice.{key}" for key in keys])
    subtotals = partitioned.groupBy("slice").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = subtotals.select(
        "slice",
        *[
            sum_before(name, key_window.orderBy("slice.slice")).alias(f"_{name}_offset")
            for name in count_cols
        ],
        *[F.sum(name).over(key_window).alias(f"{name}_total") for name in count_cols],
    )

    slice_window = Window.partitionBy("slice").orderBy(*order_by)
    local_sums = partitioned.withColumns(
        {f"_{name}_inside": sum_before(name, slice_window) for name in count_cols}
    )
    return local_sums.join(offsets, "slice").select(
        *df.columns,
        *[
            (F.col(f"_{name}_offset") + F.col(f"_{name}_inside")).alias(
                f"{name}_before"
            )
            for name in count_cols
        ],
        *[f"{name}_total" for name in count_cols],
    )


def sum_before(count_col: str, ordered_window: WindowSpec) -> Column:
    """Sum an integer column over the preceding rows in the window, returning 0 for the first row."""
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(count_col).over(running_window) - F.col(count_col)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame of bounded size to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows
