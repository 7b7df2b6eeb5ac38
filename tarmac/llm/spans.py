"""Helpers for document spans: half-open intervals [``start``, ``end``) measured in words or bytes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"


def assign_run_ids(spans: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Add a ``run`` id grouping each document's transitively overlapping or adjacent spans (gaps and islands)."""
    window = Window.partitionBy(*doc_keys).orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_start_flags = spans.withColumn(
        "run", F.coalesce(F.col("start") > max_prev_end, F.lit(True)).cast("int")
    )
    return with_start_flags.withColumn(
        "run", F.sum("run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def enclosing_span() -> Column:
    """Return an aggregate expression for the span that covers an entire run."""
    return F.struct(
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
    )


def gaps_between(spans: Column, total_length: Column) -> Column:
    """Return the gaps left by sorted, disjoint spans in ``total_length`` units, as 1-based ``first`` and ``length``."""
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(total_length.cast("long")))

    def build_gap(start: Column, end: Column) -> Column:
        return F.struct(
            (start + 1).cast("int").alias("first"),
            (end - start).cast("int").alias("length"),
        )

    return F.zip_with(starts, ends, build_gap)
