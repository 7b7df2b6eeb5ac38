"""Delay quantiles and distinct counts, computed exactly or approximated with bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import running_totals
from tarmac.schemas import ROUTE

# The relative rank error of a quantile sketch is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000

# A HyperLogLog sketch of 2**14 registers takes about 8 KB and has a standard error below 1%.
SKETCH_BITS = 14

# Network entities to count, mapped to the key columns that identify them.
NETWORK_ENTITIES = {
    "routes": ROUTE,
    "services": ("airline_code", "fl_number", *ROUTE),
    "airport_hours": ("origin", "fl_date", "dep_hour"),
}


def exact_delay_percentiles(
    flights: DataFrame, keys: Sequence[str], percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank percentiles and the maximum of ``dep_delay`` per key.

    Spark's built-in exact percentile collects an entire group in one task. To avoid that, this builds a
    histogram of delays and computes a distributed running total over it.
    """
    histogram = flights.groupBy(*keys, "dep_delay").agg(F.count("*").alias("flights"))
    cumulative_count = F.col("flights_before") + F.col("flights")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                cumulative_count * 100 >= F.col("flights_total") * percent,
                F.col("dep_delay"),
            )
        )

    return (
        running_totals(histogram, keys, ["dep_delay"], ["flights"])
        .groupBy(*keys)
        .agg(
            F.sum("flights").alias("total_flights"),
            *[percentile(percent).alias(f"p{percent}") for percent in percents],
            F.max("dep_delay").alias("max_delay"),
        )
    )


def approx_airport_delay_quantiles(
    flights: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate ``dep_delay`` quantiles per origin and for the whole network in one pass."""
    quantiles = F.percentile_approx(
        "dep_delay", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    rollup_df = flights.rollup("origin").agg(
        F.when(F.grouping("origin") == 1, "all").otherwise("airport").alias("scope"),
        F.count("*").alias("total_flights"),
        quantiles.alias("quantiles"),
    )
    return rollup_df.select(
        "scope",
        F.coalesce("origin", F.lit("")).alias("origin"),
        "total_flights",
        *[
            F.col("quantiles")[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ],
    )


def monthly_network_sketches(flights: DataFrame) -> DataFrame:
    """Aggregate by month into a flight count and a mergeable HLL sketch for each of the ``NETWORK_ENTITIES``."""

    def build_sketch(columns: Sequence[str]) -> Column:
        all_not_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
        return F.hll_sketch_agg(F.when(all_not_null, F.xxhash64(*columns)), SKETCH_BITS)

    return flights.groupBy("year", "month").agg(
        F.count("*").alias("total_flights"),
        *[
            build_sketch(columns).alias(name)
            for name, columns in NETWORK_ENTITIES.items()
        ],
    )


def network_size(sketches: DataFrame) -> DataFrame:
    """Merge ``monthly_network_sketches`` to estimate distinct counts per month, per year and overall ('all')."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total_flights").alias("total_flights"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in NETWORK_ENTITIES
            ],
        )
    )
