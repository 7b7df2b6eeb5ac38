"""Point-in-time features and drift checks based on flight history.

Flights are pre-aggregated by day or minute, so window partition sizes are bounded by the date range
even for hot keys. The window results are then joined back to the flights.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import clock
from tarmac.functions.delays import delay_bracket
from tarmac.functions.numeric import or_zero, ratio
from tarmac.operators.joins import Lookup, join_lookup_to_aggregates, join_lookups
from tarmac.operators.relational import stack, sum_before
from tarmac.operators.reports import delay_counts, delay_totals
from tarmac.schemas import ROUTE
from tarmac.storage import checkpoint, materialize

CONGESTION_WINDOW_MINUTES = 120
DRIFT_BASE_YEAR = 2019


def point_in_time_delay_rates(flights: DataFrame) -> DataFrame:
    """Compute each flight's airline and route delay rates over strictly earlier days.

    Airlines and routes with no history fall back to the overall rate for earlier days.
    """
    airline_daily = checkpoint(delay_counts(flights, ["airline_code", "fl_date"]))
    overall_daily = airline_daily.groupBy("fl_date").agg(
        F.sum("total_flights").alias("total_flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
    )
    airline_rates = _prior_delay_rates(airline_daily, ["airline_code"], "airline").join(
        _prior_delay_rates(overall_daily, [], "overall"), "fl_date"
    )
    route_rates = _prior_delay_rates(
        delay_counts(flights, [*ROUTE, "fl_date"]), ROUTE, "route"
    )

    lookups = [
        Lookup(airline_rates, ["airline_code", "fl_date"], airline_daily.count()),
        Lookup(route_rates, [*ROUTE, "fl_date"]),
    ]
    return join_lookups(flights, *lookups).select(
        "row_id",
        "airline_past_flights",
        F.coalesce("airline_delay_rate", "overall_delay_rate").alias(
            "airline_delay_rate"
        ),
        "route_past_flights",
        F.coalesce("route_delay_rate", "overall_delay_rate").alias("route_delay_rate"),
    )


def _prior_delay_rates(
    daily_counts: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("fl_date")
    prior_flights = sum_before("total_flights", window)
    prior_delayed = sum_before("delayed_flights", window)
    return daily_counts.select(
        *keys,
        "fl_date",
        prior_flights.alias(f"{prefix}_past_flights"),
        ratio(prior_delayed, prior_flights).alias(f"{prefix}_delay_rate"),
    )


def with_scheduled_minute(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid HHMM scheduled departure and add that time as ``minute``, in epoch minutes."""
    hhmm = F.col("crs_dep_time")
    valid_df = flights.filter(clock.is_valid_hhmm(hhmm))
    return valid_df.withColumn("minute", clock.epoch_minute(F.col("fl_date"), hhmm))


def recent_airport_congestion(
    flights: DataFrame, window_minutes: int = CONGESTION_WINDOW_MINUTES
) -> DataFrame:
    """Compute counts and average delay of flights scheduled from the same origin in the prior ``window_minutes``.

    Time is bucketed into blocks of at least a day to spread a hub's window across many tasks. Rows at the
    end of each block are duplicated into the next so that its lookback window is complete.
    """
    scheduled_df = with_scheduled_minute(flights)
    block_minutes = max(clock.MINUTES_PER_DAY, window_minutes)
    current_block = F.floor(F.col("minute") / block_minutes)
    last_block = F.floor((F.col("minute") + window_minutes) / block_minutes)
    lookback_window = (
        Window.partitionBy("origin", "block")
        .orderBy("minute")
        .rangeBetween(-window_minutes, -1)
    )
    prior_totals = (
        delay_totals(scheduled_df, ["origin", "minute"])
        .withColumn("block", F.explode(F.sequence(current_block, last_block)))
        .select(
            "origin",
            "minute",
            "block",
            or_zero(F.sum("total_flights").over(lookback_window)).alias(
                "prior_flights"
            ),
            or_zero(F.sum("delayed_flights").over(lookback_window)).alias(
                "prior_delayed"
            ),
            F.sum("total_delay_minutes").over(lookback_window).alias("prior_minutes"),
        )
        .filter(F.col("block") == current_block)
    )
    return join_lookups(
        scheduled_df, Lookup(prior_totals, ["origin", "minute"])
    ).select(
        "row_id",
        "origin",
        clock.minute_to_timestamp(F.col("minute")).alias("scheduled_at"),
        "prior_flights",
        "prior_delayed",
        ratio("prior_minutes", "prior_flights").alias("prior_avg_delay"),
    )


def yearly_drift(flights: DataFrame, base_year: int = DRIFT_BASE_YEAR) -> DataFrame:
    """Compute the total variation distance from the base year's distribution, per year and variable."""
    variables = {
        "airline_code": ["airline_code"],
        "origin": ["origin"],
        "route": list(ROUTE),
        "dep_hour": ["dep_hour"],
        "delay_bracket": ["delay_bracket"],
    }
    categorical_df = flights.withColumns(
        {
            "dep_hour": or_zero("dep_hour").cast("string"),
            "delay_bracket": delay_bracket(F.col("delay_minutes")).cast("string"),
        }
    )
    projections = [
        {"variable": name, "value": F.array(*columns)}
        for name, columns in variables.items()
    ]
    counts = materialize(
        stack(categorical_df, ["year"], projections)
        .groupBy("year", "variable", "value")
        .count()
    )
    totals = counts.groupBy("year", "variable").agg(
        F.sum("count").alias("total"), F.count("*").alias("values")
    )

    is_base_year = F.col("year") == base_year
    base_counts = counts.filter(is_base_year).select(
        "variable", "value", F.col("count").alias("base_count")
    )
    base_totals = totals.filter(is_base_year).select(
        "variable",
        F.col("total").alias("base_total"),
        F.col("values").alias("base_values"),
    )
    paired_totals = totals.filter(~is_base_year).join(base_totals, "variable")
    joined_df = join_lookup_to_aggregates(
        counts.join(base_counts, ["variable", "value"], "left"),
        paired_totals,
        ["year", "variable"],
        "inner",
    )

    # Values missing from a year have no row, so derive their combined share from the unmatched base-year count.
    share_diff = F.abs(
        ratio("count", "total") - ratio(or_zero("base_count"), "base_total")
    )
    missing_share = ratio(
        F.col("base_total") - or_zero(F.sum("base_count")), "base_total"
    )
    return (
        joined_df.groupBy("year", "variable", "base_total", "base_values")
        .agg(
            ((F.sum(share_diff) + missing_share) / 2).alias("drift"),
            F.count_if(F.isnull("base_count")).alias("new_values"),
            (F.col("base_values") - F.count("base_count")).alias("lost_values"),
        )
        .drop("base_total", "base_values")
    )
