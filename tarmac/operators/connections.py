"""Count each airline's total and missed connections without a self-join.

The number of flight pairs at a hub grows quadratically with traffic. To avoid materializing them, arrivals and
departures are partitioned and sorted by airport, airline and day, and onward flights are counted by binary search.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clock, layovers
from tarmac.functions.numeric import ratio
from tarmac.operators import cleaning
from tarmac.operators.relational import dedupe_keep_last, stack
from tarmac.schemas import FLIGHT_KEY

MIN_LAYOVER_MINUTES = 30
MAX_LAYOVER_MINUTES = 240

# A westbound flight's local arrival time can precede its departure by this much. Anything earlier is the next day.
_MAX_TIMEZONE_GAIN_MINUTES = 360


def get_latest_legs(raw_df: DataFrame) -> DataFrame:
    """Return each flight's latest record, if operated, with scheduled ``departure`` and ``arrival`` epoch minutes."""
    records = raw_df.select(
        "row_id", "fl_number", "arr_delay", "crs_arr_time", *cleaning.DEPARTURE_FIELDS
    )
    legs = cleaning.clean_departures(
        dedupe_keep_last(records.dropna(subset=list(FLIGHT_KEY)), FLIGHT_KEY, "row_id")
    )
    dep_time = F.col("crs_dep_time")
    arr_time = F.col("crs_arr_time")
    departure, arrival = (
        clock.epoch_minute(F.col("fl_date"), time) for time in (dep_time, arr_time)
    )
    day_offset = F.when(
        arrival < departure - _MAX_TIMEZONE_GAIN_MINUTES, clock.MINUTES_PER_DAY
    ).otherwise(0)
    return legs.filter(
        clock.is_valid_hhmm(dep_time) & clock.is_valid_hhmm(arr_time)
    ).withColumns(
        {
            "departure": departure,
            "arrival": arrival + day_offset,
            "arr_delay": cleaning.delay_or_zero("arr_delay"),
        }
    )


def missed_connections(
    legs: DataFrame,
    min_layover: int = MIN_LAYOVER_MINUTES,
    max_layover: int = MAX_LAYOVER_MINUTES,
) -> DataFrame:
    """Compute ``connections``, ``missed`` and ``miss_rate`` per airport, airline and year of the first leg.

    A connection's second leg is scheduled ``min_layover`` to ``max_layover`` minutes after the first arrives and does
    not return to the first leg's origin. It is missed if delays reduce the layover below ``min_layover`` minutes.
    """
    keys = ["airport_code", "airline_code", "day"]
    events = (
        _build_flight_events(legs, min_layover, max_layover)
        .repartition(*keys)
        .sortWithinPartitions("day", *keys[:2])
    )
    counts = events.mapInArrow(
        partial(
            layovers.count_connections, group=keys, width=max_layover - min_layover
        ),
        "airport_code string, airline_code string, year int, connections bigint, missed bigint",
    )
    totals = counts.groupBy("airport_code", "airline_code", "year")
    totals = totals.agg(
        F.sum("connections").alias("connections"), F.sum("missed").alias("missed")
    )
    return totals.filter(F.col("connections") > 0).withColumn(
        "miss_rate", ratio("missed", "connections")
    )


def _build_flight_events(
    legs: DataFrame, min_layover: int, max_layover: int
) -> DataFrame:
    """Unpivot legs into departures and arrivals (shifted by ``min_layover``), with ``minute`` relative to ``day``.

    Early departures are duplicated into the previous day so that its late arrivals can connect to them.
    """
    event_specs = [
        (True, "dest", "origin", "arrival", "arr_delay"),
        (False, "origin", "dest", "departure", "dep_delay"),
    ]
    projections = [
        {
            "airport_code": F.col(airport_col),
            "other_end": F.col(other_airport_col),
            "is_arrival": is_arrival,
            "minute": F.col(minute_col) + (min_layover if is_arrival else 0),
            "delay": F.col(delay_col),
        }
        for is_arrival, airport_col, other_airport_col, minute_col, delay_col in event_specs
    ]
    minute = F.col("minute")
    window_start = minute - F.when(F.col("is_arrival"), 0).otherwise(
        max(max_layover - min_layover, 0)
    )
    days = F.sequence(
        F.floor(window_start / clock.MINUTES_PER_DAY),
        F.floor(minute / clock.MINUTES_PER_DAY),
    )
    events = stack(legs, ["airline_code", "year"], projections).withColumn(
        "day", F.explode(days)
    )
    return events.withColumn("minute", minute - F.col("day") * clock.MINUTES_PER_DAY)
