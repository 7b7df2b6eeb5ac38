"""Data quality audits of rows dropped or imputed during cleaning, and summary statistics per stage."""

from collections.abc import Mapping
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import clock
from tarmac.functions.delays import DELAY_THRESHOLD
from tarmac.functions.numeric import or_zero, percent
from tarmac.functions.parsing import nan_to_null, to_number
from tarmac.operators import cleaning
from tarmac.operators.holidays import add_holiday_flag, holidays_in_years
from tarmac.operators.relational import stack, union_all
from tarmac.schemas import DELAY_CAUSES, FLIGHT_KEY
from tarmac.storage import checkpoint

# Maximum allowed difference, in minutes, between a reported total and the sum of its components.
MINUTES_TOLERANCE = 0.5


def flight_funnel(raw_flights: DataFrame) -> DataFrame:
    """Count the flights retained and dropped by each cleaning rule and the study year filter, in one pass."""
    passing_counts = _count_passing_rows(
        {**cleaning.flight_rules(), "study_years": cleaning.is_outside_years()}
    )
    return _funnel_steps("flights", raw_flights.agg(*passing_counts))


def airport_funnel(raw_airports: DataFrame) -> DataFrame:
    """Count the rows retained and dropped by each rule from the raw airports to the airport dimension."""
    per_code = (
        raw_airports.groupBy("iata_code")
        .agg(*_count_passing_rows(cleaning.airport_rules()))
        .drop("iata_code")
    )
    counts = per_code.agg(
        *[or_zero(F.sum(step)).alias(step) for step in per_code.columns],
        F.count_if(F.col(per_code.columns[-1]) > 0).alias("first_per_code"),
    )
    return _funnel_steps("airports", counts)


def _count_passing_rows(rules: Mapping[str, Column]) -> list[Column]:
    cumulative_rules = accumulate(rules.values(), and_)
    return [
        F.count("*").alias("raw"),
        *[F.count_if(rule).alias(name) for name, rule in zip(rules, cumulative_rules)],
    ]


def _funnel_steps(dataset: str, counts: DataFrame) -> DataFrame:
    step_names = counts.columns
    steps = [
        {
            "dataset": dataset,
            "step_no": step_no,
            "step_name": name,
            "rows_left": F.col(name),
            "rows_dropped": F.col(step_names[max(step_no - 1, 0)]) - F.col(name),
        }
        for step_no, name in enumerate(step_names)
    ]
    return stack(counts, [], steps)


def stage_profiles(flights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one summary row for the cleaned flights and one for their feature matrix.

    Grouping sets aggregate each year's flights by date, by airline and by origin in a single pass. Both
    profiles, including exact distinct counts, are derived from that small result.
    """
    grouping_sets = [["year", name] for name in ("fl_date", "airline", "origin")]
    counts = checkpoint(
        flights.groupingSets(grouping_sets, "year", "fl_date", "airline", "origin").agg(
            F.count("*").alias("flights"), F.sum("is_delayed").alias("delayed")
        )
    )
    study_counts = cleaning.exclude_years(counts)
    feature_counts = add_holiday_flag(
        study_counts, holidays_in_years(calendar, study_counts)
    )
    return union_all(
        _build_stage_profile(counts, "clean", F.lit(None).cast("bigint")),
        _build_stage_profile(
            feature_counts,
            "features",
            or_zero(F.sum(F.col("flights") * F.col("is_holiday"))),
        ),
    )


def _build_stage_profile(
    counts: DataFrame, stage: str, holiday_flights: Column
) -> DataFrame:
    total, delayed = (
        or_zero(F.sum(F.when(F.isnotnull("fl_date"), F.col(name))))
        for name in ("flights", "delayed")
    )
    return counts.agg(
        F.lit(stage).alias("stage"),
        total.alias("total_flights"),
        delayed.alias("delayed_flights"),
        percent(delayed, total).alias("delayed_pct"),
        F.min("fl_date").alias("first_date"),
        F.max("fl_date").alias("last_date"),
        F.count_distinct("airline").alias("airlines"),
        F.count_distinct("origin").alias("origins"),
        F.array_join(
            F.sort_array(F.collect_set("year")).cast("array<string>"), ","
        ).alias("years"),
        holiday_flights.alias("holiday_flights"),
    )


def flight_quality_checks(raw_flights: DataFrame) -> DataFrame:
    """Count imputed, inconsistent and duplicate records per airline, among those that pass the cleaning rules."""
    defects = _defect_conditions()
    per_flight = (
        raw_flights.filter(cleaning.passes_all(cleaning.flight_rules()))
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.count("*").alias("records"),
            *[F.count_if(condition).alias(name) for name, condition in defects.items()],
        )
    )
    duplicate_count = F.when(F.isnotnull("fl_number"), F.col("records") - 1).otherwise(
        0
    )
    return per_flight.groupBy("airline_code").agg(
        F.sum("records").alias("total_flights"),
        *[F.sum(name).alias(name) for name in defects],
        F.sum(duplicate_count).alias("repeated_records"),
    )


def _defect_conditions() -> dict[str, Column]:
    def nan_safe_col(name: str) -> Column:
        return nan_to_null(F.col(name))

    def exceeds_tolerance(component_sum: Column, total: Column) -> Column:
        return nan_to_null(F.abs(component_sum - total)) > MINUTES_TOLERANCE

    arr_delay = to_number(F.col("arr_delay"))
    attributed_delay = sum(or_zero(nan_safe_col(cause)) for cause in DELAY_CAUSES)
    gate_to_gate = (
        nan_safe_col("taxi_out") + nan_safe_col("air_time") + nan_safe_col("taxi_in")
    )
    return {
        "delay_filled": to_number(F.col("dep_delay")).isNull(),
        "hour_unknown": clock.hhmm_to_hour(to_number(F.col("crs_dep_time"))).isNull(),
        "bad_distance": or_zero(nan_safe_col("distance")) <= 0,
        "causes_mismatch": (arr_delay >= DELAY_THRESHOLD)
        & exceeds_tolerance(attributed_delay, arr_delay),
        "duration_mismatch": exceeds_tolerance(
            gate_to_gate, nan_safe_col("elapsed_time")
        ),
    }


def unmapped_airports(flights: DataFrame, raw_airports: DataFrame) -> DataFrame:
    """Return airports that have flights but no coordinates, with the reason and departure and arrival counts."""
    endpoints = [
        {"airport_code": F.col("origin"), "leaves": True},
        {"airport_code": F.col("dest"), "leaves": False},
    ]
    traffic = (
        stack(flights, [], endpoints)
        .groupBy("airport_code")
        .agg(
            F.count_if("leaves").alias("departures"),
            F.count_if(~F.col("leaves")).alias("arrivals"),
        )
    )
    cleaned_airports = cleaning.clean_airports(raw_airports).select(
        "airport_code",
        (F.isnotnull("latitude") & F.isnotnull("longitude")).alias("located"),
    )
    raw_codes = raw_airports.groupBy(F.col("iata_code").alias("airport_code")).agg(
        F.lit(True).alias("listed")
    )
    reason = (
        F.when(F.isnotnull("located"), "no_coordinates")
        .when(F.col("listed"), "filtered_out")
        .otherwise("unknown")
    )
    return (
        traffic.join(cleaned_airports, "airport_code", "left")
        .filter(~F.col("located").eqNullSafe(True))
        .join(raw_codes, "airport_code", "left")
        .select("airport_code", reason.alias("reason"), "departures", "arrivals")
    )
