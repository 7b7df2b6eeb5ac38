from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.functions import clock, delays, numeric, parsing
from tarmac.operators import reports
from tests.support import column

NAN = float("nan")


def rain_bin(value):
    return numeric.bin_right_closed(value, reports.RAIN_EDGES, reports.RAIN_LABELS)


CASES = [
    (
        parsing.to_number,
        "string",
        {" 7 ": 7, "+15": 15, "4.5e1": 45, ".5": 0.5, "5.": 5, "0835": 835},
    ),
    (
        parsing.to_number,
        "string",
        dict.fromkeys(["", "NaN", "inf", "1e999", "1d", "0x1p3", "8:05", "7\n", None]),
    ),
    (
        parsing.to_integer,
        "string",
        {"-7": -7, "007": 7, "1.0": None, " 1": None, "2147483648": None},
    ),
    (
        parsing.to_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2023-1-1": None},
    ),
    (parsing.to_int_or_zero, "double", {8.0: 8, NAN: 0, None: 0}),
    (
        parsing.region_to_state,
        "string",
        {"US-TX": "TX", "US-U-A": "U", "US-": "", "US": None, None: None},
    ),
    (
        parsing.clean_airline_name,
        "string",
        {"X Inc.": "X Inc", "X Inc. ": "X Inc.", "X..": "X.", "\xa0a!\t": "a!"},
    ),
    (clock.season, "int", {12: 1, 1: 1, 2: 1, 3: 2, 5: 2, 6: 3, 8: 3, 9: 4, 11: 4}),
    (
        clock.hhmm_to_hour,
        "double",
        {5.0: 0, 1435.0: 14, 2400.0: 24, -5.0: -1, 1e300: None, None: None},
    ),
    (
        clock.time_of_day,
        "int",
        {-1: 4, 5: 0, 6: 1, 11: 1, 12: 2, 17: 2, 18: 3, 21: 3, 22: 4, 24: 4, None: 4},
    ),
    (
        clock.week_start,
        "date",
        {date(2023, 1, 1): date(2022, 12, 26), date(2023, 1, 2): date(2023, 1, 2)},
    ),
    (delays.is_delayed, "double", {-5.0: 0, 14.9: 0, 15.0: 1, None: 0}),
    (delays.delay_minutes, "double", {-5.0: 0, 14.0: 14, None: None}),
    (
        delays.delay_bracket,
        "double",
        {14.0: 0, 15.0: 1, 44.0: 1, 45.0: 2, 119.0: 2, 120.0: 3, None: None},
    ),
    (delays.is_severe_weather, "double", {50.0: 0, 51.0: 1, NAN: 0, None: 0}),
    (
        rain_bin,
        "double",
        {
            -0.01: None,
            0.0: "None",
            0.1: "Trace",
            0.5: "Light",
            1.1: "Heavy",
            1000.0: None,
        },
    ),
]


def apply(spark, function, data_type, values) -> list:
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return column(
        df.withColumn("value", function(F.col("value"))), "value", order_by="position"
    )


@pytest.mark.parametrize(
    "function, data_type, cases", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_edge_cases(spark, function, data_type, cases):
    assert apply(spark, function, data_type, cases) == list(cases.values())


def test_rounding_matches_numpy_on_ties(spark):
    values = np.arange(-4000, 4000) / 200
    rounded = apply(
        spark,
        lambda value: numeric.round_half_even(value, 2),
        "double",
        values.tolist(),
    )
    assert rounded == values.round(2).tolist()
    assert "-0.0" not in map(repr, rounded)


def test_unknown_code_maps_to_fallback_label(spark):
    def to_label(code):
        return numeric.map_labels(code, {"a": "Alpha"}, fallback=code)

    assert apply(spark, to_label, "string", ["a", "b", None]) == ["Alpha", "b", None]


def test_wall_clock_timestamp_ignores_session_time_zone_dst_gap(spark):
    def to_timestamp_on_dst_start(hhmm):
        return clock.minute_to_timestamp(
            clock.epoch_minute(F.lit(date(2019, 3, 10)), hhmm)
        )

    timestamps = apply(spark, to_timestamp_on_dst_start, "double", [230.0, 2400.0])
    assert timestamps == [datetime(2019, 3, 10, 2, 30), datetime(2019, 3, 11)]
