"""Small test cases with expected rows computed by hand, independently of both the jobs and their reference SQL."""

import math
from datetime import date

import pytest

from tarmac.plans.catalog import all_jobs
from tests.support import flight_records, write_tables

EXAMPLE, OTHER = "Example Air Inc", "Other Lines"


def make_airport_row(
    row_id: int, code: str, latitude: float | None, longitude: float
) -> dict:
    location = {
        "latitude_deg": latitude,
        "longitude_deg": longitude,
        "municipality": "Town",
        "iso_region": "US-QA",
    }
    return {
        "row_id": row_id,
        "iata_code": code,
        "name": "Field",
        "type": "small_airport",
        "iso_country": "US",
        **location,
    }


def reading(airport: str, hour: int, **measurements: float | None) -> dict:
    return {
        "airport_code": airport,
        "fl_date": date(2022, 3, 8),
        "dep_hour": hour,
        **measurements,
    }


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    """Five in-scope flights: three from AAAA at 8:35 on Tuesday 8 March 2022, and two on another airline in July."""
    other_airline = {"airline": OTHER, "airline_code": "OL", "origin": "BBBB"}
    flights = flight_records(
        {
            "dep_delay": "15",
            "arr_delay": "30",
            "delay_due_carrier": 10.0,
            "delay_due_nas": 20.0,
        },
        {"dep_delay": "-5", "distance": None},
        {"dep_delay": "n/a", "distance": 400.0},
        {
            **other_airline,
            "fl_date": "2022-07-02",
            "dest": "AAAA",
            "crs_dep_time": "2400",
            "dep_delay": "0.25",
        },
        {
            **other_airline,
            "fl_date": "2022-07-01",
            "dest": "CCCC",
            "crs_dep_time": "soon",
            "dep_delay": "0",
        },
        {"dep_delay": "99", "cancelled": 1.0},
        {"dep_delay": "99", "fl_date": "2020-03-08"},
    )
    outcomes = [(0, 0.2, 0), (0, 0.5, 1), (14, 0.8, 0), (15, 0.5, 1), (120, 0.8, 3)]
    scores = [
        {
            **{
                "score_id": score_id,
                "model_version": "v1",
                "fl_date": date(2022, 1, 1),
            },
            **{"actual_delay": actual_delay, "delay_prob": delay_prob},
            "bracket_probs": [
                0.7 if bracket == predicted_bracket else 0.1 for bracket in range(4)
            ],
        }
        for score_id, (actual_delay, delay_prob, predicted_bracket) in enumerate(
            outcomes
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        raw_flights=flights,
        raw_airports=[
            make_airport_row(1, "AAAA", 40.0, -75.0),
            make_airport_row(2, "AAAA", 1.0, 1.0),
        ],
        weather_cache=[
            reading("AAAA", 8, precipitation=0.2, windspeed=10.0, weathercode=3.0),
            reading("AAAA", 8, precipitation=0.3, windspeed=4.0, weathercode=61.0),
        ],
        holiday_dates=[
            {"holiday_date": date(2022, 7, 4), "holiday_name": "Independence Day"}
        ],
        score_log=[*scores, scores[0]],
    )


EXPECTED = {
    # The second airline's mean of 0.125 rounds half to even.
    "delays_by_airline": [
        (EXAMPLE, "EX", 2022, 3, 3, 1, 3.33, 10, 10 / 3, 0, 20 / 3, 0, 1 / 3),
        (OTHER, "OL", 2022, 7, 2, 0, 0.12, 0, 0, 0, 0, 0, 0),
    ],
    "delays_by_airport": [
        ("AAAA", 3, 1, 3.33, 1 / 3, "Field", "Town", "QA", 40, -75, "small_airport"),
        ("BBBB", 2, 0, 0.12, 0, None, None, None, None, None, None),
    ],
    "delays_by_time": [
        (0, 4, 7, 3, 1, 0, 0, 0, "Friday", "Summer", "Jul"),
        (8, 1, 3, 2, 3, 1, 3.33, 1 / 3, "Tuesday", "Spring", "Mar"),
        (24, 5, 7, 3, 1, 0, 0.25, 0, "Saturday", "Summer", "Jul"),
    ],
    "delay_reasons": [
        (EXAMPLE, 2022, 3.333, 0, 6.667, 0, 0, 3),
        (OTHER, 2022, 0, 0, 0, 0, 0, 2),
    ],
    # Hourly precipitation sums to 0.5 and the maximum wind speed is 10; each is the upper bound of a bin.
    "weather_impact": [
        ("Calm (<10mph)", 3, 1, 5, 1 / 3, "Wind Speed"),
        ("Light", 3, 1, 5, 1 / 3, "Precipitation"),
    ],
    # A probability of exactly 0.5 counts as a negative prediction.
    "binary_metrics": [("v1", 1, 1, 1, 2, 0.6, 0.5, 0.5, 0.5)],
    # Of the six positive-negative pairs, three are ranked correctly and two are tied.
    "roc_auc": [("v1", 2, 3, 4 / 6)],
    "validation_log_loss": [
        ("v1", "binary", 5, -math.log(0.8 * 0.5 * 0.2 * 0.5 * 0.8) / 5),
        ("v1", "bracket", 5, -math.log(0.7**4 * 0.1) / 5),
    ],
    "classification_report": [
        ("v1", "Long Delay (120+ mins)", 1, 1, 1, 1),
        ("v1", "Medium Delay (45-120 mins)", 0, 0, 0, 0),
        ("v1", "On Time (<15 mins)", 1, 2 / 3, 0.8, 3),
        ("v1", "Short Delay (15-45 mins)", 0.5, 1, 2 / 3, 1),
        ("v1", "accuracy", 0.8, 0.8, 0.8, 5),
        ("v1", "macro avg", 0.625, 2 / 3, 37 / 60, 5),
        ("v1", "weighted avg", 0.9, 0.8, 61 / 75, 5),
    ],
}


def assert_rows(result_df, expected: list[tuple]) -> None:
    assert sorted(map(tuple, result_df.collect())) == [
        pytest.approx(row) for row in expected
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_reports_and_metrics(spark, example_dir, name):
    assert_rows(all_jobs()[name](spark, example_dir), EXPECTED[name])


def test_routes_below_min_flights_are_excluded(spark, example_dir):
    routes_df = all_jobs()["delays_by_route"](spark, example_dir, min_flights=3)
    assert_rows(
        routes_df,
        [
            (
                "AAAA",
                "BBBB",
                3,
                1,
                3.33,
                450,
                1 / 3,
                40,
                -75,
                "Town",
                "QA",
                None,
                None,
                None,
                None,
            )
        ],
    )


def test_feature_matrix(spark, example_dir):
    features_df = all_jobs()["feature_matrix"](spark, example_dir)
    expected = [
        *[(row_id, 1 / 3, 1 / 3, 1, 0, 1, 3, 0, 0, 1) for row_id in (1, 2, 3)],
        (4, 0, 0, 0, 1, 4, 1, 1, 1, 0),
        (5, 0, 0, 0, 0, 0, 1, 1, 1, 2),
    ]
    assert_rows(features_df.select("row_id", *features_df.columns[-9:]), expected)


def test_missed_connections_at_layover_boundaries(spark, tmp_path):
    def make_onward_leg(
        flight_number: int, dep_time: str, dep_delay: str, dest: str = "CCCC"
    ) -> dict:
        leg = {
            "fl_date": "2022-03-09",
            "origin": "BBBB",
            "dest": dest,
            "crs_arr_time": 600.0,
        }
        return {
            **leg,
            "fl_number": flight_number,
            "crs_dep_time": dep_time,
            "dep_delay": dep_delay,
        }

    # The first leg is scheduled to arrive at 0:10 the next day and lands at 0:30.
    flights = flight_records(
        {"crs_dep_time": "2200", "crs_arr_time": 10.0, "arr_delay": "20"},
        *[
            make_onward_leg(2, "39", "0"),
            make_onward_leg(3, "40", "19"),
            make_onward_leg(4, "40", "20"),
            make_onward_leg(5, "410", "0"),
        ],
        *[
            make_onward_leg(6, "411", "0"),
            make_onward_leg(7, "100", "-5", dest="AAAA"),
            make_onward_leg(5, "410", "1"),
        ],
    )
    connections_df = all_jobs()["missed_connections"](
        spark, write_tables(tmp_path, raw_flights=flights)
    )
    assert_rows(connections_df, [("BBBB", "EX", 2022, 3, 1, 1 / 3)])


def test_weather_falls_back_to_nearest_airport_with_a_reading(spark, tmp_path):
    # The airports are on the equator near the date line. One degree is 111.19 km, so two degrees is out of range.
    longitudes = {"AAAA": 179.5, "NEAR": -179.5, "NEXT": 178.0, "FAR": 177.5}
    airports_by_hour = {
        8: ["AAAA", "NEAR"],
        9: ["NEAR", "NEXT"],
        10: ["NEXT", "FAR"],
        11: ["FAR"],
    }
    data_dir = write_tables(
        tmp_path,
        raw_flights=flight_records(
            *[{"crs_dep_time": f"{hour}00"} for hour in airports_by_hour]
        ),
        raw_airports=[
            make_airport_row(row_id, code, 0.0, lon)
            for row_id, (code, lon) in enumerate(longitudes.items())
        ],
        weather_cache=[
            *[
                reading(code, hour, weathercode=1.0)
                for hour, codes in airports_by_hour.items()
                for code in codes
            ],
            reading("NEAR", 10, weathercode=None, temperature=5.0),
        ],
    )
    km_per_degree = math.tau * 6371 / 360
    matched_df = all_jobs()["nearby_airport_weather"](spark, data_dir).select(
        "row_id", "weather_airport", "distance_km"
    )
    assert_rows(
        matched_df,
        [
            (1, "AAAA", 0),
            (2, "NEAR", km_per_degree),
            (3, "NEXT", 1.5 * km_per_degree),
            (4, None, None),
        ],
    )
