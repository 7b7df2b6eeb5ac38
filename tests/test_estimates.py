"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tarmac.operators.distributions import NETWORK_ENTITIES
from tarmac.plans.analytics import jobs
from tests.support import run_reference_sql, to_rows


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for flight in to_rows(
        run_reference_sql(data_dir, "study_flights", "FROM result ORDER BY dep_delay")
    ):
        for group in (("airport", flight["origin"]), ("all", "")):
            delays[group].append(flight["dep_delay"])

    estimates = to_rows(jobs.approx_airport_delay_quantiles(spark, data_dir))
    assert sorted((row["scope"], row["origin"]) for row in estimates) == sorted(delays)
    for row in estimates:
        values = delays[row["scope"], row["origin"]]
        assert row["total_flights"] == len(values)
        assert row["p50"] <= row["p90"] <= row["p95"] <= row["p99"]
        for percentile in (50, 90, 95, 99):
            min_rank = bisect_left(values, row[f"p{percentile}"])
            max_rank = bisect_right(values, row[f"p{percentile}"])
            assert min_rank < max_rank
            assert min_rank <= (percentile / 100 + 0.005) * len(values) + 1
            assert max_rank >= (percentile / 100 - 0.005) * len(values) - 1


def test_network_size_error_is_within_five_percent_and_sketch_size_is_bounded(
    spark, data_dir, folder
):
    flights_by_period = defaultdict(list)
    for flight in to_rows(run_reference_sql(data_dir, "clean_flights")):
        year, month, _ = flight["fl_date"].isoformat().split("-")
        for period in (f"{year}-{month}", year, "all"):
            flights_by_period[period].append(flight)

    estimates = to_rows(jobs.approx_network_size(spark, data_dir, folder.path))
    assert sorted(row["period"] for row in estimates) == sorted(flights_by_period)
    for row in estimates:
        flights = flights_by_period[row["period"]]
        assert row["total_flights"] == len(flights)
        for name, columns in NETWORK_ENTITIES.items():
            distinct_keys = {
                tuple(flight[column] for column in columns) for flight in flights
            }
            assert row[name] == pytest.approx(
                sum(None not in key for key in distinct_keys), rel=0.05, abs=2
            )
    sketches = to_rows((folder / "network_sketches").read())
    assert max(len(row[name]) for row in sketches for name in NETWORK_ENTITIES) < 20_000
