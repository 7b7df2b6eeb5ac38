"""Tests for missed connections on a dense synthetic schedule, using an all-pairs join as the reference."""

import random

import pytest

from tarmac.plans.analytics.jobs import missed_connections
from tarmac.session import session_settings
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    flight_records,
    write_tables,
)

NUM_LEGS = 3_000


@pytest.fixture(scope="module")
def schedule(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    airports = ["HUB", "HUB", "HUB", "hub", "AAAA", "BBBB"]
    delays = [None, "-1e300", "-10", "0", "0.5", "10", "30", "210", "2000"]
    legs = [
        {
            "fl_number": flight_number,
            "fl_date": rng.choice(
                ["1969-12-31", "1970-01-01", "2022-12-31", "2023-01-01", "2023-01-02"]
            ),
            "airline_code": rng.choice(["EX", "EY"]),
            "origin": rng.choice(airports),
            "dest": rng.choice(airports),
            "crs_dep_time": str(rng.randrange(0, 2401, 10)),
            "crs_arr_time": float(rng.randrange(0, 2401, 10)),
            "dep_delay": rng.choice(delays),
            "arr_delay": rng.choice(delays[2:]),
        }
        for flight_number in range(NUM_LEGS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("schedule"), raw_flights=flight_records(*legs)
    )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_counts_are_exact_across_batches_days_and_years(spark, schedule, batch_rows):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert_same_rows(
            missed_connections(spark, schedule),
            run_reference_sql(schedule, "missed_connections"),
        )


def test_fan_out_is_at_most_three_rows_per_leg(spark, schedule):
    def get_max_output_rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        child_maxima = [
            get_max_output_rows(children.apply(index))
            for index in range(children.size())
        ]
        return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        connections_df = missed_connections(spark, schedule)
        connections_df.collect()
    assert (
        NUM_LEGS
        <= get_max_output_rows(connections_df._jdf.queryExecution().executedPlan())
        <= 3 * NUM_LEGS
    )
