"""Incrementally maintained tables give the same result regardless of arrival order or restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tarmac.plans.live import jobs
from tarmac.sources.batch_tables import BatchTable
from tarmac.storage import Folder, shared_folder
from tarmac.streaming import feeds, flights, models, weather
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    flight_records,
    create_input_df,
    to_rows,
    run_concurrently,
    write_tables,
)

STREAMS = {
    "stream_airport_hourly_delays": (flights.AirportHourlyDelays, ["raw_flights"]),
    "stream_route_delay_rates": (flights.RouteDelayRates, ["raw_flights"]),
    "stream_disruption_episodes": (flights.DisruptionEpisodes, ["raw_flights"]),
    "stream_weather_ingest": (weather.WeatherIngest, ["weather_responses"]),
    "stream_severe_weather_alerts": (
        weather.SevereWeatherAlerts,
        ["raw_flights", "weather_cache"],
    ),
    "stream_model_monitor": (models.ModelMonitor, ["score_log"]),
}
RESUMABLE_JOBS = [
    *STREAMS,
    "stream_delay_scoring",
    "stream_flight_file_load",
    "flight_upsert",
    "monthly_report_refresh",
]


@pytest.fixture(scope="module")
def after_shuffled_arrival(spark, tmp_path_factory):
    """Return each streaming query's result after its input rows arrive in random order during a single run."""
    root = Folder(spark, str(tmp_path_factory.mktemp("shuffled")))

    def run_stream(name: str):
        (table_cls, sources), folder, source_rows = (
            STREAMS[name],
            root / name,
            awkward_data.tables(),
        )
        for source in sources:
            random.Random(1).shuffle(source_rows[source])
        table = table_cls(folder)
        streams = [
            feeds.read_landing(
                folder / source, create_input_df(spark, source, []).schema
            )
            for source in sources
        ]
        query = feeds.start(table.writer(*streams), folder)
        try:
            for batch_index in range(3):
                for source in sources:
                    staged = (folder / source).draft(
                        create_input_df(
                            spark, source, source_rows[source][batch_index::3]
                        )
                    )
                    staged.publish_as(folder / source / f"drop_{batch_index}")
                # Wait twice: the first call may return after a file listing that started before the files landed.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
        assert query.lastProgress["batchId"] >= 2
        return to_rows(table.read())

    return run_concurrently(run_stream, STREAMS)


@pytest.fixture(scope="module")
def stopped_and_resumed(spark, awkward_dir, tmp_path_factory):
    """Return the outcomes of a run that fails just after a write in its second batch, and of the resumed run."""
    output_dir = str(tmp_path_factory.mktemp("resumed"))
    original_append = BatchTable.append

    def append_then_fail(table, df, batch_id):
        result = original_append(table, df, batch_id)
        if len(table.batches()) == 2:
            raise OSError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "append", append_then_fail)
        stopped = run_concurrently(
            lambda name: getattr(jobs, name)(spark, awkward_dir, output_dir),
            RESUMABLE_JOBS,
        )
    resumed = run_concurrently(
        lambda name: getattr(jobs, name)(spark, awkward_dir, output_dir, batches=1),
        RESUMABLE_JOBS,
    )
    return stopped, resumed


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_rows(after_shuffled_arrival, awkward_dir, name):
    assert_same_rows(
        after_shuffled_arrival[name].result(), run_reference_sql(awkward_dir, name)
    )


def test_feed_delivers_each_row_exactly_once_with_sparse_ids(spark):
    ids = [-(2**62), -1, 5, 6, 7, 2**62 + 1, 2**62 + 2]
    feed = feeds.Feed(
        spark.createDataFrame([(n,) for n in ids], "id bigint"), F.col("id")
    )
    batches = [
        sorted(row.id for row in batch_df.collect()) for _, batch_df in feed.batches(3)
    ]
    assert len(batches) == 3 and sum(batches, []) == ids
    assert list(feed.batches(3, after=ids[-1])) == []


def test_late_readings_added_between_runs_are_processed(spark, tmp_path, folder):
    def make_storm_reading(airport: str, day: int, hour: int) -> dict:
        return {
            "airport_code": airport,
            "fl_date": date(2022, 3, day),
            "dep_hour": hour,
            "weathercode": 95.0,
        }

    records = flight_records(
        {}, {"fl_date": "2022-03-01"}, {"fl_date": "2022-03-02", "origin": "CCCC"}
    )
    readings = [
        make_storm_reading("AAAA", 8, 8),
        make_storm_reading("AAAA", 1, 8),
        make_storm_reading("AAAA", 8, 7),
        make_storm_reading("CCCC", 2, 6),
    ]
    for num_readings in (1, 4, 4):
        data_dir = write_tables(
            tmp_path / "input",
            raw_flights=records,
            weather_cache=readings[:num_readings],
        )
        alerts = to_rows(
            jobs.stream_severe_weather_alerts(spark, data_dir, folder.path, batches=1)
        )
        assert len(alerts) == num_readings
        assert_same_rows(
            alerts, run_reference_sql(data_dir, "stream_severe_weather_alerts")
        )
    assert (
        folder / "severe_weather_alerts/landing/readings/upto_*"
    ).read().count() == 4


def test_micro_batches_clean_up_scratch_data(spark, folder):
    def list_scratch_paths() -> set[Path]:
        return set(
            Path(shared_folder(spark).absolute().removeprefix("file:")).rglob("*")
        )

    file_load = flights.FlightFileLoad(folder / "load")
    episodes = flights.DisruptionEpisodes(folder / "episodes")
    tables = awkward_data.tables()
    paths_before = list_scratch_paths()

    def run_micro_batches(stream: tuple) -> None:
        query, source = stream
        for batch_id in range(10):
            query.apply(
                create_input_df(spark, source, tables[source][batch_id::10]), batch_id
            )

    for future in run_concurrently(
        run_micro_batches, [(file_load, "flight_files"), (episodes, "raw_flights")]
    ).values():
        future.result()
    assert list_scratch_paths() <= paths_before


def test_refresh_rewrites_only_month_partitions_with_new_records(
    spark, tmp_path, folder
):
    def list_partition_files(month: int) -> set:
        return set(
            (
                Path(folder.path) / f"monthly_report/report/year=2022/month={month}"
            ).iterdir()
        )

    records = flight_records(
        *[{"fl_date": f"2022-0{month}-01"} for month in (1, 2, 2, 1)]
    )
    jobs.monthly_report_refresh(
        spark, write_tables(tmp_path / "early", raw_flights=records[:3]), folder.path
    )
    january_files = list_partition_files(1)
    february_files = list_partition_files(2)
    report_df = jobs.monthly_report_refresh(
        spark, write_tables(tmp_path / "late", raw_flights=records), folder.path
    )
    assert {row["month"]: row["total_flights"] for row in to_rows(report_df)} == {
        1: 2,
        2: 2,
    }
    assert (
        list_partition_files(1) != january_files
        and list_partition_files(2) == february_files
    )


def test_cancellation_retracts_flight_and_its_route(spark, tmp_path):
    updates = [{"cancelled": 1.0}, {"dest": "CCCC", "dep_delay": "15"}]
    records = flight_records({"dep_delay": "90"}, {"dest": "CCCC"}, *updates)
    routes_df = jobs.stream_route_delay_rates(
        spark, write_tables(tmp_path, raw_flights=records), batches=2
    )
    assert [tuple(row) for row in routes_df.collect()] == [("AAAA", "CCCC", 1, 1, 1.0)]


def test_late_record_merges_two_episodes(spark, tmp_path):
    dep_times = ["800", "900", "1100", "1130", "1231", "1000"]
    records = flight_records(
        *[{"crs_dep_time": dep_time, "dep_delay": "20"} for dep_time in dep_times]
    )
    episodes_df = jobs.stream_disruption_episodes(
        spark, write_tables(tmp_path, raw_flights=records)
    )
    assert [tuple(row) for row in episodes_df.collect()] == [
        ("AAAA", datetime(2022, 3, 8, 8), datetime(2022, 3, 8, 11, 30), 5, 100.0)
    ]
