"""Tests for the warehouse in the Spark catalog and its copy in a JDBC database."""

import pytest
from pyspark.sql import functions as F

from tarmac.plans.ingest.jobs import load_warehouse, open_warehouse
from tarmac.plans.inputs import Inputs
from tarmac.session import session_settings
from tarmac.sources.database import CONNECTIONS_SETTING, URL_SETTING, Database
from tarmac.sources.warehouse import TABLES, InvalidLoadError, Warehouse
from tarmac.storage import Folder
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    column,
    get_physical_plan,
    to_rows,
)


def test_load_overwrites_all_year_partitions_and_is_readable_from_new_catalog(
    spark, awkward_dir, tiny_dir, folder
):
    load_warehouse(spark, awkward_dir, folder.path)
    assert_same_rows(
        open_warehouse(folder).table("flights"),
        run_reference_sql(awkward_dir, "loaded_flights"),
    )
    assert_same_rows(
        load_warehouse(spark, tiny_dir, folder.path),
        run_reference_sql(tiny_dir, "load_warehouse"),
    )
    assert {
        table.name
        for table in spark.catalog.listTables(open_warehouse(folder).database)
    } == set(TABLES)

    reopened = Warehouse(folder / "warehouse", database="reopened")
    assert_same_rows(
        reopened.table("flights"), run_reference_sql(tiny_dir, "loaded_flights")
    )
    assert_same_rows(
        reopened.table("airports"), run_reference_sql(tiny_dir, "loaded_airports")
    )
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        reopened.table("flights").filter("year = 2022")
    )


@pytest.mark.parametrize("code", ["SAME", None], ids=["repeated", "null"])
def test_load_with_invalid_airport_key_preserves_existing_data(
    spark, tiny_dir, folder, code
):
    audit_before = to_rows(load_warehouse(spark, tiny_dir, folder.path))
    inputs = Inputs(spark, tiny_dir)
    warehouse = open_warehouse(folder)
    invalid_airports_df = inputs.airports.withColumn(
        "airport_code", F.lit(code).cast("string")
    )
    with pytest.raises(InvalidLoadError):
        warehouse.load(invalid_airports_df, inputs.clean_flights.limit(1))
    assert_same_rows(warehouse.audit(), audit_before)


def test_mid_write_failure_preserves_existing_data_until_tables_are_recreated(
    spark, tiny_dir, folder
):
    audit_before = to_rows(load_warehouse(spark, tiny_dir, folder.path))
    inputs = Inputs(spark, tiny_dir)
    warehouse = open_warehouse(folder)
    failing_df = inputs.clean_flights.withColumn(
        "distance", F.expr("if(year = 2023, raise_error('disk full'), 1D)")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.load(inputs.airports.limit(1), failing_df)
    for instance in (
        warehouse,
        Warehouse(folder / "warehouse", database="after_failure"),
    ):
        assert_same_rows(instance.audit(), audit_before)
    warehouse.recreate_tables()
    assert [warehouse.table(table).count() for table in TABLES] == [0] * 4


def test_load_avoids_sort_and_does_not_modify_caller_session(
    spark, tiny_dir, folder, monkeypatch
):
    warehouse = open_warehouse(folder)
    original_write = Folder.write
    observed = []
    warehouse.create_tables()

    def write_plan_has_sort(session) -> bool:
        table_name = f"{warehouse.database}.flights"
        return (
            "Sort ["
            in session.sql(
                f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {table_name}"
            ).first()[0]
        )

    def spy_write(target_folder, df, partition_by):
        write_session = df.sparkSession
        observed.append(
            (
                write_plan_has_sort(write_session),
                write_plan_has_sort(spark),
                write_session.conf.get("spark.sql.session.timeZone"),
            )
        )
        original_write(target_folder, df, partition_by)

    monkeypatch.setattr(Folder, "write", spy_write)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        warehouse.replace("flights", Inputs(spark, tiny_dir).clean_flights)
    assert observed == [(False, True, "Asia/Tokyo")]
    assert not spark.catalog.listTables("global_temp", "tarmac_*")


def test_no_rows_are_lost_when_year_partitions_exceed_task_open_file_limit(
    spark, tiny_dir, folder
):
    flights_df = (
        Inputs(spark, tiny_dir)
        .clean_flights.withColumn("year", F.expr("int(1950 + row_id % 60)"))
        .coalesce(1)
    )
    warehouse = open_warehouse(folder)
    warehouse.replace("flights", flights_df)
    assert_same_rows(
        warehouse.table("flights").select("row_id", "year"),
        to_rows(flights_df.select("row_id", "year")),
    )


def test_database_tables_round_trip_over_parallel_connections(spark, tiny_dir, folder):
    database = Database.from_session(spark)
    expected = run_reference_sql(tiny_dir, "loaded_flights")
    for _ in range(2):
        database.replace("flights", spark.createDataFrame(expected), folder)
    flights_df = database.table("flights")
    assert flights_df.rdd.getNumPartitions() == database.connections
    assert_same_rows(flights_df, expected)
    assert column(database.query('SELECT count(*) AS "n" FROM flights'), "n") == [
        expected.num_rows
    ]


def test_only_chunk_duplicated_by_task_retry_is_reloaded(
    spark, tiny_dir, folder, monkeypatch
):
    original_append = Database._append
    loaded_chunks = []

    def duplicate_chunk_on_first_append(database, df, target, table):
        original_append(database, df, target, table)
        if not df.isEmpty():
            if not loaded_chunks:
                original_append(database, df.filter("chunk = 1"), target, table)
            loaded_chunks.append(set(column(df, "chunk")))

    monkeypatch.setattr(Database, "_append", duplicate_chunk_on_first_append)
    with session_settings(spark, {CONNECTIONS_SETTING: "2"}):
        database = Database.from_session(spark)
    database.replace("airports", Inputs(spark, tiny_dir).airports, folder)
    assert loaded_chunks == [{0, 1}, {1}]
    assert_same_rows(
        database.table("airports"), run_reference_sql(tiny_dir, "loaded_airports")
    )


def test_database_load_quarantines_invalid_rows_and_preserves_existing_data_on_failure(
    spark, folder, monkeypatch
):
    rows = [
        ("fine", 0.5, 1),
        ("x" * 101, 0.5, 2),
        ("endless", float("-inf"), 3),
        (None, None, 4),
    ]
    importance_df = spark.createDataFrame(
        rows, "feature_name string, shap_value double, rank int"
    )
    database = Database.from_session(spark)
    database.replace("feature_importance", importance_df, folder)
    assert column(folder.read(), "rank", "rank") == [2, 3]

    monkeypatch.setattr("tarmac.sources.database._LOAD_ATTEMPTS", 0)
    with pytest.raises(RuntimeError, match="wrong row counts"):
        database.replace("feature_importance", importance_df.limit(1), folder)
    assert column(database.table("feature_importance"), "rank", "rank") == [1, 4]


def test_database_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.from_session(spark)
