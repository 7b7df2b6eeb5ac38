"""Tests for reading input tables from Parquet and CSV and writing the cleaned tables."""

import csv
import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tarmac import storage
from tarmac.plans.ingest import jobs
from tarmac.plans.weather.jobs import weather_enrichment
from tarmac.schemas import MissingColumnsError
from tarmac.session import session_settings
from tarmac.sources.csv_files import csv_scan
from tests.support import (
    arrow_table,
    assert_same_rows,
    run_reference_sql,
    column,
    flight_records,
    to_rows,
    write_tables,
)


def write_as_csv(source_dir: str, table_name: str, target_dir: Path) -> None:
    """Export a Parquet table to CSV in file order, with no row_id, reversed upper-case columns and one extra column."""
    table = (
        pq.read_table(f"{source_dir}/{table_name}.parquet")
        .sort_by("row_id")
        .drop_columns("row_id")
    )
    col_names = table.column_names[::-1]
    with open(
        target_dir / f"{table_name}.csv", "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.writer(file)
        writer.writerow([*map(str.upper, col_names), "REMARK"])
        writer.writerows(
            [*(row[col_name] for col_name in col_names), 'a "b", c']
            for row in table.to_pylist()
        )


def test_csv_and_parquet_inputs_produce_same_cleaned_rows(spark, tiny_dir, tmp_path):
    for table_name in ("raw_flights", "raw_airports"):
        write_as_csv(tiny_dir, table_name, tmp_path)
    assert_same_rows(
        jobs.clean_airports(spark, str(tmp_path)),
        run_reference_sql(tiny_dir, "clean_airports"),
    )
    expected = run_reference_sql(tiny_dir, "clean_flights").drop_columns("row_id")
    assert_same_rows(jobs.clean_flights(spark, str(tmp_path)).drop("row_id"), expected)


def test_csv_row_ids_follow_file_order_across_splits_and_files(spark, tmp_path):
    for filename, numbers in (("a.csv", range(1, 1500)), ("b.csv", range(1500, 5001))):
        (tmp_path / filename).write_text(
            "N\n" + "".join(f"{number}.0\n" for number in numbers)
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = to_rows(csv_scan(spark, str(tmp_path), {"row_id": "bigint", "n": "int"}))
    assert len(rows) == 5000 and all(row["row_id"] == row["n"] for row in rows)


def test_csv_scan_resolves_headers_per_file_and_quarantines_malformed_lines(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text("\ufeffA,B\n12.0,1.5\n12.7,1d\nshort\n")
    (input_dir / "2.csv").write_text(
        '\nb,note,a\r\n0x1p3,"x, y",3\r\n1,2,3,long\r\n4.5e1,,\r\n'
    )
    (input_dir / "3.csv").write_text("")
    (input_dir / "4.csv.gz").write_bytes(gzip.compress(b"b,a\n2,7\n"))
    df = csv_scan(
        spark,
        str(input_dir),
        {"row_id": "bigint", "a": "int", "b": "double"},
        quarantine=folder,
    )
    assert sorted(df.collect()) == [
        (1, 12, 1.5),
        (2, None, None),
        (4, 3, None),
        (6, None, 45.0),
        (7, 7, 2.0),
    ]
    assert sorted((row.file[-5:], row.line) for row in folder.read().collect()) == [
        ("1.csv", "short"),
        ("2.csv", "1,2,3,long"),
    ]


def test_error_lists_all_missing_columns(spark, tmp_path):
    pq.write_table(
        arrow_table("raw_flights", []).drop_columns(["dest", "taxi_in"]),
        tmp_path / "raw_flights.parquet",
    )
    (tmp_path / "raw_airports.csv").write_text("name,type\nField,small_airport\n")
    with pytest.raises(MissingColumnsError, match="dest, taxi_in"):
        jobs.clean_flights(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="latitude_deg.*iata_code"):
        jobs.clean_airports(spark, str(tmp_path))


def test_error_includes_missing_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_flights.parquet"):
        jobs.study_flights(spark, str(tmp_path))


def test_cleaning_overwrites_output_and_quarantines_invalid_dates(
    spark, tiny_dir, tmp_path, folder
):
    records = flight_records(
        {}, {"fl_date": "2022-02-30"}, {"fl_date": "soon", "cancelled": 1.0}
    )
    jobs.clean_flights(spark, tiny_dir, folder.path)
    jobs.clean_flights(spark, write_tables(tmp_path, raw_flights=records), folder.path)
    assert column((folder / "clean_flights").read(), "row_id") == [1]
    assert column((folder / "quarantine/undated_flights").read(), "row_id") == [2]


def test_folder_with_unrelated_files_is_not_overwritten(spark, tiny_dir, tmp_path):
    notes_path = tmp_path / "clean_airports" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        jobs.clean_airports(spark, tiny_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        storage.Folder(spark, str(notes_path)).write(spark.range(1))
    assert notes_path.read_text() == "keep me"


def test_holidays_and_weather_are_optional_inputs(spark, tmp_path):
    flight_dates = [
        "2019-07-01",
        "2019-07-02",
        "2019-07-06",
        "2019-07-07",
        "2019-12-31",
    ]
    records = flight_records(
        *[{"fl_date": flight_date} for flight_date in flight_dates]
    )
    enriched_df = weather_enrichment(
        spark, write_tables(tmp_path, raw_flights=records, raw_airports=[])
    )
    assert column(enriched_df, "is_holiday", order_by="row_id") == [0, 1, 1, 0, 0]
    assert column(enriched_df, "temperature") == [15.0] * 5


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    shared_path = storage.shared_folder(spark).path
    assert shared_path == spark.conf.get("spark.checkpoint.dir", shared_path)
    assert storage.scratch_folder(spark).path.startswith(shared_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(spark)
