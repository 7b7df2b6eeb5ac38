"""Tests for CSV file ingestion, using a character-by-character parser as the reference."""

import math
import re

import pyarrow.parquet as pq

from tarmac.plans.ingest import jobs
from tarmac.plans.live.jobs import stream_flight_file_load
from tarmac.schemas import FLIGHT_RECORD
from tarmac.streaming.flights import FlightFileLoad
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    column,
    to_rows,
    write_tables,
)


def split_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def cast_value(text: str, data_type: str):
    if text in ("", "NA", "N/A", "n/a", "NaN", "NULL", "null", "None"):
        return None
    value = {"string": str, "int": int, "double": float}[data_type](text)
    if (data_type == "int" and abs(value) >= 2**31) or (
        data_type == "double" and not math.isfinite(value)
    ):
        raise ValueError(text)
    return value


def reference_file_load(data_dir: str) -> tuple[list[dict], list[dict], list[tuple]]:
    """Return the audit rows, the valid records, and a (file name, line number) pair for each malformed line."""
    audit_rows = []
    records = []
    bad_lines = []
    seen_names = set()
    for file in (
        pq.read_table(f"{data_dir}/flight_files.parquet").sort_by("file_id").to_pylist()
    ):
        name, text = file["file_name"], file.pop("content").removeprefix(
            "\N{ZERO WIDTH NO-BREAK SPACE}"
        )
        lines = [
            (line_no, line)
            for line_no, line in enumerate(re.split("\r?\n", text), start=1)
            if line
        ]
        header = (
            [field.lower() for field in split_fields(lines[0][1]) or []]
            if lines
            else []
        )
        audit_row = {
            **file,
            "status": "loaded",
            "missing_columns": None,
            "good_lines": 0,
            "bad_lines": 0,
        }
        if name in seen_names:
            audit_row["status"] = "repeat"
        elif not lines:
            audit_row["status"] = "empty"
        elif any(header.count(field) != 1 for field in FLIGHT_RECORD):
            audit_row |= {
                "status": "bad_header",
                "missing_columns": ",".join(sorted(FLIGHT_RECORD.keys() - header)),
            }
        for line_no, line in lines[1:] if audit_row["status"] == "loaded" else []:
            try:
                fields = dict(zip(header, split_fields(line) or [], strict=True))
                values = {
                    field: cast_value(fields[field], data_type)
                    for field, data_type in FLIGHT_RECORD.items()
                }
            except ValueError:
                bad_lines.append((name, line_no))
                audit_row["bad_lines"] += 1
            else:
                records.append({"file_name": name, "line_no": line_no, **values})
                audit_row["good_lines"] += 1
        seen_names.add(name)
        audit_rows.append(audit_row)
    return audit_rows, records, bad_lines


def places(lines_df) -> list[tuple]:
    return sorted((row["file_name"], row["line_no"]) for row in to_rows(lines_df))


def test_ingest_loads_valid_lines_and_quarantines_malformed_lines(
    spark, data_dir, folder
):
    _, records, bad_lines = reference_file_load(data_dir)
    assert records and bad_lines
    assert_same_rows(jobs.flight_csv_ingest(spark, data_dir, folder.path), records)
    assert places((folder / "quarantine/bad_lines").read()) == sorted(bad_lines)


def test_audit_accounts_for_every_file(spark, data_dir):
    assert_same_rows(
        jobs.flight_file_audit(spark, data_dir), reference_file_load(data_dir)[0]
    )


def test_stream_loads_cleaned_rows_from_each_file_exactly_once(
    spark, data_dir, folder, tmp_path
):
    audit_rows, records, bad_lines = reference_file_load(data_dir)
    raw_dir = write_tables(
        tmp_path / "raw",
        raw_flights=[{**row, "row_id": n} for n, row in enumerate(records)],
    )
    loaded_df = stream_flight_file_load(spark, data_dir, folder.path)

    cleaned = to_rows(run_reference_sql(raw_dir, "clean_flights"))
    expected = [
        {**records[row["row_id"]], **row, "dep_hour": row["dep_hour"] or 0}
        for row in cleaned
    ]
    assert_same_rows(
        loaded_df, [{name: row[name] for name in loaded_df.columns} for row in expected]
    )

    file_load = FlightFileLoad(folder / "flight_file_load")
    assert places(file_load.bad_lines.read()) == sorted(bad_lines)
    rejected_file_ids = [
        row["file_id"] for row in audit_rows if row["status"] in ("empty", "bad_header")
    ]
    assert sorted(column(file_load.bad_files.read(), "file_id")) == rejected_file_ids
