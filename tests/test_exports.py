"""Tests for CSV exports, read back with Spark and Python's ``csv`` module."""

import csv
from pathlib import Path

from tarmac.plans.ingest.jobs import open_warehouse
from tarmac.plans.reports.jobs import export_dashboard_reports
from tarmac.plans.scoring import jobs as scoring
from tarmac.sources.csv_files import csv_sink, read_export
from tests.support import assert_same_rows, column, to_rows


def read_csv(folder) -> tuple[list[str], list[dict]]:
    header, rows = None, []
    for path in sorted(Path(folder.path).glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            header, rows = reader.fieldnames, rows + list(reader)
    return header, rows


def test_edge_case_values_round_trip(spark, folder):
    texts = [
        None,
        "",
        " padded ",
        "None",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#hash",
        '"',
        "\xfc",
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, -1e22, float("inf"), float("-inf")]
    rows = [(text, number) for text in texts for number in numbers]
    df = spark.createDataFrame(rows, "text string, number double")
    csv_sink(df, folder)
    assert_same_rows(read_export(folder, df.schema), df, tolerance=0)
    assert "\n,\n" in "".join(
        path.read_text() for path in Path(folder.path).glob("*.csv")
    )


def test_empty_report_overwrites_previous_export_and_keeps_header(
    spark, tiny_dir, empty_dir, folder
):
    export_dashboard_reports(spark, tiny_dir, folder.path)
    for report in to_rows(export_dashboard_reports(spark, empty_dir, folder.path)):
        header, rows = read_csv(folder / "exports" / report["report"])
        assert (len(header), rows) == (report["column_count"], [])
        assert (report["row_count"], report["total_flights"]) == (0, None)


def test_shap_importance_exports_in_rank_order_and_logs_top_ten(
    spark, tiny_dir, folder, caplog
):
    caplog.set_level("INFO", "tarmac")
    importance_df = scoring.shap_importance(spark, tiny_dir, folder.path)
    assert_same_rows(
        open_warehouse(folder).table("feature_importance"),
        importance_df.drop("feature_code"),
    )
    header, rows = read_csv(folder / "exports/shap_importance")
    assert header == importance_df.columns
    assert [int(row["rank"]) for row in rows] == list(range(1, 24))
    assert all(
        row["feature_name"] in message
        for row, message in zip(rows[:10], caplog.messages, strict=True)
    )


def test_large_export_is_split_into_files_preserving_sort_order(spark, folder):
    df = spark.range(300_000, numPartitions=1)
    csv_sink(df, folder / "parts", ["id"])
    row_counts = [
        len(path.read_text().splitlines()) - 1
        for path in sorted(Path(folder.path).glob("parts/*.csv"))
    ]
    assert row_counts == [250_000, 50_000]
    assert column(read_csv(folder / "parts")[1], "id") == list(map(str, range(300_000)))

    csv_sink(df, folder / "whole", file_name="report.csv")
    assert read_export(folder / "whole/report.csv").count() == 300_000
