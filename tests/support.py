"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac.plans.catalog import standalone_sql
from tarmac.schemas import INPUT_TABLES, ddl

DEFAULT_FLIGHT_RECORD = {
    "fl_date": "2022-03-08",
    "airline": "Example Air Inc.",
    "airline_code": "EX",
    "fl_number": 1,
    "origin": "AAAA",
    "dest": "BBBB",
    "crs_dep_time": "835",
    "dep_delay": "0.0",
    "arr_delay": "0.0",
    "cancelled": 0.0,
    "diverted": 0.0,
    "crs_elapsed_time": 90.0,
    "distance": 500.0,
}


def flight_records(*overrides: dict) -> list[dict]:
    """Build one raw flight record per dict of overrides to the defaults, with ``row_id`` starting at 1."""
    return [
        {**DEFAULT_FLIGHT_RECORD, "row_id": row_id, **fields}
        for row_id, fields in enumerate(overrides, start=1)
    ]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(ddl(INPUT_TABLES[name])))
    )


def create_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(
    data_dir: str, name: str, outer_query: str = "FROM result"
) -> pa.Table:
    """Run the named reference SQL in DuckDB, optionally applying an outer query to the ``result`` CTE."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_TABLES:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(
            f"WITH result AS ({standalone_sql(name)}) {outer_query}"
        ).to_arrow_table()


def to_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def column(table, name: str, order_by: str | None = None) -> list:
    rows = to_rows(table)
    return [
        row[name]
        for row in (sorted(rows, key=lambda row: row[order_by]) if order_by else rows)
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equality ignoring row order. Column order must match; floats are compared within ``tolerance``."""
    actual, expected = (
        sorted(to_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatched = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool and return the futures keyed by case.

    A job on small tables leaves most cores idle, so several run concurrently.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(func, case) for case in cases}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan: the initial plan before an action, or the final AQE plan after ``df.collect()``."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .treeString(True, False, 1000, False, False)
    )


def _sort_key(row: dict) -> list:
    non_float_keys = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_keys + [
        f"{value + 0.0:.7g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return type(actual) is type(expected) and actual == expected
