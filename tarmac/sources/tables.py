"""Read input tables from a data directory. Each is stored as ``<name>.parquet`` or ``<name>.csv`` with a header."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tarmac.schemas import INPUT_TABLES, ddl, require_columns
from tarmac.sources.csv_files import csv_scan
from tarmac.storage import Folder, empty_table

# The raw airports table has free text that may span lines, and is small enough to read without splitting files.
_MULTI_LINE_TABLES = {"raw_airports"}


def read_table(
    spark: SparkSession, data_dir: str, name: str, quarantine: Folder | None = None
) -> DataFrame:
    """Read an input table, resolving its schema's columns by name. Raise if any is missing."""
    schema = INPUT_TABLES[name]
    location = _find_table_path(spark, data_dir, name)
    if location is None:
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor {name}.csv"
        )
    if location.path.endswith(".csv"):
        return csv_scan(
            spark, location.path, schema, name in _MULTI_LINE_TABLES, quarantine
        )
    df = location.read()
    require_columns(df, schema, name)
    return df.selectExpr(
        *[
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in schema.items()
        ]
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return empty_table(spark, ddl(INPUT_TABLES[name]))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return _find_table_path(spark, data_dir, name) is not None


def fingerprint(spark: SparkSession, data_dir: str, names: Iterable[str]) -> int | None:
    """Hash the tables' file paths, sizes and modification times to detect changes without reading file contents."""
    paths = [
        location.path
        for name in names
        if (location := _find_table_path(spark, data_dir, name))
    ]
    if not paths:
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> Folder | None:
    candidates = (
        Folder(spark, str(data_dir)) / f"{name}.{suffix}"
        for suffix in ("parquet", "csv")
    )
    return next((location for location in candidates if location.exists()), None)
