"""Read raw inputs and write dashboard exports as CSV files with headers."""

import csv
import logging
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.parsing import to_date, to_number, token_to_null
from tarmac.operators.relational import running_totals, union_all
from tarmac.schemas import Columns, MissingColumnsError, ddl
from tarmac.session import run_concurrently
from tarmac.storage import Folder, empty_table, materialize, scratch_folder

log = logging.getLogger(__name__)

# RFC 4180 escapes a quote by doubling it, whereas Spark defaults to a backslash.
_CSV_OPTIONS = {"header": "true", "escape": '"'}
_CSV_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads "" as null unless nullValue is overridden. A Unicode noncharacter won't collide with real data.
_NULL_SENTINEL = "\uffff"

_BYTE_ORDER_MARK = "\ufeff"

# Multiline CSV is not splittable, so each file is read by a single task. This many flights take about 50 MB.
ROWS_PER_FILE = 250_000


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: Columns,
    multi_line: bool = False,
    quarantine: Folder | None = None,
) -> DataFrame:
    """Read the given columns from CSV files by header name, regardless of case and column order in each file.

    Extra columns are ignored, missing columns raise ``MissingColumnsError``, and unparseable values become null.
    Records whose field count differs from the header are written to ``quarantine`` as ``file`` and ``line``.
    If ``row_id`` is requested and no file has it, records are numbered from 1 in file order. ``multi_line``
    allows line breaks in quoted fields, but prevents Spark from splitting a large file across tasks.

    The CSV is parsed once and materialized to a scratch table, so later passes read only the columns they need.
    """
    file_groups = _files_by_header(spark, path)
    if not file_groups:
        return empty_table(spark, ddl(columns))
    needs_row_ids = "row_id" in columns and not any(
        "row_id" in header for header in file_groups
    )
    read_schema = {
        name: dtype
        for name, dtype in columns.items()
        if not (needs_row_ids and name == "row_id")
    }
    parsed_df = materialize(
        union_all(
            *[
                _read_files_with_header(spark, *group, read_schema, multi_line)
                for group in file_groups.items()
            ]
        )
    )

    quarantine = quarantine or scratch_folder(spark) / "lines"
    corrupt_df = quarantine.store(
        parsed_df.filter("_broken IS NOT NULL").selectExpr(
            "_file AS file", "_broken AS line"
        )
    )
    if count := corrupt_df.count():
        log.warning(
            "%d lines of %s do not match their header and were set aside in %s",
            count,
            path,
            quarantine.path,
        )
    return (
        (_add_row_ids(parsed_df) if needs_row_ids else parsed_df)
        .filter("_broken IS NULL")
        .select(*columns)
    )


def csv_sink(
    df: DataFrame,
    folder: Folder,
    sort_by: Sequence[str] = (),
    file_name: str | None = None,
) -> None:
    """Overwrite the CSV export in ``folder``, writing nulls as empty fields and empty strings as ``""``.

    Each part file has at most ``ROWS_PER_FILE`` rows. With ``sort_by``, rows are sorted across files in name order.
    For a report of bounded size, pass ``file_name`` to write a single file with a stable name for dashboards.
    """
    folder.check_replaceable(*filter(None, [file_name]))
    if file_name:
        output_df = df.repartition(1).sortWithinPartitions(*sort_by or df.columns)
    else:
        output_df = df.orderBy(*sort_by) if sort_by else df
    max_records = 0 if file_name else ROWS_PER_FILE
    output_df.write.mode("overwrite").options(
        **_CSV_EXPORT_OPTIONS, maxRecordsPerFile=max_records
    ).csv(folder.path)
    if file_name:
        (part_file,) = (name for name in folder.names() if name.startswith("part-"))
        (folder / part_file).publish_as(folder / file_name)


def read_export(folder: Folder, schema: StructType | None = None) -> DataFrame:
    """Read a ``csv_sink`` export, validating headers against ``schema``. Without one, all columns are strings."""
    options = {
        **_CSV_EXPORT_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "nullValue": _NULL_SENTINEL,
    }
    return folder.spark.read.options(**options).csv(folder.path, schema=schema)


def _files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the files under ``path`` by lowercased header, reading only the first line of each."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    file_groups = defaultdict(list)
    for file, line in zip(
        files,
        run_concurrently(spark, lambda file: Folder(spark, file).first_line(), files),
    ):
        if line:
            file_groups[
                tuple(next(csv.reader([line.removeprefix(_BYTE_ORDER_MARK).lower()])))
            ].append(file)
    return file_groups


def _read_files_with_header(
    spark: SparkSession,
    header: Sequence[str],
    files: list[str],
    columns: Columns,
    multi_line: bool,
) -> DataFrame:
    """Parse files sharing a header into typed columns and source positions. ``_broken`` holds corrupt record text."""
    if missing := [name for name in columns if name.lower() not in header]:
        raise MissingColumnsError(files[0], missing)
    schema = ", ".join(
        [*(f"field_{index} string" for index in range(len(header))), "_broken string"]
    )
    # Disable column pruning: Spark validates a record's field count only when it parses every field.
    options = {
        **_CSV_OPTIONS,
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": "_broken",
        "columnPruning": False,
    }
    raw_df = spark.read.options(**options).csv(files, schema)
    return raw_df.select(
        *[
            _parse_field(F.col(f"field_{header.index(name.lower())}"), dtype).alias(
                name
            )
            for name, dtype in columns.items()
        ],
        "_broken",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"),
    )


def _parse_field(raw_value: Column, data_type: str) -> Column:
    if data_type == "double":
        return to_number(raw_value)
    if data_type == "int":
        # Tools without nullable integers write 1234 as 1234.0, so accept any whole number as an int.
        return F.when(
            to_number(raw_value) % 1 == 0, raw_value.try_cast("double").try_cast("int")
        )
    if data_type == "date":
        return to_date(raw_value)
    return token_to_null(raw_value).try_cast(data_type)


def _add_row_ids(rows: DataFrame) -> DataFrame:
    """Add a sequential ``row_id``: the file block's row offset plus the row's position within the block.

    Relies on each block being read in order by a single task.
    """
    block_keys = ["_file", "_block"]
    block_stats = rows.groupBy(*block_keys).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    offsets = running_totals(block_stats, [], block_keys, ["_rows"]).select(
        *block_keys, (F.col("_rows_before") + 1 - F.col("_first")).alias("_shift")
    )
    return rows.join(materialize(offsets), block_keys).withColumn(
        "row_id", F.col("_place") + F.col("_shift")
    )
