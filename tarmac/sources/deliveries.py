"""Parse and validate delivered flight record CSV files, given as rows of ``file_id``, ``file_name`` and ``content``.

Each file has its own header, and each rejected line must be reported with its line number. Spark's CSV reader
supports neither, so files are exploded into lines and fields are mapped to columns with built-in expressions.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import or_zero
from tarmac.functions.parsing import to_integer, to_number, token_to_null
from tarmac.operators.relational import with_pushdown_barrier
from tarmac.schemas import FLIGHT_RECORD
from tarmac.storage import Folder, scratch_folder

# Matches one quoted or quote-free field and its trailing comma, anchored to the end of the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_BYTE_ORDER_MARK = "\ufeff"
_NUMBER_PARSERS = {"int": to_integer, "double": to_number}
_FIELDS_BY_TYPE = {
    dtype: [name for name in FLIGHT_RECORD if FLIGHT_RECORD[name] == dtype]
    for dtype in ("string", "int", "double")
}
_LINES_PER_CHUNK = 500


def inspect_files(
    files_df: DataFrame,
    known_files_df: DataFrame | None = None,
    work_dir: Folder | None = None,
) -> DataFrame:
    """Split each file into lines and set its ``status`` to 'repeat', 'empty', 'bad_header' or 'loaded'.

    A file is a duplicate ('repeat') if its ``file_name`` appears with a lower ``file_id`` or in ``known_files_df``.
    The IDs of duplicate files are materialized in ``work_dir``, which defaults to a scratch folder.
    """
    first_seen_df = files_df.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
    if known_files_df is not None:
        first_seen_df = first_seen_df.join(known_files_df, "file_name", "left_anti")
    # Duplicates are rare. Once materialized, Spark knows their size and can broadcast them, so contents aren't shuffled.
    work_dir = work_dir or scratch_folder(files_df.sparkSession)
    duplicates_df = (work_dir / "repeats").store(
        files_df.select("file_id").join(first_seen_df, "file_id", "left_anti")
    )
    flagged_df = files_df.join(
        duplicates_df.withColumn("is_repeat", F.lit(True)), "file_id", "left"
    )

    content = F.col("content")
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    split_df = with_pushdown_barrier(
        flagged_df, "lines", F.when(F.isnull("is_repeat"), F.split(text, "\r?\n"))
    )
    header_line = F.array_position(
        F.transform("lines", lambda line: line != ""), True
    ).cast("int")
    split_df = with_pushdown_barrier(split_df, "header_line", header_line)
    split_df = with_pushdown_barrier(
        split_df, "header", _parse_header(F.get("lines", F.col("header_line") - 1))
    )

    required_cols = _name_array(FLIGHT_RECORD)
    missing_cols = F.array_sort(F.array_except(required_cols, "header"))
    has_expected_count = F.size(
        F.filter("header", lambda name: F.array_contains(required_cols, name))
    ) == len(FLIGHT_RECORD)
    status = (
        F.when(F.col("is_repeat"), "repeat")
        .when(F.col("header_line") == 0, "empty")
        .when((F.size(missing_cols) > 0) | ~has_expected_count, "bad_header")
        .otherwise("loaded")
    )
    return with_pushdown_barrier(split_df, "status", status).select(
        "file_id",
        "file_name",
        "status",
        F.when(F.col("status") == "bad_header", F.array_join(missing_cols, ",")).alias(
            "missing_columns"
        ),
        "lines",
        "header_line",
        F.size("header").alias("width"),
        F.struct(
            *[
                _header_positions(names).alias(dtype)
                for dtype, names in _FIELDS_BY_TYPE.items()
            ]
        ).alias("positions"),
    )


def parse_lines(inspected_df: DataFrame) -> DataFrame:
    """Parse each data line of the loaded files into a row of typed values.

    ``problem`` is null for valid lines. For malformed lines it is 'broken_quoting', 'field_count' or
    'bad_number', and ``line`` holds the raw text.
    """
    # Repartition by chunks of lines so that one large file does not cause a straggler task.
    chunk_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(_LINES_PER_CHUNK))
    metadata_cols = ["file_id", "file_name", "header_line", "width", "positions"]
    lines_df = (
        inspected_df.filter(F.col("status") == "loaded")
        .select(
            *metadata_cols,
            F.posexplode(
                F.transform(
                    chunk_starts,
                    lambda start: F.slice("lines", start, _LINES_PER_CHUNK),
                )
            ),
        )
        .repartition("file_id", "pos")
        .select(
            *metadata_cols,
            F.col("pos").alias("chunk"),
            F.posexplode("col").alias("place", "line"),
        )
        .withColumn("line_no", F.col("chunk") * _LINES_PER_CHUNK + F.col("place") + 1)
        .filter((F.col("line_no") > F.col("header_line")) & (F.col("line") != ""))
    )
    lines_df = with_pushdown_barrier(
        lines_df, "fields", _split_raw_fields(F.col("line"))
    )

    # Process fields as one array per type. Codegen for 32 separate fields would be too large to compile.
    def extract_tokens(dtype: str) -> Column:
        raw_fields = F.transform(
            f"positions.{dtype}", lambda position: F.try_element_at("fields", position)
        )
        return F.transform(F.transform(raw_fields, _unquote), token_to_null)

    lines_df = with_pushdown_barrier(
        lines_df,
        "texts",
        F.struct(*[extract_tokens(dtype).alias(dtype) for dtype in _FIELDS_BY_TYPE]),
    )
    numeric_arrays = [
        F.transform(f"texts.{dtype}", parser).alias(dtype)
        for dtype, parser in _NUMBER_PARSERS.items()
    ]
    lines_df = with_pushdown_barrier(
        lines_df, "values", F.struct("texts.string", *numeric_arrays)
    )

    def count_non_null_numerics(struct_col: str) -> Column:
        return sum(
            F.size(F.array_compact(f"{struct_col}.{dtype}"))
            for dtype in _NUMBER_PARSERS
        )

    parse_error = (
        F.when(F.array_join("fields", ",") != F.col("line"), "broken_quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(
            count_non_null_numerics("values") < count_non_null_numerics("texts"),
            "bad_number",
        )
    )
    return with_pushdown_barrier(lines_df, "problem", parse_error).selectExpr(
        *(
            "file_id",
            "file_name",
            "line_no",
            "problem",
            "if(problem IS NULL, NULL, line) AS line",
        ),
        *[
            f"values.{dtype}[{_FIELDS_BY_TYPE[dtype].index(name)}] AS {name}"
            for name, dtype in FLIGHT_RECORD.items()
        ],
    )


def valid_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("problem")).select(
        "file_name", "line_no", *FLIGHT_RECORD
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("problem")).select(
        "file_id", "file_name", "line_no", "problem", "line"
    )


def file_statuses(inspected_df: DataFrame) -> DataFrame:
    return inspected_df.select("file_id", "file_name", "status", "missing_columns")


def audit_files(inspected_df: DataFrame) -> DataFrame:
    """Return each file's status with its counts of valid and malformed lines."""
    counts_df = (
        parse_lines(inspected_df)
        .groupBy("file_id")
        .agg(
            F.count_if(F.isnull("problem")).alias("good_lines"),
            F.count("problem").alias("bad_lines"),
        )
    )
    audit_df = file_statuses(inspected_df).join(counts_df, "file_id", "left")
    return audit_df.withColumns(
        {name: or_zero(name) for name in ("good_lines", "bad_lines")}
    )


def _parse_header(line: Column) -> Column:
    """Return the lowercased column names, or an empty array if the quoting is malformed.

    Only ASCII letters are lowercased, since the schema's column names are all ASCII.
    """
    lowercased = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    fields = _split_raw_fields(lowercased)
    return F.when(
        F.array_join(fields, ",") == lowercased, F.transform(fields, _unquote)
    ).otherwise(F.array())


def _name_array(names: Iterable[str]) -> Column:
    return F.split(F.lit(",".join(names)), ",")


def _header_positions(names: Iterable[str]) -> Column:
    return F.transform(
        _name_array(names), lambda name: F.array_position("header", name).cast("int")
    )


def _split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first field with malformed quoting."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
