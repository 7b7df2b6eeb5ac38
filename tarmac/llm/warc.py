"""Write web pages to WARC archives, and read archives of any size in parallel using byte-range splits."""

import math
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import create_empty_folder, materialize
from tarmac.llm.kernels import warc_records
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.storage import Folder, working_folder

_MIN_SPLIT_BYTES = 1 << 18
_MAX_SPLIT_BYTES = 1 << 26


def write_warc(
    pages: DataFrame,
    folder: Folder,
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to an empty folder and return the archive manifest.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``revisit_bytes`` are deduplicated: the page with
    the highest id is stored as a response record, and the rest as revisit records that refer to it. Only digests
    are compared, after partial aggregation, so copies of a very common payload are never sent to a single task.

    Null HTML becomes an empty payload. A null or empty URL is written as about:blank, and spaces and control
    characters in URLs are percent-encoded. Null ids rank lowest. Rows that match on all three columns
    produce identical records.
    """
    archive_dir = (create_empty_folder(folder) / "archives").create()
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string"))
    pages = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    pages = pages.withColumns(
        {"payload_bytes": F.length("payload"), "digest": F.sha1("payload")}
    )
    pages = pages.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "digest")))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        warc_records.write_archive,
        folder=archive_dir.absolute(),
        date=date,
        level=level,
    )

    with working_folder(folder.spark) as work_dir:
        large_pages = pages.filter(F.col("payload_bytes") >= revisit_bytes).select(
            "page_id", "record_id", "digest"
        )
        revisits = materialize(
            _find_revisits(materialize(large_pages, work_dir / "digests")),
            work_dir / "revisits",
        )
        records = pages.join(revisits, "record_id", "left")
        records = records.withColumn(
            "payload", F.nvl2("refers_to", F.lit(b""), "payload")
        )
        return materialize(
            records.mapInArrow(write_partition, warc_records.ARCHIVE_SCHEMA),
            folder / "manifest",
        )


def read_warc(folder: Folder, split_bytes: int | None = None) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under a folder: ``path``, ``offset``, ``headers`` and ``payload``.

    Header names are lowercased. Files are divided into splits of ``split_bytes``, by default two or more per
    core. Each task seeks to the first valid record in its split and reads every record that starts within it, so
    split size does not affect the result. A corrupt archive fails the job; a folder without archives yields no rows.
    """
    spark = folder.spark
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = reader.load(folder.path).select("path", "length").filter("length > 0")
    total_bytes = files.agg(F.sum("length")).first()[0] or 1
    if split_bytes is None:
        target_split_bytes = total_bytes // (2 * spark.sparkContext.defaultParallelism)
        split_bytes = min(max(target_split_bytes, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES)
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits = files.select("path", F.explode(starts).alias("start")).withColumn(
        "end", F.col("start") + split_bytes
    )
    n_partitions = math.ceil(total_bytes / max(split_bytes, _MIN_SPLIT_BYTES))
    return splits.repartition(n_partitions).mapInArrow(
        warc_records.read_ranges, warc_records.RECORD_SCHEMA
    )


def _record_id(record_key: Column) -> Column:
    """Build a deterministic, name-based UUID so revisits can reference responses and task retries are idempotent."""
    return F.regexp_replace(
        F.md5(record_key),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    response_id = F.max(F.struct("page_id", "record_id"))["record_id"]
    responses = digests.groupBy("digest").agg(
        F.count("*").alias("pages"), response_id.alias("refers_to")
    )
    revisits = join_lookup_to_aggregates(
        digests, responses.filter("pages > 1"), ["digest"], "inner"
    ).filter("record_id != refers_to")
    return revisits.select("record_id", "refers_to").distinct()
