"""Remove boilerplate lines using an incremental, LSM-style index of line hashes stored in sorted runs.

Lines are split on line feeds and compared after trimming whitespace and lowercasing ASCII letters.
Blank lines are always kept.
"""

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import (
    KEY,
    create_empty_folder,
    select_keyed_texts,
    pack,
    packed_text,
    materialize,
    unpack,
)
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.operators.relational import union_all
from tarmac.storage import Folder, empty_table, working_folder

_WHITE_SPACE = " \t\n\v\f\r"
_RUN_SCHEMA = "line_hash binary, documents long"
_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)")


class Run(NamedTuple):
    """A sorted run of line hashes and cumulative document counts for batches ``first`` through ``last``."""

    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first}-{self.last}"

    def replaces(self, other: "Run") -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """An index of document frequency per line, persisted in a shared folder.

    A run is a table of hashes and counts, bucketed and sorted by hash, so a new batch can be joined to existing
    runs without shuffling them. Each batch adds a level-0 run, and ``fanout`` runs on one level are compacted
    into one on the next, keeping the latest count. Runs are immutable and visible only once complete, so a
    failed job can safely retry its batch. Runs superseded by compaction are ignored and can be deleted.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        settings = (folder / "index.json").read_json()
        self.min_documents = settings["min_documents"]
        self.fanout = settings["fanout"]
        self.buckets = settings["buckets"]

    @classmethod
    def create(
        cls,
        folder: Folder,
        min_documents: int = 10,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> "LineIndex":
        """Create an index in an empty folder. ``buckets`` defaults to the session's shuffle partition count."""
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        buckets = buckets or int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
        settings = {
            "min_documents": min_documents,
            "fanout": fanout,
            "buckets": buckets,
        }
        (create_empty_folder(folder) / "index.json").write_json(settings)
        return cls(folder)

    def ingest(self, docs: DataFrame, batch_no: int) -> DataFrame:
        """Index a new batch and return it with the currently common lines removed, as in ``drop_common_lines``.

        Batch numbers must increase. A batch that is already indexed is not counted again.
        """
        with working_folder(docs.sparkSession) as work_dir:
            lines = materialize(hash_lines(docs), work_dir / "lines")
            self.add(lines, batch_no)
            return _rebuild_documents(docs, materialize(self.kept_lines(lines)))

    def add(self, lines: DataFrame, batch_no: int) -> None:
        """Store counts for a batch of ``hash_lines`` output, skipping already common lines, then compact."""
        if all(run.last < batch_no for run in self.runs()):
            counts = lines.filter(F.col("line_hash").isNotNull()).groupBy("line_hash")
            counts = counts.agg(F.count_distinct(*KEY).alias("documents")).repartition(
                self.buckets, "line_hash"
            )
            counts = counts.withColumn("earlier", F.lit(0))
            for run in map(self._read, self.runs()):
                counts = counts.join(
                    self._common(run).hint("merge"), "line_hash", "left_anti"
                )
                counts = counts.join(
                    run.withColumnRenamed("documents", "in_run").hint("merge"),
                    "line_hash",
                    "left",
                )
                counts = counts.withColumn(
                    "earlier", F.greatest("earlier", "in_run")
                ).drop("in_run")
            self._write(
                counts.selectExpr("line_hash", "documents + earlier AS documents"),
                Run(0, batch_no, batch_no),
            )
        self._compact()

    def kept_lines(self, lines: DataFrame) -> DataFrame:
        """Return the sorted ``line_numbers`` of non-common lines for each document in ``hash_lines`` output."""
        retained = join_lookup_to_aggregates(
            lines, self.common_lines().hint("merge"), ["line_hash"], "left_anti"
        )
        return retained.groupBy(*KEY).agg(
            F.sort_array(F.collect_set("line_no")).alias("line_numbers")
        )

    def common_lines(self) -> DataFrame:
        """Return the hashes of lines that occur in at least ``min_documents`` documents."""
        return self._common(
            union_all(
                empty_table(self.folder.spark, _RUN_SCHEMA),
                *map(self._read, self.runs()),
            )
        )

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        all_runs = [
            Run(*map(int, match.groups()))
            for match in map(_RUN_NAME_PATTERN.fullmatch, self.folder.names())
            if match
        ]
        complete_runs = [
            run for run in all_runs if (self.folder / run.name).is_complete()
        ]
        active_runs = [
            run
            for run in complete_runs
            if not any(other.replaces(run) for other in complete_runs)
        ]
        return sorted(active_runs, key=lambda run: run.first)

    def _compact(self) -> None:
        for level in range(max(run.level for run in self.runs()) + 1):
            runs = [run for run in self.runs() if run.level == level]
            if len(runs) >= self.fanout:
                self._write(
                    self._merged(runs), Run(level + 1, runs[0].first, runs[-1].last)
                )

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("documents") >= self.min_documents).select(
            "line_hash"
        )

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        # Read as plain files: Spark 4.1 treats a union of bucketed tables as co-partitioned and skips the shuffle.
        counts = union_all(
            *[(self.folder / run.name).read(_RUN_SCHEMA) for run in runs]
        )
        counts = counts.repartition(self.buckets, "line_hash")
        return counts.groupBy("line_hash").agg(F.max("documents").alias("documents"))

    def _write(self, counts: DataFrame, run: Run) -> None:
        writer = counts.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(
                table, "parquet", "overwrite", path=(self.folder / run.name).absolute()
            )

    def _read(self, run: Run) -> DataFrame:
        location = (
            (self.folder / run.name)
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with self._table_name() as table:
            self.folder.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.folder.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a temporary external table, since Spark reads bucketing metadata only from its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.folder.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from ``text``, keeping all rows.

    Adds ``n_lines`` (before removal) and ``n_dropped``. The corpus is indexed in ``batches``, each of which
    shuffles only its own hashes, and the final index is applied to every document.

    Null or empty text counts as one blank line and is returned as an empty string. Rows with the same id and
    text count as one document but are all returned.
    """
    lines = hash_lines(docs).withColumn("batch_no", F.pmod(F.hash(*KEY), batches))
    with working_folder(docs.sparkSession) as work_dir:
        (work_dir / "lines").write(lines, partition_by=["batch_no"])
        lines = (work_dir / "lines").read(lines.schema)
        index = LineIndex.create(work_dir / "index", min_documents)
        for batch_no in range(batches):
            index.add(lines.filter(F.col("batch_no") == batch_no), batch_no)
        retained_lines = materialize(index.kept_lines(lines))
    return _rebuild_documents(docs, retained_lines)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line: document key, 0-based ``line_no`` and 128-bit ``line_hash`` (null if blank)."""
    lines = select_keyed_texts(docs).select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    stripped = F.nullif(F.btrim("line", F.lit(_WHITE_SPACE)), F.lit(""))
    normalized = F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines.select(*KEY, "line_no", F.unhex(F.md5(normalized)).alias("line_hash"))


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    joined = (
        pack(docs)
        .join(retained_lines, KEY, "left")
        .withColumn("lines", F.split(packed_text(), "\n"))
    )
    line_numbers = F.coalesce("line_numbers", F.array().cast("array<int>"))
    n_lines = F.size("lines").cast("long")
    text = F.array_join(
        F.transform(line_numbers, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return unpack(
        joined, text=text, n_lines=n_lines, n_dropped=n_lines - F.size(line_numbers)
    )
