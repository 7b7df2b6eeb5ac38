"""Crash-safe Parquet tables written in incremental batches.

Each batch is written to its own folder and becomes visible only once Spark marks it complete. Batch writes
are therefore idempotent, partial writes are ignored, and committed batches are immutable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.relational import dedupe_keep_last, union_all
from tarmac.schemas import Columns, ddl
from tarmac.storage import Folder, empty_table


class BatchTable:
    """An append-only table. Files are sorted by ``sort_by`` so that filters on those columns can skip row groups."""

    def __init__(self, folder: Folder, columns: Columns, sort_by: Sequence[str] = ()):
        self.folder = folder
        self.columns = columns
        self._sort_by = sort_by

    def batches(self, after: int | None = None, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order. ``after`` and ``before`` are optional exclusive bounds."""
        return [
            batch_id
            for batch_id in self._begun(after, before)
            if self.batch_folder(batch_id).is_complete()
        ]

    def last_batch(self, before: int | None = None) -> int | None:
        batch_ids = reversed(self._begun(None, before))
        return next(
            (
                batch_id
                for batch_id in batch_ids
                if self.batch_folder(batch_id).is_complete()
            ),
            None,
        )

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows as the given batch unless it is already committed, and return the stored batch."""
        if not self.batch_folder(batch_id).is_complete():
            typed_df = rows.selectExpr(
                *[
                    f"CAST(`{name}` AS {dtype}) AS `{name}`"
                    for name, dtype in self.columns.items()
                ]
            )
            self.batch_folder(batch_id).write(
                typed_df.sortWithinPartitions(*self._sort_by)
                if self._sort_by
                else typed_df
            )
        return self.read_batches([batch_id])

    def read(self, after: int | None = None, before: int | None = None) -> DataFrame:
        return self.read_batches(self.batches(after, before))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        spark = self.folder.spark
        schema = ddl(self.columns)
        paths = [self.batch_folder(batch_id).path for batch_id in batch_ids]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(spark, schema)
        )

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"batch_{batch_id}"

    def _begun(self, after: int | None, before: int | None) -> list[int]:
        batch_ids = sorted(
            int(name[len("batch_") :])
            for name in self.folder.names()
            if name.startswith("batch_")
        )
        return [
            n
            for n in batch_ids
            if (after is None or n > after) and (before is None or n < before)
        ]


class KeyedTable:
    """A merge-on-read table with one current row per key, supporting upserts and deletes.

    Late-arriving records touch the entire history, so overwriting partitions would rewrite the whole table on
    every batch. Instead, each batch stores only its changes, and readers select the latest version per key: the
    one with the highest ``newest_by`` value, by default the one merged last. Every ``snapshot_every`` batches,
    the changes are compacted into a snapshot to limit read amplification.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Columns,
        keys: Sequence[str],
        newest_by: str = "merged_in",
        sort_by: Sequence[str] = (),
        snapshot_every: int = 32,
    ):
        storage_schema = {**columns, "is_deleted": "boolean", "merged_in": "bigint"}
        self.columns = columns
        self.keys = list(keys)
        self._newest_by = newest_by
        self._snapshot_every = snapshot_every
        self._changes = BatchTable(folder / "changes", storage_schema, sort_by)
        self._snapshots = BatchTable(folder / "snapshots", storage_schema, sort_by)

    def last_batch(self) -> int | None:
        return self._changes.last_batch()

    def merge(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the changes (one per key) and return them as stored. Rows with ``is_deleted`` set are tombstones."""
        if "is_deleted" not in changes.columns:
            changes = changes.withColumn("is_deleted", F.lit(False))
        stored_df = self._changes.append(
            changes.withColumn("merged_in", F.lit(batch_id)), batch_id
        )
        uncompacted_batches = self._changes.batches(
            after=self._snapshots.last_batch(), before=batch_id + 1
        )
        if len(uncompacted_batches) >= self._snapshot_every:
            self._snapshots.append(
                self.newest(self.versions(before=batch_id + 1)), batch_id
            )
        return stored_df

    def add(
        self, increments: DataFrame, batch_id: int, delete_when: Column | None = None
    ) -> None:
        """Add the increments to each key's totals from before this batch, and upsert the results."""
        previous_totals = self.newest(
            self.versions(before=batch_id).join(increments, self.keys, "left_semi")
        )
        totals = (
            union_all(
                increments.select(*self.columns), previous_totals.select(*self.columns)
            )
            .groupBy(*self.keys)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in self.columns
                    if name not in self.keys
                ]
            )
        )
        self.merge(
            (
                totals
                if delete_when is None
                else totals.withColumn("is_deleted", delete_when)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return (
            self.newest(self.versions())
            .filter(~F.col("is_deleted"))
            .select(*self.columns)
        )

    def versions(self, before: int | None = None) -> DataFrame:
        """Return all row versions that may be current, including tombstones. Filter before calling ``newest``."""
        snapshot_id = self._snapshots.last_batch(before)
        changes = self._changes.read(after=snapshot_id, before=before)
        return (
            changes
            if snapshot_id is None
            else union_all(self._snapshots.read_batches([snapshot_id]), changes)
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        return dedupe_keep_last(versions, self.keys, self._newest_by)
