"""Replay stored tables into incremental and streaming jobs in arrival order.

In production, files arrive in a landing folder watched by a long-running query. These functions do the
same with an existing table to backfill history. They track the last delivered position, so later runs
deliver only new rows.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarmac.session import run_concurrently, session_settings
from tarmac.storage import Folder

DEFAULT_BATCHES = 3

# Keeps epoch days non-negative: no date is more than this many days before 1970.
_EPOCH_DAY_OFFSET = 2**31

# Arbitrarily late records are accepted, so no watermark can evict state. RocksDB keeps the state off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Every shuffle partition has a state store, which is opened and committed in every batch.
_MAX_STATE_STORES_PER_CORE = 4

# A query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class Feed(NamedTuple):
    """A source table with a non-null integer ``position`` that increases with arrival time."""

    rows: DataFrame
    position: Column

    def batches(
        self, count: int = DEFAULT_BATCHES, after: int | None = None
    ) -> Iterator[tuple[int, DataFrame]]:
        """Split the rows past ``after`` into up to ``count`` similarly sized batches, yielding (end position, rows)."""
        pending_df = (
            self.rows if after is None else self.rows.filter(self.position > after)
        )
        quantiles = F.percentile_approx(
            self.position, [batch / count for batch in range(1, count + 1)], 100 * count
        )
        bounds, max_position = pending_df.agg(quantiles, F.max(self.position)).first()
        if max_position is None:
            return
        split_points = {
            bound
            for bound in bounds[:-1]
            if bound < max_position and (after is None or bound > after)
        }
        for end in [*sorted(split_points), max_position]:
            yield end, pending_df.filter(self.position <= end)
            pending_df = self.rows.filter(self.position > end)


def unordered_feed(
    rows: DataFrame, date_col: Column, folder: Folder, name: str
) -> Feed:
    """Build the feed ``name`` for the ``backfill`` in ``folder`` from a table that has no arrival order.

    The feed contains every row not yet delivered to that backfill, regardless of age, ordered by ``date_col``.
    """
    landing = _landing_folder(folder, name)
    last_position = _last_delivered_position(landing)
    if last_position is not None:
        rows = rows.exceptAll((landing / "upto_*").read(rows.schema))
    return Feed(
        rows,
        F.unix_date(date_col).cast("bigint")
        + _EPOCH_DAY_OFFSET
        + (last_position or 0)
        + 1,
    )


def read_landing(landing: Folder, schema) -> DataFrame:
    """Return a streaming DataFrame over the Parquet folders published to ``landing``."""
    return landing.spark.readStream.schema(schema).parquet(
        (landing.create() / "[^_.]*").path
    )


def start(writer: DataStreamWriter, folder: Folder) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``folder``, resuming from the checkpoint if one exists."""
    spark = folder.spark
    conf_key = "spark.sql.shuffle.partitions"
    num_stores = min(
        int(spark.conf.get(conf_key)),
        _MAX_STATE_STORES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    with _QUERY_START_LOCK, session_settings(
        spark, {**_ROCKSDB_STATE_CONF, conf_key: str(num_stores)}
    ):
        return writer.option("checkpointLocation", (folder / "checkpoint").path).start()


def backfill(
    feeds: Mapping[str, Feed],
    build_writer: Callable[..., DataStreamWriter],
    folder: Folder,
    num_batches: int = DEFAULT_BATCHES,
) -> None:
    """Replay the feeds in batches through the query from ``build_writer``, which takes one stream per feed.

    The query stops after each round of batches and restarts from its checkpoint for the next, so every
    round is processed in full and in order.
    """
    landings = [_landing_folder(folder, name) for name in feeds]
    writer = build_writer(
        *[
            read_landing(landing, feed.rows.schema)
            for landing, feed in zip(landings, feeds.values())
        ]
    )

    def process_available() -> None:
        start(writer.trigger(availableNow=True), folder).awaitTermination()

    last_positions = [_last_delivered_position(landing) for landing in landings]
    if any(position is not None for position in last_positions):
        process_available()
    staged = [
        _stage_pending_batches(*args, num_batches)
        for args in zip(feeds.values(), landings, last_positions)
    ]
    for round_batches in zip_longest(*staged):
        for staging_folder, target in filter(None, round_batches):
            staging_folder.publish_as(target)
        process_available()


def _stage_pending_batches(
    feed: Feed, landing: Folder, after: int | None, count: int
) -> list[tuple[Folder, Folder]]:
    """Stage the feed's pending batches concurrently and return (staging folder, publish target) pairs."""

    def stage_batch(batch: tuple[int, DataFrame]) -> tuple[Folder, Folder]:
        last_position, rows = batch
        return landing.draft(rows), landing / f"upto_{last_position}"

    return run_concurrently(landing.spark, stage_batch, feed.batches(count, after))


def _landing_folder(folder: Folder, name: str) -> Folder:
    return folder / "landing" / name


def _last_delivered_position(landing: Folder) -> int | None:
    return max(
        (
            int(name[len("upto_") :])
            for name in landing.names()
            if name.startswith("upto_")
        ),
        default=None,
    )
