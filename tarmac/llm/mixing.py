"""Mix sources to target weights, producing shards that each approximate a random sample of the full mix.

Each source's documents are concatenated in random order, once per epoch, until its target is reached, and the
resulting stream is split into blocks. A tree of multivariate hypergeometric draws allocates the exact per-source
block quotas across shards. Each shard then selects its blocks from a permutation and shuffles its documents.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.documents import (
    KEY,
    key_columns,
    deduplicate_by_key,
    pack,
    materialize,
    text_or_empty,
    unpack,
)
from tarmac.llm.kernels import splitting_tree
from tarmac.operators.relational import collect_bounded, running_totals

Source = str | None
Weights = Mapping[Source, float]

# One row per source is collected to the driver and broadcast. The job fails above this limit.
MAX_SOURCES = 200_000


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count, using each document at most ``max_epochs`` times.

    With ``exact``, each source's last document is truncated to match the target word count exactly.
    Otherwise that document is included in full if at least half of it fits, and dropped if not. The block size
    grows beyond ``block_words`` if the block count would exceed the splitting tree's limit.
    """

    volume: float = 1.5
    max_epochs: int = 2
    exact: bool = True
    block_words: int = 2048
    shard_blocks: int = 512
    seed: int = 42


class MixPlan(NamedTuple):
    """The sampling plan for a mix. Contains no document text.

    ``sizes`` has one row per input row: key, ``source``, ``size`` in words, ``source_size`` and source ``target``.
    ``draws`` has one row per sampled copy: key, ``size``, words ``taken``, ``shard`` and ``rank`` within the shard.
    """

    sizes: DataFrame
    draws: DataFrame


def repeating_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources in order by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, itertools.cycle(pattern)))


def capped_targets(
    sizes: Mapping[Source, int], weights: Weights, volume: float, max_epochs: int
) -> Weights:
    """Allocate words by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(volume) * sum(sizes.values())
    remaining_shares = sum(shares.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining_words * shares[source] / remaining_shares,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words -= target
        remaining_shares -= shares[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    settings: MixSettings = MixSettings(),
) -> MixPlan:
    """Plan which documents to sample from each ``source``. The plan is deterministic given the rows and seed.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources in code point
    order. Null is a separate source and sorts last. Sources without a positive weight and documents without
    words are never sampled. Each duplicate row is counted and can be sampled separately.
    """
    spark = docs.sparkSession
    n_words = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")
    doc_sizes = materialize(
        docs.select(
            *key_columns("source"),
            F.col("source").cast("string"),
            n_words.alias("size"),
        )
    )
    source_sizes = dict(
        collect_bounded(
            doc_sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
    )
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    targets = capped_targets(
        source_sizes, weights, settings.volume, settings.max_epochs
    )

    source_stats = {
        "name": pa.array(sources, pa.string()),
        "source_no": pa.array(range(len(sources)), pa.int32()),
        "source_size": pa.array(
            [source_sizes[source] for source in sources], pa.int64()
        ),
        "target": pa.array([targets[source] for source in sources], pa.float64()),
    }
    sizes = doc_sizes.join(
        F.broadcast(spark.createDataFrame(pa.table(source_stats))),
        F.expr("source <=> name"),
    )

    budgets = [round(targets[source]) for source in sources]
    block_words = max(
        settings.block_words,
        math.ceil(sum(budgets) / (splitting_tree.MAX_BLOCKS - MAX_SOURCES)),
    )
    blocks = _assign_blocks_to_shards(
        spark, [math.ceil(budget / block_words) for budget in budgets], settings
    )
    copies = _sample_copies(sizes, settings).withColumn(
        "block", F.expr(f"size_before DIV {block_words}")
    )
    rank = F.xxhash64(F.lit(settings.seed), "source_no", "size_before")
    draws = copies.join(blocks, ["source_no", "block"]).select(
        *KEY, "size", "taken", "shard", rank.alias("rank")
    )
    return MixPlan(sizes.drop("name", "source_no"), draws)


def apply_mix(docs: DataFrame, plan: MixPlan, with_shard: bool = True) -> DataFrame:
    """Return one row of ``docs`` per draw, optionally with its ``shard``.

    Each shard's rows are contiguous and in random order. Rows with the same id, text and source are
    deduplicated before the join, keeping the first when ordered by the remaining columns.
    """
    sampled = deduplicate_by_key(pack(docs, "source")).join(plan.draws, KEY)
    n_taken = F.col("taken").cast("int")
    truncated = F.array_join(
        F.slice(
            F.split("document.text", F.lit(r"(?<=\S)(?=\s)"), n_taken + 1), 1, n_taken
        ),
        "",
    )
    text = F.when(n_taken < F.col("size"), truncated).otherwise(F.col("document.text"))
    # Shards are equally sized, so round-robin assignment balances tasks, whereas hash partitioning would cause skew.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = sampled.repartitionById(
        n_partitions, F.col("shard").cast("int")
    ).sortWithinPartitions("shard", "rank")
    return (
        unpack(shuffled, text=text, shard=F.col("shard"))
        if with_shard
        else unpack(shuffled, text=text)
    )


def _sample_copies(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample document copies up to each source's target. ``size_before`` is the word offset in the source's stream."""
    size = F.col("size")
    offset = F.col("size_before")
    budget = F.rint("target").cast("long")
    epochs = F.sequence(F.lit(1), F.ceil(F.col("target") / F.col("source_size")))
    copies = sizes.filter((size > 0) & (budget > 0)).select(
        "*", F.explode(epochs).alias("epoch")
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "epoch", *KEY)
    copies = copies.select(
        *KEY, "source_no", "size", "target", "epoch", sort_key.alias("lot")
    )
    stream = running_totals(copies, ["source_no"], ["epoch", "lot", *KEY], ["size"])
    if settings.exact:
        return stream.filter(offset < budget).withColumn(
            "taken", F.least(size, budget - offset)
        )
    return stream.filter(offset + size / 2 <= budget).withColumn("taken", size)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], settings: MixSettings
) -> DataFrame:
    n_shards = math.ceil(sum(quotas) / settings.shard_blocks)
    assign_blocks = partial(
        splitting_tree.deal_blocks, quotas=quotas, shards=n_shards, seed=settings.seed
    )
    # Force a sort-merge join: Spark estimates size from the small shard range and would broadcast any number of blocks.
    return (
        spark.range(n_shards)
        .mapInArrow(assign_blocks, splitting_tree.BLOCK_SCHEMA)
        .hint("merge")
    )
