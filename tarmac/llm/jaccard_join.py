"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets are deduplicated into one *node* before the shuffle.
2. Nodes are shuffled by band hash. Two nodes that share a bucket form a candidate pair.
3. Candidates that share buckets are grouped into *blocks* of bounded size. Each node is a primary member
   (``is_host``) of one block and is replicated to every earlier block it shares a bucket with. A block's replicas
   are hash-partitioned into *lanes* of bounded size, so each pair is compared in exactly one (block, lane) *tile*.
4. Each tile compares full n-gram sets and returns link counts and spanning edges. Even for very large
   near-duplicate clusters, pairs are spread across many tasks and never materialized as rows.
5. The connected components of those edges are the duplicate clusters.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.documents import (
    KEY,
    doc_id_from_key,
    select_keyed_texts,
    deduplicate_by_key,
    pack,
    materialize,
    unpack,
)
from tarmac.llm.kernels import shingles
from tarmac.llm.key_filter import prefilter_by_key
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.storage import Folder, working_folder

# N-grams per slot of block or lane capacity. Each document uses at least one slot.
_GRAMS_PER_SLOT = 2048

_SET_DIGEST = ["high", "low"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose ``gram_words``-gram sets have a Jaccard similarity >= ``threshold``.

    ``recall`` is the minimum probability that a pair at the threshold becomes a candidate; more similar pairs
    have a higher probability. ``max_hashes`` limits the MinHashes per document, and ``block_seats`` is the
    capacity of a block or lane, in slots.
    """

    gram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_seats: int = 256

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` with the most rows that meet the recall target, to minimise false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - math.pow(1 - self.threshold**rows, bands) >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def jaccard_join(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_grams`` (distinct n-gram count) per row of ``docs``.

    ``n_links`` counts the other rows that meet the threshold, including exact copies and duplicate rows.
    ``class_id`` is the smallest id in the row's cluster, with null ids sorted last.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than one n-gram counts as
    a single n-gram. A text without words, including null or empty text, has no links and forms its own cluster.
    """
    class_id = doc_id_from_key("head.doc_key", "head.text_key").alias("class_id")
    return _cluster_documents(docs, settings).select(
        doc_id_from_key(), class_id, "n_links", "n_grams"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one unchanged row of ``docs`` per ``jaccard_join`` cluster.

    The row with the smallest id is kept. Ties are broken by text hash, then by the remaining columns.
    """
    clusters = _cluster_documents(docs, settings)
    # A row with words but no links is a singleton cluster, so it can skip the shuffle.
    candidates, singletons = prefilter_by_key(
        pack(docs), clusters.filter("n_links > 0 OR n_grams = 0")
    )
    representatives = clusters.filter(F.struct(*KEY) == F.col("head"))
    return unpack(
        singletons.union(
            deduplicate_by_key(candidates.join(representatives, KEY, "left_semi"))
        )
    )


def _cluster_documents(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's key, its cluster representative's key (``head``), ``n_links`` and ``n_grams``."""
    bands, rows = settings.banding()
    texts = select_keyed_texts(docs)
    with working_folder(docs.sparkSession) as work_dir:
        sketch_fn = partial(
            shingles.sketch, length=settings.gram_words, bands=bands, rows=rows
        )
        sketches = materialize(
            texts.mapInArrow(sketch_fn, shingles.SKETCH_SCHEMA), work_dir / "sketches"
        )
        nodes = materialize(_group_exact_duplicates(sketches), work_dir / "nodes")
        assignments = _assign_candidate_tiles(nodes, settings.block_seats, work_dir)
        candidates = materialize(
            _collect_candidate_docs(nodes, assignments), work_dir / "wanted"
        )
        links = materialize(
            _verify_candidates(texts, candidates, settings), work_dir / "links"
        )

        roots = connected_components(
            links.filter("root < node").select("node", "root"), work_dir
        )
        link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
        nodes = nodes.selectExpr(
            *_SET_DIGEST,
            "first",
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        nodes = materialize(nodes, work_dir / "rooted")
        nodes = join_lookup_to_aggregates(
            nodes, nodes.groupBy("root").agg(F.min("first").alias("head")), ["root"]
        )
        clusters = join_lookup_to_aggregates(sketches, nodes, _SET_DIGEST).select(
            *KEY,
            F.coalesce("head", F.struct(*KEY)).alias("head"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.col("size").alias("n_grams"),
        )
        return materialize(clusters)


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct n-gram set, with its row count (``copies``) and smallest key (``first``)."""
    nodes = sketches.filter("size > 0").groupBy(*_SET_DIGEST, "size")
    nodes = nodes.agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*KEY)).alias("first"),
        F.first("buckets").alias("buckets"),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _assign_candidate_tiles(
    nodes: DataFrame, block_capacity: int, work_dir: Folder
) -> DataFrame:
    """Return the tile assignments of each candidate node: ``node``, ``block``, ``lane`` and ``is_host``."""
    n_splits = F.ceil(F.sum(F.ceil(F.col("size") / _GRAMS_PER_SLOT)) / block_capacity)
    members = materialize(
        _assign_blocks(nodes, n_splits, work_dir), work_dir / "members"
    )

    entries = members.select(
        "node", "low", "size", "block", F.explode("buckets").alias("bucket")
    )
    blocks_by_bucket = (
        entries.groupBy("bucket")
        .agg(F.collect_set("block").alias("met"))
        .filter(F.size("met") > 1)
    )
    earlier_blocks = F.filter("met", lambda block: block < F.col("block"))
    target_blocks = join_lookup_to_aggregates(
        entries, blocks_by_bucket, ["bucket"], "inner"
    ).groupBy("node", "low", "size")
    target_blocks = target_blocks.agg(
        F.array_distinct(F.flatten(F.collect_list(earlier_blocks))).alias("visits")
    )
    replicas = materialize(
        target_blocks.select("node", "low", "size", F.explode("visits").alias("block")),
        work_dir / "guests",
    )

    lane_counts = replicas.groupBy("block").agg(n_splits.alias("lanes"))
    replicas = join_lookup_to_aggregates(replicas, lane_counts, ["block"]).selectExpr(
        "node", "block", "pmod(low, lanes) AS lane"
    )
    primaries = join_lookup_to_aggregates(members, lane_counts, ["block"]).selectExpr(
        "node", "block", "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane"
    )
    return primaries.withColumn("is_host", F.lit(True)).unionByName(
        replicas.withColumn("is_host", F.lit(False))
    )


def _assign_blocks(nodes: DataFrame, n_splits: Column, work_dir: Folder) -> DataFrame:
    """Return the nodes that share a bucket, with their shared ``buckets`` and assigned ``block``.

    Nodes with the same minimum digest across their buckets form a cohort, which is split into ``n_splits`` blocks.
    """
    entries = nodes.select(
        "node", *_SET_DIGEST, "size", F.explode("buckets").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("nodes"), F.min("high").alias("cohort")
    )
    collisions = join_lookup_to_aggregates(
        entries, bucket_stats.filter("nodes > 1"), ["bucket"], "inner"
    ).groupBy("node", *_SET_DIGEST, "size")
    candidates = collisions.agg(
        F.min("cohort").alias("cohort"), F.collect_list("bucket").alias("buckets")
    )
    candidates = materialize(candidates, work_dir / "candidates")
    with_splits = join_lookup_to_aggregates(
        candidates,
        candidates.groupBy("cohort").agg(n_splits.alias("parts")),
        ["cohort"],
    )
    # Large cohorts tend to have small digests, so their blocks sort first and outside nodes are replicated to them.
    block = F.shiftright("cohort", 1) + F.pmod("high", F.col("parts"))
    return with_splits.select("node", "low", "size", "buckets", block.alias("block"))


def _collect_candidate_docs(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each candidate node's first document key, ``copies`` and tile assignments (``seats``)."""
    assignments = assignments.groupBy("node").agg(
        F.collect_list(F.struct("block", "lane", "is_host")).alias("seats")
    )
    return nodes.join(assignments, "node").select("first.*", "node", "copies", "seats")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Shuffle each candidate's text to its tiles and compare the full n-gram sets within each tile."""
    gram_words = settings.gram_words
    threshold = settings.threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        return shingles.verify_tile(tile, gram_words, threshold)

    candidate_texts = (
        prefilter_by_key(texts, candidates)
        .suspects.join(candidates, KEY)
        .dropDuplicates(KEY)
    )
    tiles = candidate_texts.select("node", "copies", "text", F.inline("seats"))
    return tiles.groupBy("block", "lane").applyInArrow(
        verify_tile, shingles.LINK_SCHEMA
    )
