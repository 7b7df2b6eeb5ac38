"""Exact substring deduplication using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted only up to the length threshold, so ties are exactly the duplicate windows. The first radix
pass is a Spark shuffle keyed on each window's anchor (see ``kernels.suffixes``). Adjacent suffixes share an
anchor, so they are shuffled as a single text fragment. A fragment that is alone in its bucket cannot have a
duplicate, so its bytes are not shuffled. Tasks run the remaining passes on the raw bytes: hashes are used
only for partitioning, never to test equality.

Oversized buckets are split by salting. Each sub-bucket resolves its own duplicates and emits one occurrence
per window, and these are processed in another round with a longer anchor.
"""

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import (
    KEY,
    select_keyed_texts,
    pack,
    packed_text,
    materialize,
    unpack,
)
from tarmac.llm.kernels import suffixes
from tarmac.llm.spans import (
    SPAN_ARRAY_TYPE,
    enclosing_span,
    gaps_between,
    assign_run_ids,
)
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.operators.relational import union_all
from tarmac.storage import working_folder

BUCKET_BYTES = 1 << 18

# A chunk is a byte range of a document, starting at offset ``origin``.
_CHUNK_KEY = [*KEY, "origin"]


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` UTF-8 bytes that occur more than once, keeping all rows.

    Every occurrence is removed, including overlapping ones and repeats within a document. Matches never cross
    document boundaries. Adds ``n_bytes`` (before removal), the maximal ``removed`` spans and the remaining
    ``kept_bytes``. ``text`` is replaced by those bytes, with U+FFFD for any partially removed character.

    Null text is returned as an empty string, and text shorter than ``min_bytes`` is unchanged. Duplicate rows
    count as repeats of each other.
    """
    if not 2 <= min_bytes <= bucket_bytes // 4:
        raise ValueError(
            "min_bytes must be at least 2, and a bucket must hold 4 windows"
        )
    joined = pack(docs).join(
        _find_repeated_spans(docs, min_bytes, bucket_bytes), KEY, "left"
    )
    joined = joined.withColumns(
        {
            "data": packed_text().cast("binary"),
            "removed": F.coalesce("removed", F.array().cast(SPAN_ARRAY_TYPE)),
        }
    )
    gaps = gaps_between(F.col("removed"), F.length("data"))
    parts = F.transform(
        gaps,
        lambda gap: F.substring("data", gap["first"], gap["length"]).cast("string"),
    )
    joined = joined.withColumn("kept", F.array_join(parts, ""))
    return unpack(
        joined,
        text=F.make_valid_utf8("kept"),
        n_bytes=F.length("data").cast("long"),
        removed=F.col("removed"),
        kept_bytes=F.col("kept").cast("binary"),
    )


def _find_repeated_spans(docs: DataFrame, depth: int, bucket_bytes: int) -> DataFrame:
    """Return the sorted, maximal duplicate spans as ``removed``, for each document that has any."""
    anchor_lengths = itertools.chain(
        [max(depth // 4, 1), depth * 7 // 8], itertools.repeat(depth)
    )
    chunks = select_keyed_texts(docs).selectExpr(
        *KEY, "0L AS origin", "CAST(text AS binary) AS data"
    )
    span_dfs = []
    with working_folder(docs.sparkSession) as work_dir:
        for round_no, anchor_bytes in enumerate(anchor_lengths):
            with working_folder(docs.sparkSession) as scratch_dir:
                find_runs = partial(
                    suffixes.anchor_runs, depth=depth, anchor_bytes=anchor_bytes
                )
                runs = materialize(
                    chunks.mapInArrow(find_runs, suffixes.RUN_SCHEMA),
                    scratch_dir / "runs",
                )
                candidates = materialize(
                    _find_candidate_runs(runs, depth, bucket_bytes),
                    work_dir / f"contested-{round_no}",
                )
            sort_results = materialize(
                _sort_buckets(chunks, candidates, depth),
                work_dir / f"verdicts-{round_no}",
            )
            span_dfs.append(
                sort_results.filter("repeated").select(*KEY, "start", "end")
            )
            chunks = sort_results.filter("NOT repeated").selectExpr(
                *KEY, "start AS origin", "data"
            )
            if chunks.isEmpty():
                break
        merged = (
            assign_run_ids(union_all(*span_dfs), KEY)
            .groupBy(*KEY, "run")
            .agg(enclosing_span().alias("span"))
        )
        return materialize(
            merged.groupBy(*KEY).agg(
                F.sort_array(F.collect_list("span")).alias("removed")
            )
        )


def _find_candidate_runs(runs: DataFrame, depth: int, bucket_bytes: int) -> DataFrame:
    """Return each chunk's ``runs`` whose anchor occurs more than once, with the bucket's salt count as ``parts``."""
    buckets = runs.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("places"),
        F.ceil(F.sum(F.col("windows") + depth - 1) / bucket_bytes).alias("parts"),
    )
    candidates = join_lookup_to_aggregates(
        runs, buckets.filter("places > 1").drop("places"), ["anchor"], "inner"
    )
    return candidates.groupBy(*_CHUNK_KEY).agg(
        F.collect_set(F.struct("first", "windows", "anchor", "parts")).alias("runs")
    )


def _sort_buckets(chunks: DataFrame, candidates: DataFrame, depth: int) -> DataFrame:
    """Extract the bytes of each candidate run, repartition by bucket and sort the suffixes in each bucket."""
    runs = chunks.join(candidates, _CHUNK_KEY).select(
        *_CHUNK_KEY, "data", F.inline("runs")
    )
    start = F.col("origin") + F.col("first")
    fragments = runs.select(
        *KEY,
        start.alias("start"),
        F.xxhash64("anchor", F.pmod(F.xxhash64(*KEY, start), F.col("parts"))).alias(
            "bucket"
        ),
        (F.col("parts") > 1).alias("split"),
        F.substring("data", F.col("first") + 1, F.col("windows") + depth - 1).alias(
            "data"
        ),
    )
    buckets = fragments.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(
        partial(suffixes.sort_buckets, depth=depth), suffixes.SORT_RESULT_SCHEMA
    )
