"""Decontaminate training text against a broadcast set of normalised benchmark word windows (n-grams).

Uses only built-in expressions. Texts are scanned once and only the matches are shuffled, keyed by document,
so even an item quoted by a third of the corpus does not create a hot key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import KEY, doc_id_from_key, pack, materialize, unpack
from tarmac.llm.key_filter import prefilter_by_key
from tarmac.llm.spans import (
    SPAN_ARRAY_TYPE,
    enclosing_span,
    gaps_between,
    assign_run_ids,
)
from tarmac.llm.word_windows import (
    BROADCAST_BYTES,
    count_copies,
    find_windows,
    explode_copies,
    split_before_words,
    explode_windows,
)


@dataclass(frozen=True)
class OverlapRule:
    """Settings for detecting benchmark overlap.

    A match is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter.
    A document is contaminated if matches cover at least ``1 / one_in`` of its words.
    """

    window: int = 13
    one_in: int = 20
    broadcast_bytes: int = BROADCAST_BYTES


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``n_words``, matched word ``spans``, ``n_hit``, sorted ``item_ids`` and ``contaminated`` per input row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items without words never match. Items with a null id
    can match but are omitted from ``item_ids``, and duplicate ids are listed once. Documents without words
    are never contaminated. Duplicate rows in ``docs`` each produce an output row.
    """
    return (
        explode_copies(_compute_overlaps(docs, benchmark, rule))
        .select(doc_id_from_key(), "*")
        .drop(*KEY)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged. Duplicate rows are all kept or all dropped."""
    contaminated_keys = materialize(
        _compute_overlaps(docs, benchmark, rule).filter("contaminated").select(*KEY)
    )
    candidates, clean_docs = prefilter_by_key(pack(docs), contaminated_keys)
    return unpack(
        clean_docs.union(candidates.join(contaminated_keys, KEY, "left_anti"))
    )


def remove_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows and preserving nulls."""
    spans = materialize(
        _compute_overlaps(docs, benchmark, rule)
        .filter("n_hit > 0")
        .select(*KEY, "spans")
    )
    candidates, clean_docs = prefilter_by_key(pack(docs), spans)
    # Prepend a space so the first segment always holds whatever precedes the first word.
    segments = split_before_words(F.concat(F.lit(" "), "document.text"))
    joined = candidates.join(spans, KEY, "left").withColumn(
        "pieces", F.when(F.col("spans").isNotNull(), segments)
    )
    gaps = gaps_between(F.col("spans"), F.size("pieces") - 1)
    clean_segments = F.flatten(
        F.transform(
            gaps, lambda gap: F.slice("pieces", gap["first"] + 1, gap["length"])
        )
    )
    clean_text = F.concat(
        F.substr(F.col("pieces")[0], F.lit(2)), F.array_join(clean_segments, "")
    )
    return unpack(clean_docs).union(
        unpack(joined, text=F.coalesce(clean_text, "document.text"))
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = (
        explode_windows(items, rule.window)
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    matches = find_windows(docs, windows, rule.broadcast_bytes)

    item_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    runs = assign_run_ids(matches, KEY).groupBy(*KEY, "n_words", "run")
    runs = runs.agg(enclosing_span().alias("span"), item_ids, count_copies())
    span = F.col("span")
    overlaps = runs.groupBy(*KEY, "n_words").agg(
        F.sort_array(F.collect_list(F.when(span["start"].isNotNull(), span)))
        .cast(SPAN_ARRAY_TYPE)
        .alias("spans"),
        F.coalesce(F.sum(span["end"] - span["start"]), F.lit(0)).alias("n_hit"),
        item_ids,
        F.sum("copies").alias("copies"),
    )
    n_hit = F.col("n_hit")
    return overlaps.withColumn(
        "contaminated", (n_hit > 0) & (rule.one_in * n_hit >= F.col("n_words"))
    )
