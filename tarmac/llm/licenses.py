"""Detect license names and notices in texts by diagonal voting, using only built-in Spark expressions.

A word k-gram at position p in a document and offset q in a template votes for the diagonal p - q. A verbatim
notice puts all its votes on one diagonal; an inserted or deleted word shifts later votes to an adjacent one.
Votes are grouped by document, so a notice that appears in most documents does not create a hot key.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.documents import KEY, doc_id_from_key
from tarmac.llm.license_templates import LICENSE_NAMES, NOTICES, SHORT_STATEMENTS
from tarmac.llm.word_windows import (
    count_copies,
    find_windows,
    explode_copies,
    explode_windows,
)

# Only merge diagonals within a quarter of the template length, so repeats of a name remain separate matches.
_WORDS_PER_SHIFT = 4

_DOCUMENT_COLUMNS = [*KEY, "n_words"]
_TEMPLATE_COLUMNS = ["template_id", "label", "total_words"]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates, numbered from 0 with ``LICENSE_NAMES`` first."""
    templates = [
        F.struct(
            F.lit(template_id).alias("template_id"),
            F.lit(label).alias("label"),
            F.lit(text).alias("text"),
        )
        for template_id, (label, text) in enumerate(
            [*LICENSE_NAMES, *SHORT_STATEMENTS, *NOTICES]
        )
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*templates)))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    gram_words: int = 3,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``n_words``, ``matches`` in text order, sorted ``labels`` and the best ``score`` for each row of ``docs``.

    ``templates`` has the columns ``template_id``, ``label`` and ``text``; a template with no words never matches.
    Each match has a word span ``[start, end)``, ``template_id``, ``label`` and ``score``. The score is the number
    of words that match the template in order, divided by the span or template length, whichever is greater.

    Documents with no match, including null or empty ones, score 0. Duplicate rows are preserved.
    """
    if templates is None:
        templates = standard_templates(docs.sparkSession)
    votes = find_windows(
        docs,
        explode_windows(templates.select("template_id", "label", "text"), gram_words),
    )
    diagonals = votes.groupBy(
        *_DOCUMENT_COLUMNS,
        *_TEMPLATE_COLUMNS,
        (F.col("start") - F.col("offset")).alias("diagonal")
    ).agg(
        F.collect_set(
            F.when(F.col("start").isNotNull(), F.struct("start", "end", "offset"))
        ).alias("votes"),
        count_copies(),
    )
    spans = _align_with_templates(_merge_nearby_diagonals(diagonals))

    match = F.when(
        F.col("score") >= min_score,
        F.struct("start", "end", "template_id", "label", "score"),
    )
    doc_matches = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.sort_array(F.collect_list(match)).alias("matches"),
        F.sum("copies").alias("copies"),
    )
    return explode_copies(doc_matches).select(
        doc_id_from_key(),
        "n_words",
        "matches",
        F.sort_array(F.array_distinct(F.array_compact("matches.label"))).alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, returning one row per band with its votes in text order."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS).orderBy(
        "diagonal"
    )
    gap = F.col("diagonal") - F.lag("diagonal").over(window)
    is_band_start = F.coalesce(
        gap > F.col("total_words") / _WORDS_PER_SHIFT, F.lit(True)
    )
    banded = diagonals.repartition(*KEY).withColumn("band", is_band_start.cast("int"))
    banded = banded.withColumn("band", F.sum("band").over(window))
    return banded.groupBy(*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"),
        F.sum("copies").alias("copies"),
    )


def _align_with_templates(bands: DataFrame) -> DataFrame:
    """Align each band's span with its template. A word counts only if it follows the last matched word in both."""

    def make_state(text_end: Column, template_end: Column, n_matched: Column) -> Column:
        return F.struct(
            text_end.alias("text_end"),
            template_end.alias("template_end"),
            n_matched.alias("agreed"),
        )

    def merge_vote(acc: Column, vote: Column) -> Column:
        length = vote["end"] - vote["start"]
        template_end = vote["offset"] + length
        n_new_words = F.least(
            length, vote["end"] - acc["text_end"], template_end - acc["template_end"]
        )
        return F.when(
            n_new_words > 0,
            make_state(vote["end"], template_end, acc["agreed"] + n_new_words),
        ).otherwise(acc)

    aligned = bands.withColumn(
        "aligned",
        F.aggregate("votes", make_state(F.lit(0), F.lit(0), F.lit(0)), merge_vote),
    )
    start = F.array_min("votes.start").cast("long")
    end = F.col("aligned.text_end").cast("long")
    score = F.col("aligned.agreed") / F.greatest("total_words", end - start)
    return aligned.withColumns({"start": start, "end": end, "score": score})
