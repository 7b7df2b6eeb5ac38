"""Jobs that run each operator on the full input tables and return one row of metrics and digests per document.

The data directory holds ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html), each stored as ``<name>.parquet``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination,
    jaccard_join,
    language_model,
    licenses,
    line_dedup,
    mixing,
    quality,
    warc,
)
from tarmac.llm.documents import KEY, doc_id_from_key, materialize
from tarmac.llm.license_templates import LICENSE_NAMES
from tarmac.llm.repeated_spans import remove_repeated_spans
from tarmac.llm.token_store import TokenStore
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.storage import Folder, output_folder

SOURCE_WEIGHTS = mixing.repeating_weights(3, 1, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return (Folder(spark, str(data_dir)) / f"{table_name}.parquet").read()


def reference_sql(name: str) -> str:
    """Load the DuckDB query that computes a job's result from the input tables, as far as SQL can express it."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 150% of the corpus with source weights cycling 3, 1, 2, and report the words sampled per document."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS)
    sampled = plan.draws.groupBy(*KEY).agg(
        F.sum("taken").alias("taken"),
        F.sort_array(F.collect_set("shard")).alias("shards"),
    )
    row_counts = plan.sizes.groupBy(*KEY, "size", "source_size", "target").agg(
        F.count("*").alias("rows")
    )
    # Distribute the sampled words evenly across duplicate rows.
    doc_rows = row_counts.join(sampled, KEY, "left").withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    )
    words_sampled = F.expr("(coalesce(taken, 0) + row) DIV rows").alias("taken")
    shards = F.concat_ws(",", F.col("shards").cast("array<string>")).alias("shards")
    return doc_rows.select(
        doc_id_from_key(), "size", "source_size", "target", words_sampled, shards
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and report line counts and a hash of the remaining text."""
    cleaned_docs = line_dedup.drop_common_lines(read_corpus_table(spark, data_dir))
    return cleaned_docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and where it mentions the MIT, Apache or GPL license by name."""
    scanned_docs = licenses.scan_licenses(read_corpus_table(spark, data_dir))
    scanned_docs = scanned_docs.withColumn(
        "names",
        F.filter("matches", lambda match: match["template_id"] < len(LICENSE_NAMES)),
    )
    return scanned_docs.select(
        "doc_id",
        "n_words",
        _array_size("names").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("names.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and contamination flag."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(
        read_corpus_table(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC and summarise the records read back, resolving revisits to their response payloads."""
    warc_dir = output_folder(spark, output_dir) / "warc"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(warc_dir).selectExpr(
        "CAST(headers['page-id'] AS long) AS page_id",
        "CAST(length(payload) AS long) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
    )
    records = materialize(records)
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved_revisits = join_lookup_to_aggregates(revisits, targets, ["response_id"])
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, whether it is kept, and any failed rules."""
    return quality.evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "measures.n_words",
        "measures.word_chars",
        "measures.n_symbols",
        "measures.n_dup_lines",
        quality.ngram_metric("covered_words", 3).alias("n_repeat_words"),
        F.arrays_overlap("reasons", F.lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("reasons", ",").alias("reasons"),
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset, length and checksum."""
    return token_listing(read_corpus_table(spark, data_dir), output_dir)


def token_listing(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token ids and return the same listing as ``token_export``."""
    store = TokenStore(output_folder(docs.sparkSession, output_dir) / "tokens").write(
        docs
    )
    return store.documents().select(
        "doc_id", "start", _array_size("ids").alias("n_tokens"), "ids_crc32"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language model on 90% of the documents and score all of them."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_documents(
        read_corpus_table(spark, data_dir), is_held_out
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count (5-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard_join.jaccard_join(read_corpus_table(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and report the bytes removed and a hash of the remaining text."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _array_size(col_name: str) -> Column:
    return F.size(col_name).cast("long")
