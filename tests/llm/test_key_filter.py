from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import KEY, select_keyed_texts, pack, unpack
from tarmac.llm.key_filter import prefilter_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows, column, to_rows


def make_keyed_texts(spark, rows: int) -> DataFrame:
    return select_keyed_texts(
        spark.range(rows).select(F.col("id").alias("doc_id"), F.hex("id").alias("text"))
    )


def test_no_false_negatives_and_false_positive_rate_matches_bitmap_fill_ratio(spark):
    keyed_texts = make_keyed_texts(spark, 30_000)
    candidates, non_matches = (
        column(df, "doc_key")
        for df in prefilter_by_key(
            keyed_texts, keyed_texts.filter("doc_key < 4000"), pages=2
        )
    )
    assert sorted(candidates + non_matches) == list(range(30_000))
    assert min(non_matches) >= 4_000
    # 4,000 keys set 5.9% of 65,536 bits.
    assert 0.05 < (len(candidates) - 4_000) / 26_000 < 0.07


def test_all_rows_are_candidates_when_keys_exceed_bitmap_capacity(spark):
    keyed_texts = make_keyed_texts(spark, 30_000)
    candidates, non_matches = prefilter_by_key(
        keyed_texts, keyed_texts.filter("doc_key < 20000"), pages=1
    )
    assert (candidates.count(), non_matches.count()) == (30_000, 0)


def test_preserves_edge_case_rows_and_empty_key_set_yields_no_candidates(spark):
    docs = with_conflicting_columns(
        documents(
            spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(1, len(EDGE_CASE_TEXTS))] * 2
        )
    )
    candidates, non_matches = prefilter_by_key(
        pack(docs), pack(docs.filter("doc_id IS NULL")).select(*KEY)
    )
    assert_same_rows(
        unpack(candidates), [row for row in to_rows(docs) if row["doc_id"] is None]
    )
    assert_same_rows(
        unpack(non_matches), [row for row in to_rows(docs) if row["doc_id"] is not None]
    )

    candidates, non_matches = prefilter_by_key(pack(docs), pack(docs).limit(0))
    assert candidates.isEmpty()
    assert_same_rows(unpack(non_matches), docs)
