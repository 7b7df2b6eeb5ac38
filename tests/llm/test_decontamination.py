import re

import pytest

from tarmac.llm import jobs
from tarmac.llm.decontamination import (
    OverlapRule,
    remove_overlaps,
    drop_contaminated,
    find_overlaps,
)
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark_table,
    run_reference_sql,
    document_table,
    documents,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, column, get_physical_plan, to_rows

LONG_ITEM = random_text(1, 30)
ITEMS = benchmark_table(
    [
        LONG_ITEM,
        "What is Two plus two?",
        None,
        "?!",
        "école",
        LONG_ITEM,
        "ab ab",
        "nameless item",
        "plus two",
    ],
    [2, 10, 3, 4, 5, 11, 6, None, 10],
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_ITEM.upper().replace(" ", ",\n"),
    " ".join(LONG_ITEM.split()[3:15]),
    " ".join(LONG_ITEM.split()[3:16]) + " " + random_text(2, 247),
    " ".join(LONG_ITEM.split()[3:16]) + " " + random_text(2, 248),
    random_text(3, 60_000) + " what is two plus two",
    "what is two plus",
    "a nameless item",
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(ITEMS)


def test_overlaps_match_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, documents=document_table(TEXTS), benchmark=ITEMS),
    ):
        overlaps = jobs.benchmark_overlap(spark, data_dir)
        assert_same_rows(overlaps, run_reference_sql(data_dir, "benchmark_overlap"))
        assert not re.search(
            "Python|Arrow|Pandas|SortMergeJoin", get_physical_plan(overlaps)
        )


def test_overlaps_are_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, benchmark
):
    docs = documents(
        spark, [*TEXTS, LONG_ITEM, LONG_ITEM], [*range(len(TEXTS)), 99, 99]
    )
    chunked_overlaps = to_rows(
        find_overlaps(docs, benchmark, OverlapRule(broadcast_bytes=3_000))
    )
    assert len(chunked_overlaps) == len(TEXTS) + 2
    assert_same_rows(chunked_overlaps, find_overlaps(docs, benchmark))


def test_drops_documents_with_at_least_five_percent_overlap(spark, benchmark):
    clean_docs = drop_contaminated(
        documents(spark, TEXTS[len(EDGE_CASE_TEXTS) :]), benchmark
    )
    assert sorted(column(clean_docs, "doc_id")) == [1, 3, 4, 5]


def test_remove_overlaps_preserves_remaining_text(spark, benchmark):
    cases = {
        "  Quiz: WHAT is two, plus two? Four 😀. (école) End.\n": "  Quiz: Four 😀. (End.\n",
        f"{LONG_ITEM}. Tail": "Tail",
        f"-- {LONG_ITEM}": "-- ",
        "Clean,  text ": "Clean,  text ",
        "": "",
        None: None,
    }
    assert column(
        remove_overlaps(documents(spark, list(cases)), benchmark), "text", "doc_id"
    ) == list(cases.values())


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_benchmark(
    spark, benchmark
):
    texts = ["clean", "clean", "also clean", LONG_ITEM, LONG_ITEM, LONG_ITEM]
    docs = corpus.with_conflicting_columns(
        documents(spark, texts, [1, 1, None, 1, None, None])
    )
    assert_same_rows(drop_contaminated(docs, benchmark), to_rows(docs)[:3])
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
    assert sorted(column(remove_overlaps(docs, benchmark), "text")) == [
        "",
        "",
        "",
        "also clean",
        "clean",
        "clean",
    ]
    assert sorted(column(find_overlaps(docs, benchmark), "n_hit")) == [
        0,
        0,
        0,
        30,
        30,
        30,
    ]
