import re

import pytest

from tarmac.llm import jobs
from tarmac.llm.license_templates import NOTICES
from tarmac.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    document_table,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, column, get_physical_plan, to_rows

LICENSE_MENTION_TEXTS = [
    "MIT license MIT-License mit_license",
    "General Public general public\nLICENSE, Apache   License",
    "admit license, mit licensed, mit\xa0license, general license, general public",
    random_text(1, 60_000) + " mit license",
]


def test_license_mentions_match_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(
            tmp_path,
            documents=document_table([*EDGE_CASE_TEXTS, *LICENSE_MENTION_TEXTS]),
        ),
    ):
        scan = jobs.license_scan(spark, data_dir)
        result = scan.toArrow()
        assert_same_rows(
            result.drop_columns(["labels", "score"]),
            run_reference_sql(data_dir, "license_names"),
        )
        for row in to_rows(result):
            assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
            assert 0.8 <= row["score"] <= 1 if row["labels"] else row["score"] == 0
        assert not re.search(
            "Python|Arrow|Pandas|SortMergeJoin", get_physical_plan(scan)
        )


def test_detects_each_notice_with_exact_span(spark):
    texts = [
        f"{random_text(seed, 30)} {notice.upper()} {random_text(seed, 9)}"
        for seed, (_, notice) in enumerate(NOTICES)
    ]
    for row in to_rows(scan_licenses(documents(spark, texts))):
        longest_match = max(
            row["matches"], key=lambda match: match["end"] - match["start"]
        )
        assert row["labels"] == [NOTICES[row["doc_id"]][0]]
        assert (
            longest_match["start"],
            longest_match["end"],
            longest_match["score"],
        ) == (30, row["n_words"] - 9, 1)


def test_merges_nearby_alignment_diagonals_and_rejects_low_scoring_spans(spark):
    words = random_text(7, 40).split()
    templates = spark.createDataFrame(
        [(1, "own", " ".join(words)), (2, "blank", None)],
        "template_id int, label string, text string",
    )
    variants = [
        (words[:10] + ["two", "more"] + words[10:], [40 / 42]),
        (words[:10] + words[11:30] + words[32:], [37 / 40]),
        (words[:20] + ["changed"] + words[21:], [39 / 40]),
        (words + words, [1, 1]),
        (words[:25], []),
        (words[20:] + words[:20], []),
        (
            [
                word
                for start in range(0, 40, 10)
                for word in words[start + 5 : start + 10] + words[start : start + 5]
            ],
            [],
        ),
    ]
    scan = scan_licenses(
        documents(spark, [" ".join(text) for text, _ in variants]), templates
    )
    for matches, (_, expected_scores) in zip(
        column(scan, "matches", "doc_id"), variants, strict=True
    ):
        assert [match["score"] for match in matches] == pytest.approx(expected_scores)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = documents(
        spark,
        ["MIT license", "MIT license", "CC BY-NC 4.0", "All rights reserved."],
        [1, 1, 1, None],
    )
    rows = to_rows(scan_licenses(with_conflicting_columns(docs)))
    actual = sorted((row["labels"], len(row["matches"]), row["doc_id"]) for row in rows)
    assert actual == [
        (["all-rights-reserved"], 1, None),
        (["cc-by-nc"], 1, 1),
        (["mit"], 1, 1),
        (["mit"], 1, 1),
    ]
