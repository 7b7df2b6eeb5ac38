import re
from collections import Counter

from tarmac.llm import jobs
from tarmac.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, get_physical_plan, to_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text: str) -> dict:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    measures = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in WORD.findall(line)
        ),
        "covered_words": [],
        "covered_chars": [],
        "surplus_chars": [],
    }
    for length in range(2, 11):
        ngram_starts = {}
        for start in range(len(words) - length + 1):
            ngram_starts.setdefault(tuple(words[start : start + length]), []).append(
                start
            )
        repeated = [starts for starts in ngram_starts.values() if len(starts) > 1]
        covered = {
            start + offset
            for starts in repeated
            for start in starts
            for offset in range(length)
        }
        surplus = {
            start + offset
            for starts in repeated
            for start in starts[1:]
            for offset in range(length)
        }
        measures["covered_words"].append(len(covered))
        measures["covered_chars"].append(sum(len(words[index]) for index in covered))
        measures["surplus_chars"].append(sum(len(words[index]) for index in surplus))
    return measures


def test_measures_match_brute_force(spark, tiny_dir):
    repetitive = [
        random_text(seed, 5 * seed, vocabulary=2 + seed % 5).replace("w0 ", "é#\n")
        for seed in range(40)
    ]
    near_duplicates = [
        "a\x00 a a\x00\x00 \x00a a",
        "12345678x 12345678y 12345678x 12345678z",
        "a b\na b\r\na b\n \n \na b",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        *near_duplicates,
        random_text(1, 80_000, 50),
        *read_texts(tiny_dir).values(),
    ]
    quality_df = evaluate_quality(documents(spark, texts))
    assert column(quality_df, "measures", "doc_id") == [
        brute_force(text or "") for text in texts
    ]


def test_each_rule_rejects_violating_text(spark):
    passage = random_text(1, 25)
    cases = [
        (random_text(2, 50), None),
        (f"{passage} {random_text(3, 50)} {passage}", None),
        (f"{passage} {random_text(3, 49)} {passage}", "repeated_words"),
        (random_text(2, 49), "too_short"),
        (random_text(4, 80).replace(" ", " | "), "symbols"),
        (random_text(5, 200) + "\nok" * 6, "repeated_lines"),
        (
            "".join(f"{random_text(seed, 20)}\n{'long' * 60}\n" for seed in range(3)),
            "repeated_line_chars",
        ),
        (
            " ".join(f"{passage} {random_text(seed, 30)}" for seed in range(10, 16)),
            "repeated_10_grams",
        ),
    ]
    results = to_rows(evaluate_quality(documents(spark, [text for text, _ in cases])))
    for row, (_, reason) in zip(results, cases, strict=True):
        assert (
            row["kept"]
            if reason is None
            else reason in row["reasons"] and not row["kept"]
        )


def test_verdicts_match_quality_labels(spark, sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(verdicts_df)
    for row in to_rows(
        verdicts_df.join(jobs.read_corpus_table(spark, sample_dir, "labels"), "doc_id")
    ):
        assert row["base_failed"] == (
            row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        )
        assert row["kept"] == (row["quality"] == 1 and not row["base_failed"])


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [random_text(1, 60)] * 3 + [None], ids=[1, 1, None, 1])
    )
    filtered_df = drop_low_quality(docs_df)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df, to_rows(docs_df)[:3])
    assert column(evaluate_quality(docs_df), "kept") == [True, True, True, False]
