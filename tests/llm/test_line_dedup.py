import pytest

from tarmac.llm import jobs
from tarmac.llm.line_dedup import LineIndex, Run, drop_common_lines, hash_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    document_table,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, column, get_physical_plan, to_rows


def test_sample_matches_sql(spark, sample_dir):
    assert_same_rows(
        jobs.common_line_removal(spark, sample_dir),
        run_reference_sql(sample_dir, "common_line_removal"),
    )


def test_lines_at_threshold_and_edge_case_texts_match_sql(spark, tmp_path):
    at_threshold = [
        f"{' ' * index}Share THIS\r\n\nown {index}\nécole\nshare this"
        for index in range(9)
    ] + ["share this"]
    texts = [
        *EDGE_CASE_TEXTS,
        *at_threshold,
        "École",
        "twice\n" * 30,
        "\n".join(map(str, range(50_000))),
    ]
    data_dir = write_corpus(tmp_path, documents=document_table(texts))
    result = jobs.common_line_removal(spark, data_dir).toArrow()
    assert_same_rows(result, run_reference_sql(data_dir, "common_line_removal"))
    assert sum(column(result, "n_dropped")) == 19


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = documents(
        spark,
        ["menu\nsame", "menu\nsame", "menu\nother", "MENU", None],
        ids=[1, 1, 1, None, None],
    )
    rows = to_rows(
        drop_common_lines(with_conflicting_columns(docs), min_documents=2, batches=2)
    )
    actual = sorted((row["text"], row["n_lines"], row["n_dropped"]) for row in rows)
    assert actual == [
        ("", 1, 0),
        ("", 1, 1),
        ("other", 2, 1),
        ("same", 2, 1),
        ("same", 2, 1),
    ]
    assert {(row["lines"], row["a.b"]) for row in rows} == {("own lines", "own a.b")}


def test_index_counts_across_batches_compacts_runs_and_is_idempotent(spark, folder):
    LineIndex.create(folder, min_documents=3, fanout=2, buckets=3)

    def ingest(batch_no: int) -> list[str]:
        return column(
            LineIndex(folder).ingest(
                documents(spark, [f"menu\n{batch_no}"], [batch_no]), batch_no
            ),
            "text",
        )

    assert [ingest(0), ingest(1), ingest(1), ingest(2)] == [
        ["menu\n0"],
        ["menu\n1"],
        ["menu\n1"],
        ["2"],
    ]
    assert LineIndex(folder).runs() == [Run(1, 0, 1), Run(0, 2, 2)]
    assert "Exchange" not in get_physical_plan(LineIndex(folder).common_lines())
    assert ingest(3) == ["3"]
    assert LineIndex(folder).runs() == [Run(2, 0, 3)]
    assert sorted(column((folder / Run(2, 0, 3).name).read(), "documents")) == [
        1,
        1,
        1,
        1,
        3,
    ]
    with pytest.raises(FileExistsError):
        LineIndex.create(folder)


def test_rewrites_partially_written_run(spark, folder):
    index = LineIndex.create(folder, min_documents=1, buckets=2)
    (folder / Run(0, 0, 0).name).create()
    assert index.runs() == []
    index.add(hash_lines(documents(spark, ["menu"])), 0)
    assert index.common_lines().count() == 1
