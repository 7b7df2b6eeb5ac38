import pyarrow as pa
import pytest

import corpus_pipeline
from tarmac.llm import jobs
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    benchmark_table,
    document_table,
    mutate_text,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, column, run_concurrently

JOBS = [
    jobs.source_mix,
    jobs.common_line_removal,
    jobs.license_scan,
    jobs.benchmark_overlap,
    jobs.warc_round_trip,
    jobs.quality_verdicts,
    jobs.token_export,
    jobs.language_model_scores,
    jobs.near_duplicate_classes,
    jobs.repeated_span_removal,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, folder):
    benchmark_item = random_text(100, 30)
    texts = [random_text(seed, 100) for seed in range(20)] + [random_text(20, 30_000)]
    texts += [
        texts[0],
        mutate_text(texts[1], 0, 1),
        f"{random_text(21, 100)} {benchmark_item}",
        texts[2],
        texts[3],
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(24), 2, None, *range(100, 100 + len(EDGE_CASE_TEXTS))]
    table = document_table(
        texts, ids, ["books"] * 10 + [None] * 10 + ["web"] * (len(texts) - 20)
    )
    data_dir = write_corpus(
        tmp_path, documents=table, benchmark=benchmark_table([benchmark_item])
    )

    docs = corpus.with_conflicting_columns(spark.createDataFrame(table))
    ids_by_stage = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = (folder / name).store(stage(spark, docs, data_dir))
        ids_by_stage[name] = sorted(
            column(docs, "doc_id"), key=lambda doc_id: (doc_id is None, doc_id)
        )

    assert ids_by_stage["quality_rules"] == [0, 1, 2, *range(2, 24), None]
    assert ids_by_stage["jaccard_join"] == [*range(21), 23]
    assert ids_by_stage["decontamination"] == list(range(21))
    # Both small sources reach their cap. The remaining 44,000-word budget is too small for a second copy of the long text.
    assert (
        ids_by_stage["source_mixing"]
        == ids_by_stage["token_ids"]
        == [*sorted(2 * list(range(20))), 20]
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir, (folder / "out").path), docs)
    assert (folder / "out/tokens/index").is_complete()


@pytest.fixture(scope="module")
def results_on_empty_tables(spark, tmp_path_factory):
    pages = pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ).empty_table()
    tables = {
        "documents": document_table([]),
        "benchmark": benchmark_table([]),
        "pages": pages,
    }
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"), **tables)
    return run_concurrently(lambda job: job(spark, data_dir).collect(), JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(results_on_empty_tables, job):
    assert results_on_empty_tables[job].result() == []
