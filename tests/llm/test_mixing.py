from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import jobs
from tarmac.llm.kernels.splitting_tree import deal_blocks, shard_quotas
from tarmac.llm.mixing import (
    MixSettings,
    apply_mix,
    capped_targets,
    plan_mix,
    repeating_weights,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_rows


def size_of(text: str | None) -> int:
    return len((text or "").encode().split())


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    # Splitting 1,500 words 3:1:2 gives 750, 250 and 500. Once "a" is capped at 200, "c" exceeds its cap of 600 too.
    targets = capped_targets(
        {"a": 100, "b": 600, "c": 300}, {"a": 3, "b": 1, "c": 2}, 1.5, 2
    )
    assert targets == {"a": 200, "b": 700, "c": 600}
    assert capped_targets({"a": 10, "b": 90, None: 0}, {"a": 1, None: 1}, 1.5, 2) == {
        "a": 20,
        "b": 0,
        None: 0,
    }


def test_splitting_tree_assigns_each_block_once_regardless_of_partitioning():
    quotas = [700, 0, 1, 64, 236]

    def assign_blocks(*shard_ranges: range) -> list[dict]:
        batches = [
            pa.record_batch({"id": list(shard_range)}) for shard_range in shard_ranges
        ]
        return pa.Table.from_batches(
            deal_blocks(batches, quotas, shards=13, seed=1)
        ).to_pylist()

    blocks = assign_blocks(range(13))
    assert blocks == assign_blocks(range(4), range(4, 5), range(5, 13))
    expected = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted((row["source_no"], row["block"]) for row in blocks) == expected
    assert set(Counter(row["shard"] for row in blocks).values()) == {77}


def test_shard_quotas_are_hypergeometric():
    samples = [
        next(shard_quotas([300, 700], 10, range(6, 7), seed))[2][0]
        for seed in range(2_000)
    ]
    assert np.mean(samples) == pytest.approx(30, abs=0.3)
    assert np.var(samples) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.1)


def test_every_source_meets_its_target(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, 20 + seed) for seed in range(200))]
    sources = [
        ["b", "b", "Z", None, "é", "b"][index % 6] for index in range(len(texts))
    ]
    data_dir = write_corpus(tmp_path, documents=document_table(texts, sources=sources))
    rows = to_rows(jobs.source_mix(spark, data_dir))

    assert {row["doc_id"]: row["size"] for row in rows} == dict(
        enumerate(map(size_of, texts))
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)
    sizes = {
        source: sum(
            size_of(text)
            for text, doc_source in zip(texts, sources)
            if doc_source == source
        )
        for source in sources
    }
    for source, target in capped_targets(
        sizes, {"Z": 3, "b": 1, "é": 2, None: 3}, 1.5, 2
    ).items():
        source_rows = [row for row in rows if sources[row["doc_id"]] == source]
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (sizes[source], target)
        }
        assert sum(row["taken"] for row in source_rows) == round(target)


def test_shards_mix_sources_and_are_independent_of_partitioning(spark):
    texts = [random_text(seed, 10 + seed % 7) for seed in range(600)]
    docs = documents(
        spark,
        texts,
        sources=["small" if seed % 3 == 0 else "large" for seed in range(600)],
    )
    settings = MixSettings(volume=1, block_words=20, shard_blocks=80)

    def run_mix(num_partitions: int) -> list[dict]:
        repartitioned = docs.repartition(num_partitions)
        return to_rows(
            apply_mix(
                repartitioned,
                plan_mix(repartitioned, {"small": 1, "large": 1}, settings),
            )
        )

    mix = run_mix(1)
    assert sorted(mix, key=lambda row: row["shard"]) == sorted(
        run_mix(5), key=lambda row: row["shard"]
    )
    words_per_source = round(sum(map(size_of, texts)) / 2)
    for source in ("small", "large"):
        assert (
            sum(size_of(row["text"]) for row in mix if row["source"] == source)
            == words_per_source
        )
    assert all(texts[row["doc_id"]].startswith(row["text"]) for row in mix)
    for shard in range(5):
        assert (
            0.3
            < np.mean(
                [row["source"] == "small" for row in mix if row["shard"] == shard]
            )
            < 0.7
        )


def test_each_partition_has_the_same_number_of_whole_shards(spark):
    docs = documents(spark, [random_text(seed, 10) for seed in range(160)])
    mix = apply_mix(
        docs,
        plan_mix(
            docs, {"web": 1}, MixSettings(volume=1, block_words=10, shard_blocks=10)
        ),
    )
    assignments = {
        tuple(row) for row in mix.select(F.spark_partition_id(), "shard").collect()
    }
    assert sorted(shard for _, shard in assignments) == list(range(16))
    assert (
        len(set(Counter(partition_id for partition_id, _ in assignments).values())) == 1
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b", "a b", "c", "d", None], ids=[1, 1, 1, None, 2])
    )
    plan = plan_mix(docs, repeating_weights(1), MixSettings(volume=2, exact=False))
    assert_same_rows(apply_mix(docs, plan, with_shard=False), 2 * to_rows(docs)[:4])
