import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from tarmac.llm import jobs
from tarmac.llm.components import connected_components
from tarmac.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    random_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_rows


def smallest_connected(nodes, pairs) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_pairs := [
        pair for pair in pairs if roots[pair[0]] != roots[pair[1]]
    ]:
        for left, right in unmerged_pairs:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def brute_force(texts: dict[int, str | None]) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    pairs = [
        (left, right)
        for left, right in itertools.combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    roots = smallest_connected(shingles, pairs)
    degrees = Counter(itertools.chain(*pairs))
    return [
        {
            "doc_id": doc_id,
            "class_id": roots[doc_id],
            "n_links": degrees[doc_id],
            "n_grams": len(doc_shingles),
        }
        for doc_id, doc_shingles in shingles.items()
    ]


def test_banding_meets_target_recall_with_max_rows_per_band():
    assert SimilaritySettings().banding() == (31, 6)
    assert SimilaritySettings(threshold=0.5, recall=0.9, max_hashes=64).banding() == (
        18,
        3,
    )
    with pytest.raises(ValueError):
        SimilaritySettings(max_hashes=3).banding()


def test_sample_matches_brute_force(spark, sample_dir):
    expected = pa.Table.from_pylist(brute_force(read_texts(sample_dir))).drop_columns(
        "n_grams"
    )
    assert_same_rows(jobs.near_duplicate_classes(spark, sample_dir), expected)


def test_large_clusters_and_chains_across_tiles_match_brute_force(spark):
    original = random_text(0, 150)
    words = random_text(1, 900).split()
    near_duplicates = [mutate_text(original, seed, 1 + seed % 3) for seed in range(150)]
    chain = [" ".join(words[start : start + 150]) for start in range(0, 750, 12)]
    at_threshold = [
        random_text(2, 84),
        random_text(2, 104),
        random_text(2, 105).upper(),
    ]
    shared_prefix_texts = [
        f"{random_text(3, 100)} {random_text(seed, 25)}" for seed in range(10, 50)
    ]
    long_pair = [random_text(4, 40_000), mutate_text(random_text(4, 40_000), 1, 100)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *near_duplicates,
        *[original] * 90,
        *near_duplicates[:5],
        *chain,
        *at_threshold,
    ]
    texts += [*shared_prefix_texts, *long_pair]
    random.Random(0).shuffle(texts)
    joined = jaccard_join(documents(spark, texts), SimilaritySettings(block_seats=16))
    assert_same_rows(joined, brute_force(dict(enumerate(texts))))


def test_connected_components_on_long_path_and_star_graphs(spark, folder):
    nodes = random.Random(0).sample(range(10_000), 500)
    pairs = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], node) for node in nodes[201:498]),
        tuple(nodes[498:]),
    ]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs * 2], "node long, root long"
    )
    expected = [
        {"node": node, "root": root}
        for node, root in smallest_connected(nodes, pairs).items()
        if node != root
    ]
    assert_same_rows(connected_components(edges, folder), expected)


def test_keeps_blank_texts_but_drops_their_duplicate_rows(spark):
    docs = documents(
        spark, [None, " ", " ", random_text(0, 20), None, " "], ids=[1, 2, 3, 4, 1, 2]
    )
    assert_same_rows(drop_near_duplicates(docs), to_rows(docs)[:4])


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    first, second, third = (random_text(seed, 200) for seed in range(3))
    texts = [
        first,
        second,
        third,
        None,
        first,
        mutate_text(first, 0, 1),
        mutate_text(first, 1, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None, 4, 1, 2, None])
    )
    assert_same_rows(drop_near_duplicates(docs), to_rows(docs)[:4])
