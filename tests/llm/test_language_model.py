import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import jobs
from tarmac.llm.kernels import gru
from tarmac.llm.language_model import LanguageModel, ModelSettings, score_documents
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    document_table,
    documents,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, column, to_rows

SHAPE = gru.NetworkShape(units=3, class_bounds=(0, 1, 2, 4, 7))


def random_network() -> gru.Network:
    num_weights = len(gru.Network.untrained(SHAPE, np.ones(7), seed=0).weights)
    return gru.Network(SHAPE, np.random.default_rng(0).normal(0, 0.6, num_weights))


def reference_score(network: gru.Network, tokens: list[int]) -> float:
    """Compute the log-likelihood one token at a time, without batching or windowing."""

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    state, log_likelihood = np.zeros(3), 0.0
    for previous, token in zip([gru.END, *tokens], tokens):
        input_proj = (
            network.from_input @ network.embedding[previous] + network.gate_bias[:, 0]
        ).reshape(3, 3)
        hidden_proj = (network.from_state @ state).reshape(3, 3)
        update, reset = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        token_class = np.searchsorted(SHAPE.class_bounds, token, "right") - 1
        start, stop = SHAPE.class_bounds[token_class : token_class + 2]
        log_likelihood += log_softmax(
            network.to_class @ state + network.class_bias[:, 0]
        )[token_class]
        log_likelihood += log_softmax(
            (network.to_token @ state + network.token_bias[:, 0])[start:stop]
        )[token - start]
    return log_likelihood


def test_batched_windowed_scoring_matches_reference():
    network = random_network()
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 7, length), gru.END]
        for length in [0, 9_000, *rng.integers(0, 40, 600)]
    ]
    scores = gru.score(
        network, np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    assert scores == pytest.approx(
        [reference_score(network, tokens) for tokens in sequences]
    )
    assert sum(
        math.exp(reference_score(network, [token])) for token in range(7)
    ) == pytest.approx(1)


def test_backpropagation_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(2)
    (inputs, targets), state = rng.integers(0, 7, (2, 6, 4)), rng.normal(size=(3, 4))
    gradient = gru.Network(SHAPE, np.zeros_like(network.weights))
    network.backward(network.forward(inputs, state), targets, gradient)

    def compute_loss(delta: np.ndarray) -> float:
        perturbed = gru.Network(SHAPE, network.weights + delta)
        return -perturbed.log_likelihoods(
            perturbed.forward(inputs, state).after, targets
        )[0].sum()

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(network.weights))
    ]
    assert gradient.weights == pytest.approx(numerical_gradient, abs=1e-6)


def test_unigram_baseline_matches_sql_and_network_outperforms_it_on_held_out_documents(
    spark, sample_dir
):
    scores = jobs.language_model_scores(spark, sample_dir).toArrow()
    held_out_ids = [
        doc_id
        for doc_id in column(scores, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 10 == 0
    ]
    expected = run_reference_sql(
        sample_dir, "unigram_scores", held_out_ids=pa.table({"doc_id": held_out_ids})
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out_rows = [row for row in to_rows(scores) if row["held_out"]]
    assert (
        sum(column(held_out_rows, "base_score"))
        < sum(column(held_out_rows, "score"))
        < 0
    )


@pytest.mark.parametrize("max_frequent", [1, 300])
def test_unigram_scores_match_sql_when_rare_words_are_joined(
    spark, tmp_path, max_frequent
):
    table = document_table(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *(random_text(seed, 200, 30 + 50 * seed) for seed in range(20)),
        ]
    )
    is_held_out = F.col("doc_id") % 4 == 1
    settings = ModelSettings(max_frequent=max_frequent, words=5, rounds=1)
    scores = score_documents(
        spark.createDataFrame(table), is_held_out, settings
    ).toArrow()
    held_out_ids = pa.table({"doc_id": range(1, len(table), 4)})
    expected = run_reference_sql(
        write_corpus(tmp_path, documents=table),
        "unigram_scores",
        held_out_ids=held_out_ids,
    )
    assert_same_rows(scores.select(expected.column_names), expected)


def test_untrained_network_matches_unigram_baseline(spark):
    docs = documents(spark, [random_text(seed, 300, 400) for seed in range(8)])
    settings = ModelSettings(words=40, max_frequent=300, rounds=1, learning_rate=0)
    scores = score_documents(docs, F.col("doc_id") == 0, settings).toArrow()
    assert column(scores, "score") == pytest.approx(
        column(scores, "base_score"), rel=1e-5
    )


def test_model_learns_word_order_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    pairs = [
        [f"ask{n} answer{n}" for n in rng.choices(range(12), k=60)]
        for _ in range(1_500)
    ]
    texts = [" ".join(text) for text in pairs]
    texts[1] = " ".join(rng.sample(texts[0].split(), 120))
    docs = documents(spark, texts)
    settings = ModelSettings(rounds=2, shard_tokens=40_000, learning_rate=0.05)
    scores = score_documents(
        docs.repartition(2), F.col("doc_id") < 2, settings
    ).toArrow()
    ordered, shuffled = sorted(to_rows(scores), key=lambda row: row["doc_id"])[:2]
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert ordered["perplexity"] < 6 and shuffled["perplexity"] > 24
    assert_same_rows(
        score_documents(docs.repartition(7), F.col("doc_id") < 2, settings),
        scores,
        tolerance=1e-5,
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_training_set(
    spark,
):
    docs = corpus.with_conflicting_columns(
        documents(spark, ["a b", "a b", "a z", None], ids=[1, 1, 2, None])
    )
    rows = to_rows(
        score_documents(
            docs, F.col("doc_id") == 2, ModelSettings(max_frequent=1, rounds=1)
        )
    )
    actual = sorted(
        (row["n_known"], row["n_tokens"], row["train_tokens"], row["doc_id"])
        for row in rows
    )
    assert actual == [(1, 1, 7, None), (2, 3, 7, 2), (3, 3, 7, 1), (3, 3, 7, 1)]
    for row in to_rows(score_documents(docs, F.lit(True))):
        assert (row["n_known"], row["base_score"]) == (0, 0) and -math.inf < row[
            "score"
        ] < 0


def test_reloaded_model_reproduces_held_out_scores(spark, folder):
    texts = [
        *(random_text(seed, 200, 60) for seed in range(12)),
        *EDGE_CASE_TEXTS,
        random_text(12, 300, 90),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, texts))
    is_held_out = F.col("doc_id") >= 12
    settings = ModelSettings(words=20, max_frequent=60, rounds=1)
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(folder)
    LanguageModel.train(docs.filter(~is_held_out), folder, settings)

    reloaded = LanguageModel.load(folder)
    expected = (
        score_documents(docs, is_held_out, settings).filter("held_out").drop("held_out")
    )
    assert_same_rows(reloaded.score(docs.filter(is_held_out)), expected, tolerance=1e-5)
    assert reloaded.score(docs.limit(0)).isEmpty()
    with pytest.raises(FileExistsError):
        LanguageModel.train(docs, folder, settings)
