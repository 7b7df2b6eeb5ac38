"""Score texts with a gated recurrent unit (GRU) language model trained on the corpus itself.

The network has an id for each of the most frequent words and one shared out-of-vocabulary id. The probability
of the shared id is divided among its words by smoothed corpus count, so every word has its own probability.

Word counts are exact and pre-aggregated per task. Frequent words would be hot join keys, but are bounded in
number, so they are shipped in the task closure; rare words are looked up with a join. Training runs for one
epoch, split into rounds: in each round, shards of bounded size start from the same weights and Spark averages
the results. Shards and rounds are assigned by hash, so the model does not depend on the input partitioning.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import (
    KEY,
    create_empty_folder,
    doc_id_from_key,
    key_columns,
    materialize,
    text_or_empty,
)
from tarmac.llm.kernels import word_tokens
from tarmac.llm.kernels.gru import END, Network, NetworkShape
from tarmac.llm.kernels.word_tokens import END_WORD, UNMODELLED, Vocabulary
from tarmac.storage import Folder, working_folder

_MAX_FREQUENT_WORD_LENGTH = 24


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters: ``units`` hidden units and a vocabulary of ``words`` words in about ``classes`` classes.

    Backpropagation is truncated to ``window`` tokens. A word is frequent if it is at most 24 bytes long and
    its relative frequency exceeds ``1 / max_frequent``, so fewer than ``max_frequent`` words can qualify.
    """

    units: int = 16
    words: int = 2046
    classes: int = 30
    window: int = 16
    rounds: int = 4
    shard_tokens: int = 1 << 20
    learning_rate: float = 0.01
    smoothing: float = 0.1
    max_frequent: int = 1 << 21
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.words <= 2**16 - 2:
            raise ValueError("the network's ids must fit 16 bits")


class _CorpusStats(NamedTuple):
    """Training corpus statistics: the token count, the smoothed count per network id, and the frequent words."""

    tokens: int
    id_counts: np.ndarray
    vocabulary: Vocabulary


@dataclass(frozen=True)
class LanguageModel:
    """A model that is trained once, for example on trusted texts, and reused to score other corpora.

    The model folder holds the ``counts`` and ``weights`` tables, and the settings in ``model.json`` (written last).
    Null, empty and duplicate rows are handled as in ``score_documents``.
    """

    counts: DataFrame
    corpus: _CorpusStats
    network: Network
    settings: ModelSettings

    @classmethod
    def train(
        cls, docs: DataFrame, folder: Folder, settings: ModelSettings = ModelSettings()
    ) -> "LanguageModel":
        """Train on every row of ``docs`` and save the model to ``folder``, which must be empty."""
        spark = docs.sparkSession
        with working_folder(spark) as work_dir:
            model, _ = _fit(
                _select_texts(docs, F.lit(False)),
                settings,
                create_empty_folder(folder),
                work_dir,
            )
        weights = model.network.weights
        weights_table = pa.table(
            {"position": np.arange(len(weights)), "weight": weights}
        )
        (folder / "weights").write(spark.createDataFrame(weights_table))
        (folder / "model.json").write_json(asdict(settings))
        return model

    @classmethod
    def load(cls, folder: Folder) -> "LanguageModel":
        if not (folder / "model.json").exists():
            raise FileNotFoundError(f"{folder.path} holds no finished language model")
        settings = ModelSettings(**(folder / "model.json").read_json())
        counts = (folder / "counts").read(word_tokens.COUNT_SCHEMA)
        corpus = _compute_corpus_stats(counts, settings)
        weights = (
            (folder / "weights")
            .read()
            .toArrow()
            .sort_by("position")["weight"]
            .to_numpy()
        )
        return cls(
            counts, corpus, Network(_network_shape(corpus, settings), weights), settings
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, returning the same columns as ``score_documents`` except ``held_out``."""
        with working_folder(docs.sparkSession) as work_dir:
            encoded = _encode_texts(
                _select_texts(docs, F.lit(True)), self.corpus, work_dir
            )
            return materialize(_score(encoded, self).drop("held_out"))


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    Texts are tokenized by lowercasing ASCII letters, splitting on ASCII whitespace and appending an end token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (total training tokens), the text's log10 probability under a smoothed unigram model (``base_score``) and
    under the network (``score``), and its ``perplexity`` under the network.

    A null or empty text consists of the end token only. Rows where ``held_out`` is null are used for training,
    and duplicate rows count once per occurrence. With no training rows, ``n_known`` and ``base_score`` are 0.
    """
    with working_folder(docs.sparkSession) as work_dir:
        model, encoded = _fit(
            _select_texts(docs, held_out), settings, work_dir, work_dir
        )
        return materialize(_score(encoded, model))


def _select_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    held_out = F.coalesce(held_out, F.lit(False))
    return docs.select(
        *key_columns(), held_out.alias("held_out"), text_or_empty().alias("text")
    )


def _fit(
    texts: DataFrame, settings: ModelSettings, model_dir: Folder, work_dir: Folder
) -> tuple[LanguageModel, DataFrame]:
    """Return the fitted model (word counts stored in ``model_dir``) and all encoded texts (stored in ``work_dir``)."""
    counts = (
        texts.filter("NOT held_out")
        .select("text")
        .mapInArrow(word_tokens.count_tokens, word_tokens.COUNT_SCHEMA)
    )
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), model_dir / "counts"
    )
    corpus = _compute_corpus_stats(counts, settings)
    encoded = _encode_texts(texts, corpus, work_dir)
    network = _train(encoded.filter("NOT held_out"), corpus, settings)
    return LanguageModel(counts, corpus, network, settings), encoded


def _encode_texts(
    texts: DataFrame, corpus: _CorpusStats, work_dir: Folder
) -> DataFrame:
    encode = partial(word_tokens.code_tokens, vocabulary=corpus.vocabulary)
    encoded = texts.mapInArrow(encode, word_tokens.ENCODED_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )
    return materialize(encoded, work_dir / "coded")


def _compute_corpus_stats(counts: DataFrame, settings: ModelSettings) -> _CorpusStats:
    count = F.col("count")
    smoothing = settings.smoothing
    is_end = F.col("word") == END_WORD
    totals = counts.agg(
        F.sum(count), F.count("*"), F.sum(F.when(is_end, count))
    ).first()
    n_tokens, n_distinct, n_end_tokens = (total or 0 for total in totals)
    is_frequent = (count > n_tokens / settings.max_frequent) & (
        F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
    )
    frequent = (
        counts.filter(is_frequent & ~is_end)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )

    smoothed = (
        np.concatenate([[n_end_tokens], frequent["count"].to_numpy()]) + smoothing
    )
    modelled_counts = smoothed[1 : settings.words + 1]
    ids = np.full(len(smoothed), UNMODELLED, np.uint16)
    ids[: len(modelled_counts) + 1] = [
        END,
        *range(UNMODELLED + 1, UNMODELLED + 1 + len(modelled_counts)),
    ]
    unmodelled_count = max(
        n_tokens + smoothing * (n_distinct + 1) - smoothed[0] - modelled_counts.sum(),
        smoothing,
    )
    words = pa.concat_arrays(
        [pa.array([END_WORD]), pc.cast(frequent["word"], pa.string()).combine_chunks()]
    )
    id_counts = np.concatenate([[smoothed[0], unmodelled_count], modelled_counts])
    return _CorpusStats(n_tokens, id_counts, Vocabulary(words, ids, np.log10(smoothed)))


def _network_shape(corpus: _CorpusStats, settings: ModelSettings) -> NetworkShape:
    return NetworkShape(
        settings.units, _class_bounds(corpus.id_counts, settings.classes)
    )


def _class_bounds(id_counts: np.ndarray, n_classes: int) -> tuple[int, ...]:
    """Return class bounds that balance the summed square roots of word counts. Both special ids get their own class."""
    first_word_id = UNMODELLED + 1
    cumulative = np.cumsum(np.sqrt(id_counts[first_word_id:]))
    bounds = first_word_id + np.searchsorted(
        cumulative, np.linspace(0, cumulative[-1:].sum(), n_classes, endpoint=False)
    )
    return tuple(sorted({END, UNMODELLED, *bounds.tolist(), len(id_counts)}))


def _train(
    encoded: DataFrame, corpus: _CorpusStats, settings: ModelSettings
) -> Network:
    shape = _network_shape(corpus, settings)
    network = Network.untrained(shape, corpus.id_counts, settings.seed)
    encoded = encoded.withColumn("lot", F.xxhash64(F.lit(settings.seed), *KEY))
    encoded = encoded.withColumn("round", F.pmod("lot", settings.rounds))
    for round_no, n_tokens in sorted(
        encoded.groupBy("round").agg(F.sum("n_tokens")).collect()
    ):
        shard = F.pmod(F.xxhash64("lot"), math.ceil(n_tokens / settings.shard_tokens))
        shards = encoded.filter(F.col("round") == round_no).select(
            shard.alias("shard"), "lot", "text_key", "ids"
        )
        learning_rate = settings.learning_rate * (1 - round_no / settings.rounds)
        trainer = _make_shard_trainer(
            shape, network.weights, settings.window, learning_rate, n_tokens
        )
        trained = shards.groupBy("shard").applyInArrow(
            trainer, word_tokens.WEIGHT_SCHEMA
        )
        mean = (
            trained.groupBy("position")
            .agg(F.sum("weighted").alias("weight"))
            .toArrow()
            .sort_by("position")
        )
        network = Network(
            shape,
            (mean["weight"].to_numpy() * word_tokens.WEIGHT_UNIT).astype(np.float32),
        )
    return network


def _make_shard_trainer(
    shape: NetworkShape,
    weights: np.ndarray,
    window: int,
    learning_rate: float,
    total_tokens: int,
) -> Callable:
    def train_shard(shard: pa.Table) -> pa.Table:
        return word_tokens.train_shard(
            shard, shape, weights, window, learning_rate, total_tokens
        )

    return train_shard


def _score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    counts = model.counts
    corpus = model.corpus
    smoothing = model.settings.smoothing
    shape = model.network.shape
    weights = model.network.weights

    @F.arrow_udf("double")
    def network_score(ids: pa.Array) -> pa.Array:
        return word_tokens.log10_likelihoods(ids, shape, weights)

    rare_counts = encoded.select("row", F.explode("rare_words").alias("word")).join(
        counts, "word", "left"
    )
    rare_counts = rare_counts.groupBy("row").agg(
        F.count_if(F.col("count").isNull()).alias("n_unknown"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + smoothing)).alias(
            "rare_log_counts"
        ),
    )
    scored = encoded.withColumn("network_score", network_score("ids")).join(
        rare_counts, "row", "left"
    )
    scored = scored.fillna(0, ["n_unknown", "rare_log_counts"])

    n_tokens = F.col("n_tokens")
    rare_log_counts = F.col("rare_log_counts")
    total_count = corpus.id_counts.sum() if corpus.tokens else smoothing
    base_score = (
        F.col("frequent_log_counts")
        + rare_log_counts
        - n_tokens * math.log10(total_count)
    )
    unmodelled_log_counts = F.col("unmodelled_log_counts") + rare_log_counts
    unmodelled_log_prob = unmodelled_log_counts - F.col("n_unmodelled") * math.log10(
        corpus.id_counts[UNMODELLED]
    )
    score = F.col("network_score") + unmodelled_log_prob
    return scored.select(
        doc_id_from_key(),
        "held_out",
        n_tokens,
        (
            n_tokens - F.col("n_unknown") if corpus.tokens else F.lit(0).cast("long")
        ).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
