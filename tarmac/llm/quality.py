"""Filter out short, symbol-heavy or repetitive documents in a single scan with no shuffle."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import pack, packed_text, unpack
from tarmac.llm.kernels import repetition

# Maximum fraction of word characters that may repeat earlier n-grams, by n-gram length. Normal prose often
# reuses short phrases, and a header repeated as a footer stays within 25%.
_SURPLUS_LIMITS = {2: 0.8, 3: 0.45, 4: 0.35, 5: 0.3, 7: 0.28, 10: 0.26}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds a document must meet. The first two are the base rules."""

    min_words: int = 50
    max_repeat_word_share: float = 0.5
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.5
    max_dup_line_char_share: float = 0.3
    max_surplus_share: Mapping[int, float] = field(
        default_factory=lambda: dict(_SURPLUS_LIMITS)
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a ``measures`` struct, rejection ``reasons`` and a ``kept`` flag to every row of ``docs``.

    Words are delimited by ASCII whitespace. The metrics are:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and their ``dup_line_chars``;
    - per n-gram length (see ``ngram_metric``), the ``covered_words`` and ``covered_chars`` in n-grams that
      occur more than once in the text, and the ``surplus_chars`` in occurrences after the first.

    Null or empty text scores 0 on every metric and is rejected as too short. Each row is evaluated
    independently, including duplicates.
    """
    evaluated = _apply_quality_rules(docs, rules)
    return unpack(
        evaluated,
        measures=F.col("measures"),
        reasons=F.col("reasons"),
        kept=F.size("reasons") == 0,
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return unpack(_apply_quality_rules(docs, rules).filter(F.size("reasons") == 0))


def ngram_metric(metric_name: str, length: int) -> Column:
    """Return the named metric for n-grams of ``length`` words."""
    return F.col("measures")[metric_name][length - 2]


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    if any(length < 2 for length in rules.max_surplus_share):
        raise ValueError("an n-gram has at least 2 words")
    max_ngram_length = max([3, *rules.max_surplus_share])

    @F.arrow_udf(repetition.METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return repetition.compute_metrics(texts, max_ngram_length)

    metrics = F.col("measures")
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": ngram_metric("covered_words", 3)
        > rules.max_repeat_word_share * n_words,
        "symbols": metrics["n_symbols"] > rules.max_symbols_per_word * n_words,
        "repeated_lines": metrics["n_dup_lines"]
        > rules.max_dup_line_share * metrics["n_lines"],
        "repeated_line_chars": metrics["dup_line_chars"]
        > rules.max_dup_line_char_share * word_chars,
    }
    for length, limit in rules.max_surplus_share.items():
        violations[f"repeated_{length}_grams"] = (
            ngram_metric("surplus_chars", length) > limit * word_chars
        )
    reasons = F.array_compact(
        F.array(
            *[F.when(condition, reason) for reason, condition in violations.items()]
        )
    )
    return (
        pack(docs)
        .withColumn("measures", compute_metrics(packed_text()))
        .withColumn("reasons", reasons)
    )
