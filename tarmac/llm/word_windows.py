"""Match known word n-grams against a corpus using built-in expressions and a broadcast join.

A word is a sequence of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import KEY, key_columns, materialize, text_or_empty
from tarmac.operators.relational import union_all

BROADCAST_BYTES = 128 << 20

# Sentinel window length that has one position and never matches, producing one placeholder row per input row.
_BLANK = 0

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """Tokenize text into words. ``translate`` plus ``split`` is several times faster than a regex character class."""
    normalized = F.translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def split_before_words(text: Column) -> Column:
    """Split text before each word, except at the start of the string, preserving the original characters."""
    return F.split(text, f"(?s)(?<={_SEPARATOR_PATTERN})(?!{_SEPARATOR_PATTERN})(?=.)")


def explode_windows(texts: DataFrame, length: int) -> DataFrame:
    """Explode ``text`` into one row per sliding ``window`` of ``length`` words, with ``offset`` and ``total_words``.

    Shorter text yields a single window, and text with no words yields none. Other columns are passed through.
    """
    tokenized = texts.withColumn("words", words(text_or_empty())).drop("text")
    tokenized = tokenized.withColumn("total_words", F.size("words")).filter(
        "total_words > 0"
    )
    offsets = F.sequence(F.lit(0), F.greatest(F.col("total_words") - length, F.lit(0)))
    exploded = tokenized.withColumn("offset", F.explode(offsets))
    return exploded.withColumn(
        "window", F.slice("words", F.col("offset") + 1, length)
    ).drop("words")


def find_windows(
    docs: DataFrame, windows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Find every occurrence of each ``window`` in ``docs``.

    Returns the document key and ``n_words``, the match's word offsets [``start``, ``end``), and the other
    columns of ``windows``. Each row of ``docs`` also produces one placeholder row with null match columns, so
    reports can cover all documents without a second scan (see ``count_copies``).

    The size of ``windows`` is estimated first. If it exceeds ``broadcast_bytes``, the windows are broadcast in
    sequential batches, each requiring its own scan. Document text is never shuffled.
    """
    windows = materialize(windows)
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 16 * F.size("window") + 64
    lengths, total_bytes = windows.agg(
        F.collect_set(F.size("window")), F.sum(row_bytes)
    ).first()
    n_batches = math.ceil((total_bytes or 1) / broadcast_bytes)
    if n_batches == 1:
        return _match_windows(docs, windows, [_BLANK, *lengths])
    batch_no = F.pmod(F.xxhash64(*windows.columns), n_batches)
    first_matches = materialize(
        _match_windows(docs, windows.filter(batch_no == 0), [_BLANK, *lengths])
    )
    other_matches = [
        materialize(_match_windows(docs, windows.filter(batch_no == i), lengths))
        for i in range(1, n_batches)
    ]
    return union_all(first_matches, *other_matches)


def count_copies() -> Column:
    """Return an aggregate over ``find_windows`` output that counts input rows per document key as ``copies``."""
    return F.count_if(F.col("start").isNull()).alias("copies")


def explode_copies(reports: DataFrame) -> DataFrame:
    """Repeat each document's report row ``copies`` times."""
    return reports.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _word_hashes(col_name: str) -> Column:
    return F.transform(col_name, lambda word: F.xxhash64(word))


def _match_windows(
    docs: DataFrame, windows: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Join sliding windows of each length on their hash, then compare the words to rule out hash collisions.

    The generators, join and filter compile into a single loop, so the word arrays are not copied per position.
    """
    start, length = F.col("start"), F.col("length")
    tokenized = docs.select(*key_columns(), words(text_or_empty()).alias("words"))
    last_start = F.when(length == _BLANK, 0).otherwise(F.col("n_words") - length)
    positions = (
        tokenized.withColumns(
            {"hashes": _word_hashes("words"), "n_words": F.size("words")}
        )
        .withColumn("length", F.explode(F.lit(sorted(lengths))))
        .filter(length <= F.col("n_words"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    )
    lookup = windows.withColumn("window_hash", F.xxhash64(_word_hashes("window")))
    same_hash = F.xxhash64(F.slice("hashes", start + 1, length)) == F.col("window_hash")
    same_words = F.slice("words", start + 1, F.size("window")) == F.col("window")
    is_match = F.col("window_hash").isNotNull()
    matches = positions.join(
        F.broadcast(lookup), same_hash & same_words, "left"
    ).filter(is_match | (length == _BLANK))
    return matches.select(
        *KEY,
        F.col("n_words").cast("long"),
        F.when(is_match, start).alias("start"),
        F.when(is_match, start + length).alias("end"),
        *[name for name in windows.columns if name != "window"],
    )
