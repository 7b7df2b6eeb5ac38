import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm import jobs
from tarmac.llm.kernels.suffixes import find_equal_windows
from tarmac.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    random_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_rows

FRAGMENTS = [b"a", b"\x00", b"\xff", b"abcdefghij"]


def brute_force(texts: dict[int, str | None], depth: int) -> list[dict]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[start : start + depth]
        for data in encoded.values()
        for start in range(len(data) - depth + 1)
    )
    rows = []
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if counts[data[start : start + depth]] > 1:
                duplicate_mask[start : start + depth] = b"\x01" * depth
        removed = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", duplicate_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed": removed,
                "kept_bytes": kept_bytes,
            }
        )
    return rows


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=20).map(b"".join), st.integers(1, 20)
)
def test_radix_sort_returns_exactly_the_duplicate_windows_in_order(data, depth):
    starts = np.arange(len(data) - depth + 1)
    duplicate_starts, is_group_start = find_equal_windows(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    counts = Counter(data[start : start + depth] for start in starts)
    windows = [data[start : start + depth] for start in duplicate_starts]
    assert windows == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert is_group_start.tolist() == [
        window != previous for window, previous in zip(windows, [None, *windows])
    ]


def test_sample_matches_brute_force(spark, tiny_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept_bytes"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept_bytes"]).hexdigest(),
        }
        for row in brute_force(read_texts(tiny_dir), 200)
    ]
    assert_same_rows(jobs.repeated_span_removal(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    "depth, bucket_bytes", [(200, 1 << 18), (200, 3_000), (37, 500), (5, 200)]
)
def test_split_buckets_and_edge_cases_match_brute_force(spark, depth, bucket_bytes):
    rng = random.Random(0)
    passage = random_text(0, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(seed, 50)}{passage[: 150 + 2 * seed]}{random_text(-seed, 50)[::-1]}"
            for seed in range(1, 90)
        ),
        *(mutate_text(random_text(100, 120), seed, 2) for seed in range(40)),
        *(
            f"{marker}{random_text(101, 60)[:length]}{marker}"
            for marker, length in zip("([{", (depth, depth, depth - 1))
        ),
        *(
            "y" * depth,
            "z" * (depth + 1),
            random_text(102, 50)[:120],
            random_text(102, 50)[120:],
            random_text(102, 50),
        ),
        *(random_text(103, 50) + suffix for suffix in "éè"),
        "".join(rng.choices("ab", k=5_000)),
        f"{random_text(104, 20_000)} {random_text(104, 45)}",
    ]
    result_df = remove_repeated_spans(
        documents(spark, texts).coalesce(2), depth, bucket_bytes
    )
    assert_same_rows(
        result_df.drop("text", "source"), brute_force(dict(enumerate(texts)), depth)
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    texts = [
        "twice the same",
        "twice the same",
        "quite unlike it",
        "a shared run: é",
        "A shared run: è!",
        None,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, 1, None, None, 2])
    )
    rows = to_rows(remove_repeated_spans(docs_df, min_bytes=10))
    assert sorted(row["text"] for row in rows) == [
        "",
        "",
        "",
        "A\ufffd!",
        "a\ufffd",
        "quite unlike it",
    ]
    assert {row["data"] for row in rows} == {"own data"}
