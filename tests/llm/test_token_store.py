import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm import jobs
from tarmac.llm.kernels.codes import Codes, encode
from tarmac.llm.kernels.tokenizing import Encoder
from tarmac.llm.token_store import TokenStore, default_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, to_rows

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'!1aé語😀…",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def make_recording_codes(data: bytes, read_sizes: list[int]) -> Codes:
    return Codes(
        lambda length, offset: read_sizes.append(length)
        or data[offset : offset + length]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_codes_round_trip(values):
    codes = make_recording_codes(encode(np.array(values, np.uint32)), [])
    assert codes.decode().tolist() == list(codes) == values


def test_codes_are_compact_and_random_access_reads_few_bytes():
    values = np.minimum(
        np.random.default_rng(0).zipf(1.3, 200_000), 2**32 - 1
    ).astype(np.uint32)
    data, read_sizes = encode(values), []
    assert len(data) < 1.2 * len(values)
    codes = make_recording_codes(data, read_sizes)
    assert np.array_equal(codes.decode(), values)
    for index in [0, 511, 512, 199_999, int(values.argmax()), *range(7, 200_000, 499)]:
        read_sizes.clear()
        assert codes[index] == values[index]
        assert sum(read_sizes) < 600


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    tokenizer_json = default_tokenizer().with_name(name).read_text(encoding="utf-8")
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3_000)
    ]
    for batches in ([fuzz_texts[:900], [""], fuzz_texts[900:]], [["", ""]], [[" "]]):
        for texts, (ids, offsets) in zip(
            batches, encoder.encode(list(map(pa.array, batches))), strict=True
        ):
            expected = [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_token_export_matches_tokenizers_library(spark, sample_dir, library_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts(sample_dir).items()):
        ids = np.array(library_ids(text), "<u4")
        expected.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)
    assert_same_rows(jobs.token_export(spark, sample_dir), expected)


def test_store_supports_random_access_by_token_position(spark, folder, library_ids):
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, 50 * seed) for seed in range(30))]
    docs_df = documents(spark, texts, ids=[-index for index in range(len(texts))])
    store = TokenStore(folder).write(docs_df, segment_tokens=2_000)
    tokens = [token for text in reversed(texts) for token in library_ids(text)]
    assert [
        token for ids in column(store.documents(), "ids", "start") for token in ids
    ] == tokens

    in_bounds = [*range(0, len(tokens), 37), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        pa.table({"position": [None, -1, len(tokens), *in_bounds]})
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        [{"position": pos, "token_id": tokens[pos]} for pos in in_bounds],
    )
    with pytest.raises(FileExistsError):
        store.write(docs_df)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, folder):
    docs_df = with_conflicting_columns(
        documents(spark, ["a", "a", "b", None, "c"], ids=[1, 1, 1, None, 2**63 - 1])
    )
    rows = to_rows(TokenStore(folder).write(docs_df).documents().orderBy("start"))
    assert [(row["doc_id"], row["start"]) for row in rows] == [
        (1, 0),
        (1, 2),
        (1, 4),
        (2**63 - 1, 6),
        (None, 8),
    ]
