import gzip
import random
from pathlib import Path

import pyarrow as pa
import pytest

from tarmac.llm import jobs
from tarmac.llm.kernels.warc_records import Archive, CorruptArchiveError
from tarmac.llm.warc import read_warc, write_warc
from tarmac.storage import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, column, to_rows


def page_table(htmls: list, ids: list | None = None) -> pa.Table:
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é",
    ]
    return pa.table(
        {
            "page_id": pa.array(range(len(htmls)) if ids is None else ids, pa.int64()),
            "url": pa.array(
                [urls[index % 4] for index in range(len(htmls))], pa.string()
            ),
            "html": pa.array(htmls, pa.string()),
        }
    )


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nFolded: one\r\n two\r\ncontent-LENGTH: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_range(data: bytes, split_bytes: int) -> list[bytes]:
    splits = [
        (start, start + split_bytes) for start in range(0, len(data), split_bytes)
    ]
    return [
        record.block
        for split in splits
        for record in Archive(pa.BufferReader(data), "test").starting_in(*split)
    ]


def test_round_trip_matches_sql(spark, sample_dir, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        *["é" * 500] * 3,
        *["a" * 999] * 2,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(1, 200_000),
        None,
    ]
    for corpus_dir in (sample_dir, write_corpus(tmp_path, pages=page_table(htmls))):
        result = jobs.warc_round_trip(spark, corpus_dir).toArrow()
        assert_same_rows(result, run_reference_sql(corpus_dir, "warc_round_trip"))
    assert column(result, "refers_to").count(len(EDGE_CASE_TEXTS) + 2) == 2


def test_archives_are_valid_gzip_and_records_are_read_once_for_any_split_size(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path / "a b%20c"))
    htmls = [random_text(seed, 40 * seed) for seed in range(60)]
    manifest = write_warc(spark.createDataFrame(page_table(htmls)), folder)
    assert sum(column(manifest, "records")) == 60
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(folder.path).glob("archives/*")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n")
        == decompressed.count(b"\nWARC-Type:")
        == 60
    )
    for split_bytes in (211, None):
        assert sorted(column(read_warc(folder, split_bytes), "payload")) == sorted(
            html.encode() for html in htmls
        )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(page_table(htmls)), folder)


@pytest.mark.parametrize("split", [97, 1_000, 70_000, 10**7])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(split):
    random_bytes = random.Random(0).randbytes
    nested = b"".join(make_gzip_member(random_bytes(3_000)) for _ in range(40))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"no record"),
        nested,
        random_bytes(90_000),
        make_gzip_member(b"inner"),
        b"last",
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split
        )
        == blocks
    )


def test_single_byte_splits_read_each_record_once():
    assert read_blocks_by_range(
        make_gzip_member(b"a") + make_gzip_member(b"b") + make_gzip_member(b"c"), 1
    ) == [b"a", b"b", b"c"]


@pytest.mark.parametrize("split", [50, 10**6])
def test_corrupt_archive_raises_error(split):
    # The archives are deliberately corrupt: one is truncated, the other has garbage bytes between two records.
    for data in (
        make_gzip_member(b"a") + make_gzip_member(b"b")[:-5],
        make_gzip_member(b"a")
        + make_gzip_member(b"b")
        + b"stray"
        + make_gzip_member(b"c"),
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(data, split)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, folder):
    pages_df = spark.createDataFrame(
        page_table(["x" * 1_000, "x" * 1_000, "y"], [5, None, 5])
    )
    write_warc(with_conflicting_columns(pages_df.union(pages_df)), folder)
    headers = [dict(row["headers"]) for row in to_rows(read_warc(folder))]
    actual = sorted((header["warc-type"], header.get("page-id")) for header in headers)
    assert actual == [("response", "5")] * 4 + [("revisit", None)] * 2
