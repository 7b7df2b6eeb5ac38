"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

from tarmac.llm.kernels.files import create_file, open_file, part_name

ARCHIVE_SCHEMA = "name string, records long, bytes long"
RECORD_SCHEMA = "path string, offset long, headers map<string, string>, payload binary"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# A payload may itself be an archive, whose gzip members deflate copies verbatim into stored blocks. A stored
# block holds at most this many bytes, so a longer run of consecutive members belongs to the outer archive.
_MAX_STORED_BLOCK_BYTES = 65_535

_READ_BYTES = 1 << 18
_INFLATE_BYTES = 1 << 12
_BATCH_BYTES = 1 << 23


class CorruptArchiveError(ValueError):
    """Raised when no complete record starts at the expected offset."""


class Record(NamedTuple):
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the status line and headers if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write one task's pages to a single archive and yield its metadata as an ``ARCHIVE_SCHEMA`` row."""
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    name = part_name(".warc.gz")
    num_records = 0
    size = 0
    with create_file(f"{folder}/{name}") as archive:
        for page in itertools.chain([first_page], pages):
            size += archive.write(
                zlib.compress(_serialize_record(page, date), level, _GZIP_FORMAT)
            )
            num_records += 1
    yield pa.record_batch({"name": [name], "records": [num_records], "bytes": [size]})


def _serialize_record(page: dict, date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    block = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + page["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records starting in each byte range (``path``, ``start``, ``end``) as ``RECORD_SCHEMA`` rows."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["path"]) as file:
            buffered_records, buffered_bytes = [], 0
            for record in Archive(file, split["path"]).starting_in(
                split["start"], split["end"]
            ):
                buffered_records.append(record)
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(split["path"], buffered_records)
                    buffered_records, buffered_bytes = [], 0
            yield _to_record_batch(split["path"], buffered_records)


def _to_record_batch(path: str, records: list[Record]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "path": pa.repeat(path, len(records)),
            "offset": pa.array([record.offset for record in records], pa.int64()),
            "headers": pa.array(
                [record.headers for record in records],
                pa.map_(pa.string(), pa.string()),
            ),
            "payload": pa.array([record.payload() for record in records], pa.binary()),
        }
    )


class Archive:
    """Reader for an open WARC file that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_offset = b"", 0

    def starting_in(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records whose gzip member starts in ``[start, end)``. The last may extend well past ``end``."""
        offset = (
            0
            if start == 0
            else next(filter(self._is_boundary, self._candidates(start, end)), None)
        )
        if offset is None:
            return
        while offset < min(end, self._size):
            record = self._record_at(offset)
            offset = record.end
            yield record
        # Report corruption here, as the next range would silently skip it while scanning for its first record.
        self._check_boundary(offset)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, min(end, self._size), _READ_BYTES):
            data = self._file.read_at(
                min(_READ_BYTES, end - offset) + len(_GZIP_MAGIC) - 1, offset
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _is_boundary(self, offset: int) -> bool:
        try:
            self._check_boundary(offset)
        except CorruptArchiveError:
            return False
        return True

    def _check_boundary(self, offset: int) -> None:
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> Record:
        try:
            content, end = self._inflate(offset)
            raw_headers, _, body = content.partition(_BLANK_LINE)
            lines = re.sub(
                r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
            ).split("\r\n")
            headers = {
                name.lower(): value.strip(" \t")
                for name, value in (line.split(":", 1) for line in lines[1:])
            }
            length = int(headers["content-length"])
            if not content.startswith(_VERSION) or body[length:] != _BLANK_LINE:
                raise ValueError("the member is not exactly one record")
        except (zlib.error, ValueError, KeyError) as error:
            raise CorruptArchiveError(
                f"{self._name} has no record at byte {offset}: {error}"
            ) from error
        return Record(offset, end, headers, body[:length])

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress the gzip member at ``offset`` and verify its CRC. Return its content and end offset."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        chunks = []
        while not decompressor.eof:
            if not 0 <= offset - self._buffer_offset < len(self._buffer):
                self._buffer, self._buffer_offset = (
                    self._file.read_at(_READ_BYTES, offset),
                    offset,
                )
            data = self._buffer[
                offset
                - self._buffer_offset : offset
                - self._buffer_offset
                + _INFLATE_BYTES
            ]
            if not data:
                raise ValueError("the file ends inside the member")
            chunks.append(decompressor.decompress(data))
            offset += len(data)
        return b"".join(chunks), offset - len(decompressor.unused_data)
