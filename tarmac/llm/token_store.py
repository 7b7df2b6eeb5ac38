"""Store a corpus as a single stream of token ids, using directly addressable codes for random access.

A store's folder contains ``codes/``, with one file per document id range (see ``kernels.token_files``), and
``index/``, a table of the files' segments in stream order. The index is written last.
"""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import (
    KEY,
    create_empty_folder,
    doc_id_from_key,
    select_keyed_texts,
    materialize,
)
from tarmac.llm.kernels import token_files
from tarmac.operators.relational import running_totals
from tarmac.storage import Folder, working_folder

SEGMENT_TOKENS = 1 << 19

_SEGMENTS_PER_TASK = 32


def default_tokenizer() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class TokenStore:
    folder: Folder

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path | None = None,
        end_id: int = 2,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> "TokenStore":
        """Write each document's token ids, followed by ``end_id``, to an empty folder in ``doc_id`` order.

        The tokenizer's JSON file is read on the driver and sent to the tasks. Documents are range-partitioned
        in a single shuffle. Null or empty text produces only ``end_id``, and invalid UTF-8 is replaced with
        U+FFFD. Every row is written, including duplicates. Ties on id are broken by text hash; null ids sort last.
        """
        write_partition = partial(
            token_files.write_file,
            tokenizer=Path(tokenizer_file or default_tokenizer()).read_text(
                encoding="utf-8"
            ),
            folder=(create_empty_folder(self.folder) / "codes").create().absolute(),
            end_id=end_id,
            segment_tokens=segment_tokens,
        )
        sorted_docs = (
            select_keyed_texts(docs).repartitionByRange(*KEY).sortWithinPartitions(*KEY)
        )
        sorted_docs = sorted_docs.select(
            doc_id_from_key(), F.make_valid_utf8("text").alias("text")
        )
        with working_folder(docs.sparkSession) as work_dir:
            segments = materialize(
                sorted_docs.mapInArrow(write_partition, token_files.SEGMENT_SCHEMA),
                work_dir / "segments",
            )
            (self.folder / "index").write(
                running_totals(segments, [], ["name", "offset"], ["tokens"])
            )
        return self

    def segments(self) -> DataFrame:
        return (self.folder / "index").read()

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset in the stream, token ``ids`` and ``ids_crc32``.

        The checksum is computed over the ids encoded as little-endian unsigned 32-bit integers.
        """
        segments = self.segments()
        n_partitions = max(
            segments.count() // _SEGMENTS_PER_TASK,
            self.folder.spark.sparkContext.defaultParallelism,
        )
        read_partition = partial(
            token_files.read_segments, folder=(self.folder / "codes").absolute()
        )
        return segments.repartition(n_partitions).mapInArrow(
            read_partition, token_files.DOCUMENT_SCHEMA
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each stream ``position``. Null and out-of-range positions are dropped."""
        first = "segment.tokens_before"
        last = "(segment.tokens_before + segment.tokens - 1)"
        segments = self.segments().selectExpr("struct(*) AS segment")
        segments = segments.selectExpr(
            "segment",
            f"explode(sequence({first} DIV {SEGMENT_TOKENS}, {last} DIV {SEGMENT_TOKENS})) AS stretch",
        )
        lookups = positions.selectExpr(
            "CAST(position AS long) AS position",
            f"position DIV {SEGMENT_TOKENS} AS stretch",
        )
        matched = lookups.join(segments, "stretch").filter(
            f"position BETWEEN {first} AND {last}"
        )
        read_partition = partial(
            token_files.read_tokens, folder=(self.folder / "codes").absolute()
        )
        return matched.sortWithinPartitions("position").mapInArrow(
            read_partition, token_files.TOKEN_SCHEMA
        )
