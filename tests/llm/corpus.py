"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.jobs import reference_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÉCOLE École école İstanbul \u212a no\xa0break\u2003space\u0085here 😀😀 \x00 nul\x00byte \x1f",
    "Tabs\tand\r\nwindows\r\n line ends \r\n",
    "x" * 70_000,
    "ab " * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document doc_key text_key words hashes start end window spans pieces lines line_numbers batch_no size target "
    "taken shard rank measures reasons kept data removed node head row held_out payload digest record_id a.b"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def document_table(
    texts: list, ids: list | None = None, sources: list | None = None
) -> pa.Table:
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(
                ["web"] * len(texts) if sources is None else sources, pa.string()
            ),
        }
    )


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    return spark.createDataFrame(document_table(texts, ids, sources))


def benchmark_table(texts: list, ids: list | None = None) -> pa.Table:
    return (
        document_table(texts, ids)
        .select(["doc_id", "text"])
        .rename_columns(["item_id", "text"])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(
    data_dir: str, query_name: str, **extra_tables: pa.Table
) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for view, table in extra_tables.items():
            connection.register(view, table)
        return connection.sql(reference_sql(query_name)).to_arrow_table()
