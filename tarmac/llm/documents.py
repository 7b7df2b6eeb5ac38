"""Helpers for building document keys and joining results back to the original rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import session_settings
from tarmac.storage import Folder, scratch_folder

KEY = ["doc_key", "text_key"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns(*extra_cols: str) -> list[Column]:
    """Build a document's composite ``KEY``: two non-null longs that sort by id, with null ids last.

    The second is a hash of the text and any ``extra_cols``, which distinguishes rows that share an id.
    Its lowest bit flags a null id.
    """
    doc_id = F.col("doc_id").cast("long")
    text_key = F.shiftleft(
        F.xxhash64(text_or_empty(), *extra_cols), 1
    ) + doc_id.isNull().cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc_key"),
        text_key.alias("text_key"),
    ]


def doc_id_from_key(doc_key: str = "doc_key", text_key: str = "text_key") -> Column:
    """Recover the original ``doc_id`` from the key columns."""
    return F.when(F.col(text_key).bitwiseAND(1) == 0, F.col(doc_key)).alias("doc_id")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def pack(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Add the key and nest all input columns in a ``document`` struct to avoid clashes with intermediate columns."""
    return docs.select(*key_columns(*extra_key_cols), F.struct("*").alias("document"))


def deduplicate_by_key(packed_docs: DataFrame) -> DataFrame:
    """Keep one packed row per key, choosing the one whose non-text columns sort first as JSON."""
    tiebreaker = F.to_json(F.col("document").dropFields("text"))
    return packed_docs.groupBy(*KEY).agg(
        F.min_by("document", tiebreaker).alias("document")
    )


def packed_text() -> Column:
    return F.coalesce(F.col("document.text").cast("string"), F.lit(""))


def unpack(packed_docs: DataFrame, **output_cols: Column) -> DataFrame:
    """Flatten the ``document`` struct and append ``output_cols``, replacing any columns of the same name."""
    columns = {
        name.lower(): F.col("document")[name].alias(name)
        for name in packed_docs.schema["document"].dataType.names
    }
    columns.update({name: value.alias(name) for name, value in output_cols.items()})
    return packed_docs.select(*columns.values())


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize ``df`` in shared storage (a scratch folder by default) and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return (folder or scratch_folder(df.sparkSession) / "rows").store(df)


def create_empty_folder(folder: Folder) -> Folder:
    """Create an output folder. Raise ``FileExistsError`` if it is not empty, to avoid overwriting data."""
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    return folder.create()
