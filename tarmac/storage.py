"""Directory utilities for the cluster's shared file system, and two ways to truncate DataFrame lineage.

All access uses the Hadoop FileSystem API, so paths can be local, on HDFS or in an object store. Only
``publish_as`` requires atomic renames, as Spark's own streaming checkpoints do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.session import run_concurrently, is_local_mode

# Matches Spark output: part files, partition directories, commit markers, checksums and staging directories.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"
_WRITE_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Folder:
    """A path accessible to every executor. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def create(self) -> Folder:
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's immediate children."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def check_replaceable(self, *allowed_names: str) -> None:
        """Raise if the folder has anything but Spark output and ``allowed_names``, to prevent accidental data loss."""
        file_system, path = self._resolve()
        if file_system.exists(path):
            output_count = len(
                file_system.globStatus((self / _SPARK_OUTPUT_GLOB)._resolve()[1]) or []
            )
            if output_count + sum(
                (self / name).exists() for name in allowed_names
            ) < len(file_system.listStatus(path)):
                raise FileExistsError(
                    f"{self.path} holds files that are no part of a table, so it is not replaced"
                )

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the folder's table with ``df`` in Parquet format."""
        self.check_replaceable()
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **_WRITE_SUCCESS_MARKER
        )
        writer.parquet(self.path, partitionBy=list(partition_by) or None)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently, each to a subfolder with its name."""
        run_concurrently(
            self.spark, lambda name: (self / name).write(tables[name]), tables
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads the written files."""
        self.write(df)
        return self.read(df.schema)

    def write_json(self, value: Any) -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def first_line(self) -> str:
        """Return the first non-blank line of a plain or compressed text file, or an empty string if there is none."""
        file_system, path = self._resolve()
        jvm = self.spark._jvm
        codecs = getattr(jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory")(
            file_system.getConf()
        )
        codec = codecs.getCodec(path)
        stream = file_system.open(path)
        text = getattr(jvm, "java.io.InputStreamReader")(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        reader = getattr(jvm, "java.io.BufferedReader")(text)
        try:
            return next(
                (line for line in iter(reader.readLine, None) if line.strip()), ""
            )
        finally:
            reader.close()

    def draft(self, df: DataFrame) -> Folder:
        """Stage ``df`` in a hidden subfolder, which file streams on this folder ignore until ``publish_as``."""
        staging_folder = self.temporary("_draft")
        staging_folder.write(df)
        return staging_folder

    def publish_as(self, target: Folder) -> None:
        """Atomically rename this staging folder to ``target``."""
        file_system, source = self._resolve()
        if target.exists() or not file_system.rename(source, target._resolve()[1]):
            raise OSError(f"could not publish {target.path}")

    def temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder. Only that subfolder is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        file_system, path = folder._resolve()
        file_system.deleteOnExit(path)
        return folder

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that the session names in ``spark.checkpoint.dir``.

    A local session without that setting gets a folder in its warehouse. A cluster must name one, since
    the warehouse may lie on one machine's disk, which is lost with the machine.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = (
            Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
            .temporary("scratch")
            .path
        )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return Folder(spark, root)


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    return shared_folder(spark).temporary("tarmac")


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder under the shared folder, deleted when the ``with`` block exits."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = folder._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a scratch folder."""
    return Folder(spark, str(output_dir)) if output_dir else scratch_folder(spark)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so downstream plans get column pruning and accurate size statistics."""
    return (scratch_folder(df.sparkSession) / "rows").store(df)
