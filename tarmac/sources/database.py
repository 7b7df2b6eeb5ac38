"""Read and write the warehouse tables in an external relational database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import is_local_mode
from tarmac.sources.warehouse import TABLES, fits, varchar_limits, cast_to_table_schema
from tarmac.storage import Folder, scratch_folder, shared_folder, working_folder

log = logging.getLogger(__name__)

URL_SETTING = "spark.tarmac.jdbc.url"
CONNECTIONS_SETTING = "spark.tarmac.jdbc.connections"

_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every executor. ``properties`` holds connection properties such as the user."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_rows: int = 100_000
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.tarmac.jdbc.url``.

        If it is unset, a local session falls back to an embedded Derby database in a scratch folder.
        Embedded Derby opens no port and is only accessible from this process.
        """
        url = spark.conf.get(URL_SETTING, None)
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        if url:
            return cls(spark, url, connections=connections)
        if not (
            is_local_mode(spark) and shared_folder(spark).absolute().startswith("file:")
        ):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Prevent Derby from writing its log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        db_path = (scratch_folder(spark) / "database").absolute().removeprefix("file:")
        return cls(
            spark,
            f"jdbc:derby:{db_path};create=true",
            batch_rows=1_000,
            connections=connections,
        )

    def replace(self, table: str, rows: DataFrame, quarantine: Folder) -> DataFrame:
        """Overwrite the table, creating it if needed. Write rows it cannot store to ``quarantine`` and return them.

        Rows are batch-inserted into a staging table, then replace the existing rows in a single transaction.
        Readers never see a partial load, and the table's indexes and grants are preserved.
        """
        flagged_df = cast_to_table_schema(table, rows).withColumn(
            "fits", fits(table) & self._has_storable_numbers(table)
        )
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        with working_folder(self.spark) as work_dir:
            # Materialize first so the whole cluster computes the rows; only inserts are limited to a few connections.
            chunk_id = F.pmod(F.hash(F.monotonically_increasing_id()), self.connections)
            flagged_df = (work_dir / "rows").store(
                flagged_df.withColumn("chunk", chunk_id)
            )
            rejected_df = quarantine.store(
                flagged_df.filter("NOT fits").select(*TABLES[table])
            )
            self._append(flagged_df.select(*TABLES[table]).limit(0), table, table)
            self._append(flagged_df.drop("fits").limit(0), staging_table, table)
            try:
                self._fill(flagged_df.filter("fits").drop("fits"), staging_table, table)
                columns = ", ".join(map(self._quoted, TABLES[table]))
                self._execute(
                    f"DELETE FROM {table}",
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                )
            finally:
                self._execute(f"DROP TABLE {staging_table}")
        if rejected_count := rejected_df.count():
            log.warning(
                "%d rows do not fit %s and were set aside in %s",
                rejected_count,
                table,
                quarantine.path,
            )
        return rejected_df

    def count(self, table: str) -> int:
        return int(self.query(f"SELECT count(*) AS row_count FROM {table}").first()[0])

    def table(self, table: str) -> DataFrame:
        """Read a table, using a parallel JDBC read partitioned on ``row_id`` if that column exists."""
        df = self.spark.read.jdbc(self.url, table, properties=self._read_properties())
        if "row_id" not in df.columns:
            return df
        id_col = self._quoted("row_id")
        min_id, max_id = self.query(
            f"SELECT min({id_col}) AS low, max({id_col}) AS high FROM {table}"
        ).first()
        if min_id is None:
            return df
        return self.spark.read.jdbc(
            self.url,
            table,
            "row_id",
            min_id,
            max_id,
            self.connections,
            properties=self._read_properties(),
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self._read_properties())
            .load()
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _has_storable_numbers(self, table: str) -> Column:
        """Return a predicate for rows whose doubles can be stored. Derby does not support infinity or NaN."""
        double_cols = [
            name
            for name, dtype in TABLES[table].items()
            if dtype == "double" and self._is_derby
        ]
        return F.expr(
            " AND ".join(
                [
                    "true",
                    *(
                        f"coalesce(abs({name}), 0) < double('inf')"
                        for name in double_cols
                    ),
                ]
            )
        )

    def _fill(self, rows: DataFrame, staging_table: str, table: str) -> None:
        """Load the staging table, reloading any chunk whose row count does not match.

        A task that is lost just after committing is retried by Spark, which duplicates its chunk.
        """
        chunk_col = self._quoted("chunk")
        expected_counts = dict(rows.groupBy("chunk").count().collect())
        for _ in range(_LOAD_ATTEMPTS):
            self._append(
                rows.repartitionById(self.connections, F.col("chunk")),
                staging_table,
                table,
            )
            actual_counts = dict(
                self.query(
                    f"SELECT {chunk_col}, count(*) AS row_count FROM {staging_table} GROUP BY {chunk_col}"
                ).collect()
            )
            bad_chunks = [
                chunk_id
                for chunk_id, count in expected_counts.items()
                if actual_counts.get(chunk_id) != count
            ]
            if not bad_chunks:
                return
            self._execute(
                f"DELETE FROM {staging_table} WHERE {chunk_col} IN ({', '.join(map(str, bad_chunks))})"
            )
            rows = rows.filter(F.col("chunk").isin(bad_chunks))
        raise RuntimeError(
            f"the load of {table} had wrong row counts {_LOAD_ATTEMPTS} times"
        )

    def _append(self, rows: DataFrame, target_table: str, table: str) -> None:
        options = {"batchsize": self.batch_rows}
        # Derby only accepts null strings from Spark in columns that use Spark's default type mapping.
        if not self._is_derby:
            limits = varchar_limits(table).items()
            options["createTableColumnTypes"] = ", ".join(
                f"{name} varchar({limit})" for name, limit in limits
            )
        rows.write.options(**options).jdbc(
            self.url, target_table, "append", dict(self.properties)
        )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _quoted(self, identifier: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(identifier)

    def _read_properties(self) -> dict[str, str]:
        return {"fetchsize": str(self.batch_rows), **self.properties}
