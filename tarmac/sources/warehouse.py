"""The four typed tables that serve features and dashboards, registered as a database in the Spark catalog."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import or_zero, percent
from tarmac.operators.cleaning import fill_unknown_hour
from tarmac.operators.relational import union_all
from tarmac.schemas import DELAY_CAUSES, ddl, require_columns
from tarmac.session import run_concurrently, with_own_settings
from tarmac.storage import Folder, empty_table

# Warehouse table schemas, including varchar length limits.
TABLES = {
    "airports": {
        "airport_code": "varchar(10)",
        "airport_name": "varchar(255)",
        "city": "varchar(100)",
        "state": "varchar(10)",
        "latitude": "double",
        "longitude": "double",
        "elevation_ft": "double",
        "airport_type": "varchar(50)",
    },
    "flights": {
        "row_id": "bigint",
        "fl_date": "date",
        "airline": "varchar(100)",
        "airline_dot": "varchar(100)",
        "airline_code": "varchar(10)",
        "dot_code": "int",
        "fl_number": "int",
        "origin": "varchar(10)",
        "origin_city": "varchar(100)",
        "dest": "varchar(10)",
        "dest_city": "varchar(100)",
        "crs_dep_time": "double",
        "dep_time": "double",
        "dep_delay": "double",
        "crs_arr_time": "double",
        "arr_time": "double",
        "arr_delay": "double",
        "crs_elapsed_time": "double",
        "elapsed_time": "double",
        "air_time": "double",
        "distance": "double",
        **dict.fromkeys(DELAY_CAUSES, "double"),
        "year": "int",
        "month": "int",
        "day_of_week": "int",
        "day_of_month": "int",
        "season": "int",
        "dep_hour": "int",
        "is_delayed": "int",
        "delay_minutes": "double",
    },
    "flight_predictions": {
        "fl_date": "date",
        "airline": "varchar(100)",
        "origin": "varchar(10)",
        "dest": "varchar(10)",
        "dep_hour": "int",
        "actual_delay": "double",
        "is_delayed_actual": "int",
        "is_delayed_predicted": "int",
        "delay_prob": "double",
        "predicted_minutes": "double",
    },
    "feature_importance": {
        "feature_name": "varchar(100)",
        "shap_value": "double",
        "rank": "int",
    },
}

_PARTITIONED_BY = {"flights": ["year"]}

# Each task keeps one writer open per year to avoid an in-memory sort. Past this limit, it sorts the remaining rows.
_CONCURRENT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}

_NUM_SLOTS = 2
_LOAD_MARKER_PREFIX = "_load_"


class InvalidLoadError(ValueError):
    """Raised when a load violates a warehouse constraint. Existing data is left unchanged."""


def varchar_limits(table: str) -> dict[str, int]:
    return {
        name: int(dtype[len("varchar(") : -1])
        for name, dtype in TABLES[table].items()
        if "varchar" in dtype
    }


def unbounded_schema(table: str) -> dict[str, str]:
    """Return the table's schema with varchar columns widened to string."""
    return {**TABLES[table], **dict.fromkeys(varchar_limits(table), "string")}


def cast_to_table_schema(table: str, rows: DataFrame) -> DataFrame:
    """Select and cast the table's columns in schema order. Raise an error listing any missing columns."""
    require_columns(rows, TABLES[table], f"the load of {table}")
    return rows.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in unbounded_schema(table).items()
        ]
    )


def fits(table: str) -> Column:
    """Return a predicate for rows whose strings are all within the table's varchar limits."""
    conditions = [
        f"coalesce(length({name}), 0) <= {limit}"
        for name, limit in varchar_limits(table).items()
    ]
    return F.expr(" AND ".join(conditions))


def check_airport_key(airports_df: DataFrame) -> None:
    """Raise unless ``airport_code`` is unique and non-null. The Spark catalog has no primary key constraints."""
    key_counts_df = airports_df.groupBy("airport_code").count()
    violation = key_counts_df.filter(
        F.isnull("airport_code") | (F.col("count") > 1)
    ).first()
    if violation:
        raise InvalidLoadError(
            f"airport_code must be unique and never null, but found {violation[0]!r}"
        )


def prediction_rows(predictions_df: DataFrame) -> DataFrame:
    """Build the ``flight_predictions`` rows. Dashboards expect the bracket number in ``predicted_minutes``."""
    column_mapping = {"dep_delay": "actual_delay", "is_delayed": "is_delayed_actual"}
    df = predictions_df.withColumnsRenamed(column_mapping)
    df = df.withColumn("predicted_minutes", F.col("bracket_predicted").cast("double"))
    return df.select(*TABLES["flight_predictions"])


class Warehouse:
    """A warehouse stored in ``folder``. Its tables persist across Spark sessions.

    Each table's loads alternate between two slot directories. The catalog switches to a slot only after its
    commit marker is written, so a load that fails at any point leaves the previous data in use.
    """

    def __init__(self, folder: Folder, database: str | None = None):
        self.spark = folder.spark
        self.database = (
            database
            or f"tarmac_{hashlib.sha256(folder.path.encode()).hexdigest()[:12]}"
        )
        self._folder = folder

    def create_tables(self) -> None:
        """Register all tables in the session catalog, preserving any existing data."""
        for table in TABLES:
            self._declare(table)

    def recreate_tables(self) -> None:
        """Drop all four tables and recreate them empty with the current schemas."""
        for table in TABLES:
            self.replace(table, empty_table(self.spark, ddl(unbounded_schema(table))))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self._declare(table)).select(*TABLES[table])

    def rejected(self, table: str) -> DataFrame:
        """Return the rows that the last ``replace`` quarantined for exceeding a varchar limit."""
        rejected_dir = self._slot(table, self._last_load(table)) / "fits=false"
        return rejected_dir.create().read(ddl(unbounded_schema(table)))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table in a single pass. Rows that exceed a varchar limit are quarantined, never truncated."""
        self._publish(table, self._stage(table, rows))

    def load(self, airports_df: DataFrame, flights_df: DataFrame) -> None:
        """Overwrite airports and flights with cleaned data. Validate and stage both before publishing either."""
        require_columns(airports_df, TABLES["airports"], "the load of airports")
        require_columns(flights_df, TABLES["flights"], "the load of flights")
        sources = {"airports": airports_df, "flights": fill_unknown_hour(flights_df)}
        versions = dict(
            zip(
                sources,
                run_concurrently(
                    self.spark,
                    lambda table: self._stage(table, sources[table]),
                    sources,
                ),
            )
        )
        check_airport_key(
            self._slot("airports", versions["airports"]).read("airport_code string")
        )
        for table, version in versions.items():
            self._publish(table, version)
        self.create_tables()

    def audit(self) -> DataFrame:
        """Return a single row of audit metrics computed from the stored tables."""
        placeholder_cols = [
            F.lit(None).cast("string").alias("airline_code"),
            F.lit(0).alias("is_delayed"),
        ]
        sources = {
            "airports": self.table("airports").select(*placeholder_cols),
            "flights": self.table("flights").select("airline_code", "is_delayed"),
            "rejected_airports": self.rejected("airports").select(*placeholder_cols),
            "rejected_flights": self.rejected("flights").select(*placeholder_cols),
        }
        counts_df = (
            union_all(
                *[df.withColumn("source", F.lit(name)) for name, df in sources.items()]
            )
            .groupBy("source", "airline_code")
            .agg(F.count("*").alias("rows"), F.sum("is_delayed").alias("delayed"))
        )
        row_counts = {
            name: or_zero(F.sum(F.when(F.col("source") == name, F.col("rows"))))
            for name in sources
        }
        return counts_df.agg(
            *[row_count.alias(name) for name, row_count in row_counts.items()],
            or_zero(F.sum("delayed")).alias("delayed_flights"),
            percent(F.sum("delayed"), row_counts["flights"]).alias("delayed_pct"),
            F.count("airline_code").alias("airlines"),
        )

    def _stage(self, table: str, rows: DataFrame) -> int:
        """Write the rows to the inactive slot and return the new version number."""
        version = self._last_load(table) + 1
        flagged_df = cast_to_table_schema(table, rows).withColumn("fits", fits(table))
        with with_own_settings(flagged_df, _CONCURRENT_WRITE_CONF) as unsorted_df:
            self._slot(table, version).write(
                unsorted_df, partition_by=["fits", *_PARTITIONED_BY.get(table, [])]
            )
        return version

    def _publish(self, table: str, version: int) -> None:
        (self._slot(table, version) / f"{_LOAD_MARKER_PREFIX}{version}").create()
        # The table is external, so dropping it does not delete its data files.
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.{table}")
        self._declare(table)

    def _slot(self, table: str, version: int) -> Folder:
        return self._folder / table / f"slot_{version % _NUM_SLOTS}"

    def _last_load(self, table: str) -> int:
        names = [
            name
            for slot in range(_NUM_SLOTS)
            for name in self._slot(table, slot).names()
        ]
        return max(
            (
                int(name.removeprefix(_LOAD_MARKER_PREFIX))
                for name in names
                if name.startswith(_LOAD_MARKER_PREFIX)
            ),
            default=0,
        )

    def _declare(self, table: str) -> str:
        """Register the table in the session catalog if needed and return its qualified name."""
        qualified_name = f"`{self.database}`.{table}"
        if not self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quoted(self._folder)}"
            )
            partition_clause = (
                f"PARTITIONED BY ({', '.join(_PARTITIONED_BY[table])})"
                if table in _PARTITIONED_BY
                else ""
            )
            location = (
                self._slot(table, self._last_load(table)) / "fits=true"
            ).create()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({ddl(TABLES[table])}) USING parquet "
                f"{partition_clause} LOCATION {_quoted(location)}"
            )
            if partition_clause:
                self.spark.catalog.recoverPartitions(qualified_name)
        return qualified_name


def _quoted(folder: Folder) -> str:
    return "'" + folder.absolute().replace("\\", "\\\\").replace("'", "\\'") + "'"
