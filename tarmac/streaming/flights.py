"""Streaming queries over flight records.

Each class stores its tables in a folder. ``writer`` builds the query, which ``feeds.start`` can run with
any trigger, and ``read`` returns the current result. Late records are never dropped, and replaying a
micro-batch after a failure is idempotent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tarmac.functions import clock
from tarmac.operators import cleaning
from tarmac.operators.history import with_scheduled_minute
from tarmac.operators.relational import union_all
from tarmac.operators.reports import delay_counts
from tarmac.schemas import FLIGHT_KEY, ROUTE
from tarmac.session import run_concurrently
from tarmac.sources import deliveries, warehouse
from tarmac.sources.batch_tables import BatchTable, KeyedTable
from tarmac.storage import Folder, working_folder
from tarmac.streaming.increments import (
    current_flights,
    flight_changes,
    batch_period_filter,
    batch_date_filter,
)

EPISODE_GAP_MINUTES = 60


def scheduled_departures(raw_df: DataFrame) -> DataFrame:
    """Return cleaned departures with ``dep_hour`` from 0 to 24, adding the scheduled epoch hour as ``hour``."""
    flights = cleaning.clean_departures(raw_df).filter(F.col("dep_hour").between(0, 24))
    return flights.withColumn(
        "hour", clock.epoch_hour(F.col("fl_date"), F.col("dep_hour"))
    )


class FlightFileLoad:
    """Ingests CSV files into a cleaned flights table, once per file name. Expects ``flight_files`` rows."""

    def __init__(self, folder: Folder):
        flight_cols = {
            name: dtype
            for name, dtype in warehouse.unbounded_schema("flights").items()
            if name != "row_id"
        }
        file_cols = {"file_id": "bigint", "file_name": "string"}
        self.flights = BatchTable(
            folder / "flights", {"file_name": "string", "line_no": "int", **flight_cols}
        )
        self.files = BatchTable(
            folder / "files",
            {**file_cols, "status": "string", "missing_columns": "string"},
        )
        self.bad_files = BatchTable(
            folder / "bad_files", {**file_cols, "status": "string", "content": "string"}
        )
        self.bad_lines = BatchTable(
            folder / "bad_lines",
            {**file_cols, "line_no": "int", "problem": "string", "line": "string"},
        )

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return files.writeStream.foreachBatch(self.apply)

    def apply(self, files: DataFrame, batch_id: int) -> None:
        seen_files = (
            self.files.read(before=batch_id)
            .filter(F.col("status") != "repeat")
            .select("file_name")
        )
        with working_folder(files.sparkSession) as temp_folder:
            inspected = deliveries.inspect_files(files, seen_files, temp_folder)
            statuses = self.files.append(deliveries.file_statuses(inspected), batch_id)
            rejected_files = statuses.filter(
                F.col("status").isin("empty", "bad_header")
            ).select("file_id", "status")
            parsed = (temp_folder / "lines").store(deliveries.parse_lines(inspected))
            outputs = {
                self.flights: cleaning.fill_unknown_hour(
                    cleaning.clean_flights(deliveries.valid_records(parsed))
                ),
                self.bad_lines: deliveries.bad_lines(parsed),
                self.bad_files: files.join(rejected_files, "file_id"),
            }
            run_concurrently(
                files.sparkSession,
                lambda table: table.append(outputs[table], batch_id),
                outputs,
            )

    def read(self) -> DataFrame:
        return self.flights.read()


class AirportHourlyDelays:
    """Departures and delays per airport and scheduled hour, as a streaming aggregation in update mode."""

    def __init__(self, folder: Folder):
        columns = {
            "origin": "string",
            "window_start": "timestamp_ntz",
            "total_flights": "bigint",
            "delayed_flights": "bigint",
            "avg_delay": "double",
            "max_delay": "double",
        }
        self.hours = KeyedTable(folder / "hours", columns, ["origin", "window_start"])

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        counts = delay_counts(
            scheduled_departures(raw_df),
            ["origin", clock.hour_to_timestamp(F.col("hour")).alias("window_start")],
            F.avg("dep_delay").alias("avg_delay"),
            F.max("dep_delay").alias("max_delay"),
        )
        return counts.writeStream.outputMode("update").foreachBatch(self.apply)

    def apply(self, updated_hours: DataFrame, batch_id: int) -> None:
        if self.hours.last_batch() == batch_id:
            # This batch is already stored, but Spark only commits its state if the batch is evaluated.
            updated_hours.write.format("noop").mode("append").save()
        self.hours.merge(updated_hours, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()


class RouteDelayRates:
    """Incrementally maintains the models' route lookup as flights are resent, updated and cancelled."""

    def __init__(self, folder: Folder):
        columns = {
            "origin": "string",
            "dest": "string",
            "route_frequency": "bigint",
            "delayed_flights": "bigint",
        }
        self.flights = current_flights(folder / "flights")
        self.routes = KeyedTable(folder / "routes", columns, ROUTE)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.apply)

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Update the route counts by adding each newer record and retracting the version it replaces."""
        changes = self.flights.merge(
            flight_changes(raw_df.filter(cleaning.is_outside_years())), batch_id
        )
        history = self.flights.versions(before=batch_id).filter(
            batch_date_filter(changes, "fl_date")
        )
        versions = union_all(
            changes, history.join(changes, list(FLIGHT_KEY), "left_semi")
        )

        def get_delta(value: Column) -> Column:
            previous_row_id = F.when(F.col("merged_in") < batch_id, F.col("row_id"))
            return F.max_by(value, "row_id") - F.coalesce(
                F.max_by(value, previous_row_id), F.lit(0)
            )

        is_active = (~F.col("is_deleted")).cast("int")
        route_deltas = (
            versions.groupBy(*FLIGHT_KEY)
            .agg(
                get_delta(is_active).alias("flights"),
                get_delta(is_active * F.col("is_delayed")).alias("delayed"),
            )
            .groupBy(*ROUTE)
            .agg(
                F.sum("flights").alias("route_frequency"),
                F.sum("delayed").alias("delayed_flights"),
            )
        )
        self.routes.add(
            route_deltas, batch_id, delete_when=F.col("route_frequency") == 0
        )

    def read(self) -> DataFrame:
        rate = F.try_divide("delayed_flights", "route_frequency")
        return self.routes.read().withColumn("route_delay_rate", rate)


class DisruptionEpisodes:
    """Sessionizes each airport's delayed departures into episodes with gaps of at most ``gap_minutes``.

    Spark's session windows only emit a session after the watermark passes it, which would drop late records.
    Episodes are stored in a table instead, and each batch is merged with the stored episodes it may affect.
    """

    def __init__(self, folder: Folder, gap_minutes: int = EPISODE_GAP_MINUTES):
        columns = {
            "origin": "string",
            "first_minute": "bigint",
            "last_minute": "bigint",
            "delayed_flights": "bigint",
            "total_delay_minutes": "double",
        }
        self.spells = KeyedTable(
            folder / "spells",
            columns,
            ["origin", "first_minute"],
            sort_by=["last_minute"],
        )
        self._gap = gap_minutes

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.writeStream.foreachBatch(self.apply)

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        with working_folder(raw_df.sparkSession) as temp_folder:
            new_df = (temp_folder / "spells").store(self._spells_within_days(raw_df))
            # An episode's last_minute never decreases, so if any version passes this filter, the latest does too.
            in_range = batch_period_filter(
                new_df,
                "first_minute",
                self._day(),
                (-self._gap, self._gap),
                until="last_minute",
            )
            stored_df = self.spells.newest(
                self.spells.versions(before=batch_id).filter(in_range)
            ).filter(~F.col("is_deleted"))
            self.spells.merge(
                self._changes(new_df, stored_df.select(*new_df.columns)), batch_id
            )

    def read(self, min_flights: int = 2) -> DataFrame:
        return (
            self.spells.read()
            .filter(F.col("delayed_flights") >= min_flights)
            .select(
                "origin",
                clock.minute_to_timestamp(F.col("first_minute")).alias("episode_start"),
                clock.minute_to_timestamp(F.col("last_minute")).alias("episode_end"),
                "delayed_flights",
                "total_delay_minutes",
            )
        )

    @staticmethod
    def _day() -> Column:
        return F.floor(F.col("first_minute") / clock.MINUTES_PER_DAY)

    @staticmethod
    def _totals() -> dict[str, Column]:
        return {
            "last_minute": F.max("last_minute"),
            "delayed_flights": F.sum("delayed_flights"),
            "total_delay_minutes": F.sum("total_delay_minutes"),
        }

    def _number_runs(self, episodes: DataFrame, keys: list[str]) -> DataFrame:
        """Add ``run``, a per-key session ID shared by consecutive episodes within the gap threshold."""
        window = Window.partitionBy(*keys).orderBy("first_minute")
        max_previous_end = F.max("last_minute").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_run_start = F.col("first_minute") > max_previous_end + self._gap
        return episodes.withColumn("run", is_run_start).withColumn(
            "run", F.count_if("run").over(window)
        )

    def _spells_within_days(self, raw_df: DataFrame) -> DataFrame:
        """Sessionize the batch into episodes split at midnight. Even a hub yields at most a few dozen per day."""
        delayed = with_scheduled_minute(
            cleaning.clean_departures(raw_df).filter(F.col("is_delayed") == 1)
        )
        minute_totals = delayed.groupBy(
            "origin", F.col("minute").alias("first_minute")
        ).agg(
            F.max("minute").alias("last_minute"),
            F.count("*").alias("delayed_flights"),
            F.sum("delay_minutes").alias("total_delay_minutes"),
        )
        runs = self._number_runs(
            minute_totals.withColumn("day", self._day()), ["origin", "day"]
        )
        agg_exprs = {"first_minute": F.min("first_minute"), **self._totals()}
        episodes = runs.groupBy("origin", "day", "run").agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        return episodes.drop("day", "run")

    def _changes(self, new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Return one upsert per run that contains a new episode, plus tombstones for the stored episodes it absorbs."""
        episodes = union_all(
            new_df.withColumn("is_fresh", F.lit(True)),
            stored_df.withColumn("is_fresh", F.lit(False)),
        )
        run_window = Window.partitionBy("origin", "run")
        return (
            self._number_runs(episodes, ["origin"])
            .select(
                "origin",
                "first_minute",
                "is_fresh",
                (F.col("first_minute") > F.min("first_minute").over(run_window)).alias(
                    "is_deleted"
                ),
                F.max("is_fresh").over(run_window).alias("has_changed"),
                *[
                    expr.over(run_window).alias(name)
                    for name, expr in self._totals().items()
                ],
            )
            .filter(F.col("has_changed") & ~(F.col("is_fresh") & F.col("is_deleted")))
            .dropDuplicates(self.spells.keys)
        )
