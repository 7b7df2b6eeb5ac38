"""Incrementally updated flight tables, whose update cost scales with the batch rather than the history."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import month_index
from tarmac.operators import cleaning
from tarmac.operators.relational import dedupe_keep_last
from tarmac.operators.reports import sum_delay_totals, delay_rate, delay_totals
from tarmac.schemas import FLIGHT_KEY, ddl
from tarmac.sources.batch_tables import BatchTable, KeyedTable
from tarmac.storage import Folder, empty_table

# Raw columns required to apply a flight revision.
REVISION_FIELDS = ("row_id", "fl_number", "arr_delay", *cleaning.DEPARTURE_FIELDS)

CURRENT_FLIGHTS = {
    "fl_date": "date",
    "airline_code": "string",
    "fl_number": "int",
    "origin": "string",
    "dest": "string",
    "row_id": "bigint",
    "dep_hour": "int",
    "dep_delay": "double",
    "arr_delay": "double",
    "is_delayed": "int",
}

MONTHLY_REPORT = {
    "origin": "string",
    "year": "int",
    "month": "int",
    "total_flights": "bigint",
    "delayed_flights": "bigint",
    "delay_rate": "double",
    "total_delay_minutes": "double",
}

_DAYS_PER_PERIOD = 30
_MAX_PERIODS = 120


def batch_period_filter(
    batch_df: DataFrame,
    column: str,
    epoch_day: Column,
    padding: tuple[int, int] = (0, 0),
    until: str | None = None,
) -> Column:
    """Build a predicate matching rows that overlap the batch's time ranges, widened by ``padding``.

    It lets history scans skip all other row groups, even if one record in the batch is years late. A row's
    time is ``column``, or the interval from ``column`` to ``until``; ``epoch_day`` is its day number. If
    the batch covers more than ``_MAX_PERIODS`` periods, the predicate matches every row.
    """
    start, end = F.col(column), F.col(until or column)
    # Collect the bounds as strings to preserve dates on which the Python and Java calendars disagree.
    bounds = [
        (F.min(start) + padding[0]).cast("string"),
        (F.max(end) + padding[1]).cast("string"),
    ]
    period_bounds = sorted(
        batch_df.groupBy(F.floor(epoch_day / _DAYS_PER_PERIOD))
        .agg(*bounds)
        .head(_MAX_PERIODS + 1)
    )
    if len(period_bounds) > _MAX_PERIODS:
        return F.lit(True)
    ranges = []
    for period, low, high in period_bounds:
        if ranges and ranges[-1][0] == period - 1:
            _, low, _ = ranges.pop()
        ranges.append((period, low, high))
    return reduce(
        or_, [(end >= low) & (start <= high) for _, low, high in ranges], F.lit(False)
    )


def batch_date_filter(batch_df: DataFrame, column: str) -> Column:
    return batch_period_filter(batch_df, column, F.unix_date(column))


def current_flights(folder: Folder) -> KeyedTable:
    """Return a table of each flight's latest record by ``row_id``. Older records never overwrite newer ones."""
    return KeyedTable(
        folder, CURRENT_FLIGHTS, FLIGHT_KEY, newest_by="row_id", sort_by=["fl_date"]
    )


def flight_changes(raw_df: DataFrame) -> DataFrame:
    """Return the batch's latest record per flight, marking records that cleaning would drop as deletes."""
    rules = cleaning.flight_rules()
    is_operated = rules["operated"].eqNullSafe(True)
    records = cleaning.parse_departures(
        raw_df.filter(rules["valid_date"]).withColumn("is_deleted", ~is_operated)
    )
    records = records.withColumn("arr_delay", cleaning.delay_or_zero("arr_delay"))
    keyed_records = records.select(*CURRENT_FLIGHTS, "is_deleted").dropna(
        subset=list(FLIGHT_KEY)
    )
    return dedupe_keep_last(keyed_records, FLIGHT_KEY, "row_id")


class MonthlyReport:
    """Flights and delays per airport and month, as a Parquet table partitioned by year and month.

    Each batch's partial aggregates are first appended to a ledger table. The affected months are then
    recomputed from the ledger, so replaying an interrupted batch cannot double-count it.
    """

    def __init__(self, folder: Folder):
        columns = {
            name: dtype
            for name, dtype in MONTHLY_REPORT.items()
            if name != "delay_rate"
        }
        self._ledger = BatchTable(
            folder / "ledger", {**columns, "month_no": "int"}, sort_by=["month_no"]
        )
        self._report = folder / "report"
        self._published = folder / "published"

    def catch_up(self) -> int | None:
        """Finish publishing the last batch if it was interrupted, and return its ID."""
        batch_id = self._ledger.last_batch()
        if batch_id is not None:
            self._publish(batch_id)
        return batch_id

    def add(self, flights: DataFrame, batch_id: int) -> None:
        totals = delay_totals(flights, ["origin", "year", "month"])
        self._ledger.append(
            totals.withColumn("month_no", month_index(F.col("year"), F.col("month"))),
            batch_id,
        )
        self._publish(batch_id)

    def read(self) -> DataFrame:
        if not self._report.exists():
            return empty_table(self._report.spark, ddl(MONTHLY_REPORT))
        return self._report.read(ddl(MONTHLY_REPORT)).select(*MONTHLY_REPORT)

    def _publish(self, batch_id: int) -> None:
        commit_marker = self._published / f"batch_{batch_id}.json"
        if commit_marker.exists():
            return
        affected_months = (
            self._ledger.read_batches([batch_id])
            .agg(F.sort_array(F.collect_set("month_no")))
            .first()[0]
        )
        if affected_months:
            report_df = (
                self._ledger.read()
                .filter(F.col("month_no").isin(affected_months))
                .groupBy("origin", "year", "month")
                .agg(*sum_delay_totals())
                .select("*", delay_rate())
            )
            writer = report_df.repartition(
                len(affected_months), "year", "month"
            ).write.partitionBy("year", "month")
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._report.path)
        commit_marker.write_json({"months_rewritten": len(affected_months)})
