"""Model features: statistics fitted on flights, stored as lookup tables and joined back to flights.

Windows partitioned by airline or hub would be heavily skewed, so a single pass aggregates flights by all
keys instead. The lookups are persisted so that later flights get the same values, and their stored row
counts determine whether each is broadcast.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.clock import time_of_day
from tarmac.functions.numeric import map_labels, ratio, ratio_or_zero
from tarmac.operators.holidays import add_holiday_flag
from tarmac.operators.joins import Lookup, join_lookups, combine_large_lookups
from tarmac.operators.relational import running_totals, stack
from tarmac.operators.weather import add_weather_features, weather_lookup
from tarmac.schemas import ROUTE, ddl
from tarmac.storage import Folder, checkpoint, empty_table

CATEGORICALS = ("airline_code", "origin", "dest")
UNSEEN_CODE = -1

LOOKUP_FEATURES = (
    "airline_delay_rate",
    "route_delay_rate",
    "congestion_score",
    "route_frequency",
    "airline_code_enc",
    "origin_enc",
    "dest_enc",
)

# Columns that the feature matrix adds to the study dataset, in output order.
DERIVED_FEATURES = (
    "airline_delay_rate",
    "route_delay_rate",
    "congestion_score",
    "is_holiday",
    "time_of_day",
    "route_frequency",
    "airline_code_enc",
    "origin_enc",
    "dest_enc",
)

# Each lookup's join keys and its mapping from stored column to feature name.
_LOOKUPS = {
    "airline_code": (
        ("airline_code",),
        {"delay_rate": "airline_delay_rate", "code": "airline_code_enc"},
    ),
    "origin": (("origin",), {"code": "origin_enc"}),
    "dest": (("dest",), {"code": "dest_enc"}),
    "route": (ROUTE, {"delay_rate": "route_delay_rate", "flights": "route_frequency"}),
    "airport_hour": (("origin", "dep_hour"), {"congestion": "congestion_score"}),
}
_KEY_TYPES = {
    "airline_code": "string",
    "origin": "string",
    "dest": "string",
    "dep_hour": "int",
}
_LOOKUP_SCHEMA = {
    **_KEY_TYPES,
    "flights": "bigint",
    "delay_rate": "double",
    "congestion": "double",
    "code": "int",
}


@dataclass(frozen=True)
class FeatureLookups:
    """Delay rates, traffic counts and category codes stored in ``folder``. Each fit has a unique ``version``."""

    folder: Folder
    version: str
    overall_rate: float | None
    years: list[int]
    sizes: dict[str, int]
    combinations: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def fit(
        cls,
        flights: DataFrame,
        folder: Folder,
        labelled: Column | None = None,
        same_flights: bool = False,
    ) -> FeatureLookups:
        """Fit the lookups on ``flights`` and write them to ``folder``.

        Delay rates use only rows matching ``labelled``, which prevents test labels from leaking into
        the model. Counts and category codes do not depend on labels and use all rows.

        Set ``same_flights`` only if the result will be applied solely to these flights or a subset. Their
        distinct key ``combinations`` are then retained, which saves a scan in ``apply``.
        """
        labelled = F.lit(True) if labelled is None else labelled
        counts = checkpoint(_count_by_grouping_sets(flights, labelled, same_flights))

        def lookup_col(lookup: str, name: str) -> Column:
            return F.when(F.col("lookup") == lookup, F.col(name))

        overall_rate, years, min_count, max_count, *sizes = counts.agg(
            ratio(
                F.sum(lookup_col("year", "delayed")),
                F.sum(lookup_col("year", "labelled")),
            ),
            F.sort_array(F.collect_set(lookup_col("year", "year"))),
            F.min(lookup_col("airport_hour", "flights")),
            F.max(lookup_col("airport_hour", "flights")),
            *[F.count_if(F.col("lookup") == name) for name in _LOOKUPS],
        ).first()

        categories = counts.filter(F.col("lookup").isin(*CATEGORICALS))
        encoded_df = _encode_categories(
            categories.withColumn("category", F.coalesce(*CATEGORICALS)), "lookup"
        )
        unencoded_df = counts.filter(F.col("lookup").isin("route", "airport_hour"))
        lookups_df = encoded_df.unionByName(
            unencoded_df, allowMissingColumns=True
        ).withColumns(
            {
                "delay_rate": ratio("delayed", "labelled"),
                "congestion": ratio_or_zero(
                    lookup_col("airport_hour", "flights") - min_count,
                    F.lit(max_count) - min_count,
                ),
            }
        )
        (folder / "tables").write(
            lookups_df.select("lookup", *_LOOKUP_SCHEMA), partition_by=["lookup"]
        )
        summary = {
            "version": uuid.uuid4().hex,
            "overall_rate": overall_rate,
            "years": years,
            "sizes": dict(zip(_LOOKUPS, sizes)),
        }
        (folder / "summary.json").write_json(summary)
        combinations = (
            counts.filter(F.col("lookup") == "combination") if same_flights else None
        )
        return cls(folder, **summary, combinations=combinations)

    @classmethod
    def load(cls, folder: Folder) -> FeatureLookups:
        return cls(folder, **(folder / "summary.json").read_json())

    def copy_to(self, folder: Folder) -> None:
        tables = (self.folder / "tables").read(
            ddl({**_LOOKUP_SCHEMA, "lookup": "string"})
        )
        (folder / "tables").write(tables, partition_by=["lookup"])
        (folder / "summary.json").write_json((self.folder / "summary.json").read_json())

    def departures(self) -> DataFrame:
        """Return the number of ``flights`` per ``origin``."""
        return self._stored("origin").select("origin", "flights")

    def apply(self, flights: DataFrame, *extra_lookups: Lookup) -> DataFrame:
        """Join the ``LOOKUP_FEATURES`` and any extra lookups onto flights.

        Unseen keys default to the overall delay rate, zero traffic and category code -1.
        """
        fitted_lookups = combine_large_lookups(
            self.combinations or flights, [self._lookup(name) for name in _LOOKUPS]
        )
        joined_df = join_lookups(flights, *fitted_lookups, *extra_lookups)
        defaults = {
            "airline_delay_rate": self.overall_rate,
            "route_delay_rate": self.overall_rate,
            "congestion_score": 0.0,
            "route_frequency": 0,
            **{f"{name}_enc": UNSEEN_CODE for name in CATEGORICALS},
        }
        return joined_df.withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        )

    def own_holidays(self, calendar: DataFrame) -> DataFrame:
        """Filter the holiday calendar to the years the lookups were fitted on."""
        return calendar.filter(F.year("holiday_date").isin(self.years))

    def _stored(self, name: str) -> DataFrame:
        table = self.folder / "tables" / f"lookup={name}"
        schema = ddl(_LOOKUP_SCHEMA)
        return (
            table.read(schema) if self.sizes[name] else empty_table(table.spark, schema)
        )

    def _lookup(self, name: str) -> Lookup:
        keys, features = _LOOKUPS[name]
        alias_exprs = [f"{column} AS {feature}" for column, feature in features.items()]
        return Lookup(
            self._stored(name).selectExpr(*keys, *alias_exprs), keys, self.sizes[name]
        )


def derive_features(
    flights: DataFrame,
    lookups: FeatureLookups,
    holidays: DataFrame,
    *extra_lookups: Lookup,
) -> DataFrame:
    """Add the ``DERIVED_FEATURES`` to flights, replacing any that already exist."""
    base_df = flights.drop(*DERIVED_FEATURES)
    features_df = add_holiday_flag(lookups.apply(base_df, *extra_lookups), holidays)
    features_df = features_df.withColumn("time_of_day", time_of_day(F.col("dep_hour")))
    leading_cols = [*base_df.columns, *DERIVED_FEATURES]
    return features_df.selectExpr(
        *leading_cols,
        *[name for name in features_df.columns if name not in leading_cols],
    )


def enrich_flights(
    flights: DataFrame,
    lookups: FeatureLookups,
    holidays: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Add features, weather and the delay bracket together, so that a single pass detects all hot keys."""
    return add_weather_features(
        derive_features(flights, lookups, holidays, weather_lookup(readings))
    )


def feature_matrix(
    flights: DataFrame, calendar: DataFrame, lookup_folder: Folder
) -> DataFrame:
    """Fit lookups on the study flights and add the derived features to those same flights."""
    lookups = FeatureLookups.fit(flights, lookup_folder, same_flights=True)
    return derive_features(flights, lookups, lookups.own_holidays(calendar))


def category_dictionaries(flights: DataFrame) -> DataFrame:
    """Return the category code and flight count for every airline, origin and destination."""
    unpivoted_df = stack(
        flights,
        [],
        [{"column_name": name, "category": F.col(name)} for name in CATEGORICALS],
    )
    counts = unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("flights")
    )
    return _encode_categories(counts, "column_name").select(
        "column_name", "category", "code", "flights"
    )


def _encode_categories(categories: DataFrame, group_col: str) -> DataFrame:
    """Add ``code``, the zero-based index of each non-null ``category`` within its group, in code point order."""
    entries = categories.filter(F.isnotnull("category")).withColumn("entries", F.lit(1))
    indexed_df = running_totals(entries, [group_col], ["category"], ["entries"])
    return indexed_df.select(
        *categories.columns, F.col("entries_before").cast("int").alias("code")
    )


def _count_by_grouping_sets(
    flights: DataFrame, labelled: Column, with_combinations: bool
) -> DataFrame:
    """Count flights per lookup key and per year. The ``lookup`` column names each row's grouping set."""
    columns = [*_KEY_TYPES, "year"]
    grouping_sets = {name: keys for name, (keys, _) in _LOOKUPS.items()} | {
        "year": ("year",)
    }
    if with_combinations:
        grouping_sets["combination"] = tuple(_KEY_TYPES)
    names_by_id = {
        _grouping_id(columns, keys): name for name, keys in grouping_sets.items()
    }
    base_counts = flights.groupBy(*columns).agg(
        F.count("*").alias("flights"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(labelled & (F.col("is_delayed") == 1)).alias("delayed"),
    )
    return base_counts.groupingSets(
        [list(keys) for keys in grouping_sets.values()], *columns
    ).agg(
        map_labels(F.grouping_id().cast("int"), names_by_id).alias("lookup"),
        *[F.sum(name).alias(name) for name in ("flights", "labelled", "delayed")],
    )


def _grouping_id(columns: list[str], keys: tuple[str, ...]) -> int:
    """Compute the SQL ``grouping_id`` of a grouping set: one bit per column, set if the column is not in ``keys``."""
    return int("".join("0" if name in keys else "1" for name in columns), 2)
