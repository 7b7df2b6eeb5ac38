"""Lookup joins that handle data skew from hot keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import isin_integers

# Broadcast threshold in rows, equivalent to tens of megabytes. On-disk size is a poor estimate:
# an hourly weather row takes a few bytes in Parquet but about a hundred in a hash table.
BROADCAST_ROWS_SETTING = "spark.tarmac.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 500_000

# The hot key threshold is half an average shuffle partition, clamped to these fractions of all flights.
# The lower bound is the minimum support of Spark's freqItems, so there are at most 10,000 hot keys.
_HOT_KEY_SHARES = (0.0001, 0.005)

# Salted keys are hash partitioned, so several salts per core are needed to balance the load.
_SALTS_PER_CORE = 8


class Lookup(NamedTuple):
    """A lookup table and its join ``keys``. ``rows`` is a measured upper bound on its row count, or None if unknown."""

    table: DataFrame
    keys: Sequence[str]
    rows: int | None = None

    def fits_broadcast(self) -> bool:
        max_rows = int(
            self.table.sparkSession.conf.get(
                BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
            )
        )
        return self.rows is not None and self.rows <= max_rows


def join_lookups(flights: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join lookups to a DataFrame with one row per flight and a ``row_id`` column.

    Lookups known to be small are broadcast. The rest use a salted join, with hot keys detected in a
    single pass over the flights' join keys. Flights with a hot key are distributed across the cluster,
    and only the lookup rows for those keys are replicated.
    """
    small_lookups = [lookup for lookup in lookups if lookup.fits_broadcast()]
    large_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast()]
    joined = flights
    for lookup, hot_key_hashes in zip(
        large_lookups, _find_hot_keys(flights, large_lookups)
    ):
        joined = _salted_join(joined, lookup, hot_key_hashes, how)
    for lookup in small_lookups:
        joined = joined.join(F.broadcast(lookup.table), list(lookup.keys), how)
    lookup_cols = [
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name not in lookup.keys
    ]
    return joined.selectExpr(*flights.columns, *lookup_cols)


def combine_large_lookups(
    flights: DataFrame, lookups: Sequence[Lookup]
) -> list[Lookup]:
    """Merge the lookups that cannot be broadcast into one, so the flights are shuffled only once.

    They are joined to the flights' distinct key combinations, which helps if there are far fewer of those than flights.
    """
    large_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast()]
    if len(large_lookups) < 2:
        return list(lookups)
    join_keys = list(
        dict.fromkeys(key for lookup in large_lookups for key in lookup.keys)
    )
    combined = flights.select(*join_keys).distinct()
    for lookup in large_lookups:
        combined = join_lookup_to_aggregates(
            combined, lookup.table.hint("merge"), lookup.keys
        )
    return [*filter(Lookup.fits_broadcast, lookups), Lookup(combined, join_keys)]


def join_lookup_to_aggregates(
    agg_df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup to pre-aggregated rows, where hot key detection is not worth an extra pass.

    Adaptive query execution (AQE) picks the join strategy from runtime statistics and splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which is not the case for a
    side just grouped by the join keys. Null-safe keys hash differently, so they force a separate shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return agg_df.join(
        lookup.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def _key_hash(lookup: Lookup) -> str:
    return f"xxhash64({', '.join(lookup.keys)})"


def _find_hot_keys(
    flights: DataFrame, lookups: Sequence[Lookup]
) -> Sequence[list[int]]:
    """Return the hashes of all hot keys per lookup, using a fixed-size sketch that may give false positives."""
    if not lookups:
        return []
    hashes = flights.selectExpr(
        *[f"{_key_hash(lookup)} AS key_{i}" for i, lookup in enumerate(lookups)]
    )
    half_partition_fraction = 0.5 / int(
        flights.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_support, max_support = _HOT_KEY_SHARES
    return hashes.freqItems(
        hashes.columns, min(max(half_partition_fraction, min_support), max_support)
    ).first()


def _salted_join(
    flights: DataFrame, lookup: Lookup, hot_key_hashes: list[int], how: str
) -> DataFrame:
    num_salts = _SALTS_PER_CORE * flights.sparkSession.sparkContext.defaultParallelism
    # Align the join key types, because equal values of different types can hash differently.
    table = lookup.table.withColumns(
        {key: F.col(key).cast(flights.schema[key].dataType) for key in lookup.keys}
    )
    is_hot = isin_integers(_key_hash(lookup), hot_key_hashes)
    salted = flights.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash("row_id"), num_salts)).otherwise(0)
    )
    replicated = table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated.hint("merge"), [*lookup.keys, "_salt"], how).drop(
        "_salt"
    )
