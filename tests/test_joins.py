"""Tests that lookups too large to broadcast return the same rows and that skewed keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators.joins import (
    BROADCAST_ROWS_SETTING,
    Lookup,
    join_lookup_to_aggregates,
    join_lookups,
)
from tarmac.session import session_settings
from tests.support import column, get_physical_plan

NO_BROADCAST_SETTINGS = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def flights(spark):
    """Return a skewed DataFrame in which a third of the rows have join key 0."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr(
        "id AS row_id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def test_lookup_is_broadcast_only_when_row_count_is_known_and_within_threshold(flights):
    counts_df = flights.groupBy("key").count()
    plans = [
        get_physical_plan(join_lookups(flights, Lookup(counts_df, ["key"], n_rows)))
        for n_rows in (10, 10**9, None)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False, False]


def test_skewed_key_is_distributed_across_partitions(spark, flights):
    int_key_counts_df = flights.groupBy(F.col("key").cast("int")).count()
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookups(
            flights, Lookup(int_key_counts_df, ["key"]), how="inner"
        )
        partition_sizes = column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 1.5 * 60_000 / 8


def test_join_lookup_to_aggregates_supports_aqe_skew_join(spark, flights):
    settings = {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup_to_aggregates(
            flights, flights.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)
