import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tarmac.operators import relational
from tarmac.session import session_settings
from tests.support import assert_same_rows, column

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_totals_match_reference_when_keys_span_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), position, rng.randint(0, 9))
        for position in range(600)
    ]
    df = spark.createDataFrame(rows, "key string, place int, n int")

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for index, (key, position, n) in enumerate(group):
            prefix_sum = sum(row[2] for row in group[:index])
            total = sum(row[2] for row in group)
            expected.append(
                {
                    "key": key,
                    "place": position,
                    "n": n,
                    "n_before": prefix_sum,
                    "n_total": total,
                }
            )

    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert_same_rows(
            relational.running_totals(df, ["key"], [F.desc("place")], ["n"]), expected
        )


def test_running_totals_recompute_deterministically_after_shuffle_output_loss(spark):
    df = spark.range(5000).withColumn("n", F.lit(1))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        totals_df = relational.running_totals(df, [], ["id"], ["n"])
        totals_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted((row.id, row.n_before) for row in totals_df.collect()) == [
        (n, n) for n in range(5000)
    ]


def test_range_partition_splits_hot_key_into_balanced_partitions(spark):
    df = spark.range(8000).withColumn("key", F.lit("hot"))
    with session_settings(spark, NO_COALESCE_SETTINGS):
        partition_sizes = column(
            relational.range_partition(df, ["key"], ["id"]).groupBy("slice").count(),
            "count",
        )
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2000


def test_dedupe_keeps_whole_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y")],
        "key string, n int, value string",
    )
    assert column(
        relational.dedupe_keep_first(df, ["key"], "n"), "value", order_by="n"
    ) == [None, "y"]
    assert column(
        relational.dedupe_keep_last(df, ["key"], "n"), "value", order_by="n"
    ) == ["x", "y"]


def test_top_k_breaks_ties_by_value(spark):
    df = spark.createDataFrame([(code,) for code in "ccbbaaaBBd"], "code string")
    assert column(
        relational.top_k_by_count(df, "code", 3), "code", order_by="rank"
    ) == ["a", "B", "b"]


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        relational.collect_bounded(spark.range(4), 3, "things")
