import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.operators import sampling
from tarmac.plans.features import jobs
from tests.support import assert_same_rows, run_reference_sql, column, to_rows


def labelled(spark, label_counts: dict):
    labels = [label for label, count in label_counts.items() for _ in range(count)]
    rows = [(7 * index - 100, label) for index, label in enumerate(labels)]
    return spark.createDataFrame(rows, "row_id bigint, is_delayed int")


@pytest.mark.parametrize(
    "sizes", [{}, {0: 1}, {0: 15, 1: 16, None: 4}, {0: 20_000, 1: 9_001}]
)
def test_split_holds_out_exactly_one_fifth_of_each_label(spark, sizes):
    split_df = sampling.stratified_split(labelled(spark, sizes))
    test_counts = Counter(column(split_df.filter("split = 'test'"), "is_delayed"))
    assert test_counts == {label: -(-size // 5) for label, size in sizes.items()}
    assert split_df.count() == sum(sizes.values())


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = labelled(spark, {0: 700, 1: 300})
    assignments = column(sampling.stratified_split(df), "split", order_by="row_id")
    repartitioned_df = df.repartition(5).sortWithinPartitions(F.desc("row_id"))
    assert (
        column(sampling.stratified_split(repartitioned_df), "split", order_by="row_id")
        == assignments
    )
    assert (
        column(sampling.stratified_split(df, seed=1), "split", order_by="row_id")
        != assignments
    )


def test_folds_are_balanced_within_each_label(spark):
    folds_df = sampling.stratified_folds(labelled(spark, {0: 100, 1: 2}), 3)
    fold_sizes = Counter((row["is_delayed"], row["fold"]) for row in to_rows(folds_df))
    assert fold_sizes == {(0, 0): 33, (0, 1): 33, (0, 2): 34, (1, 1): 1, (1, 2): 1}


def test_sample_size_is_exact_on_input_requiring_three_passes(spark):
    df = spark.range(20_000_000).toDF("row_id")
    assert sampling.sample_exact(df, 1_234_567).count() == 1_234_567


@pytest.mark.parametrize("size, drawn", [(0, 0), (1, 1), (50, 50), (51, 50)])
def test_sample_size_is_capped_at_row_count(spark, size, drawn):
    assert sampling.sample_exact(labelled(spark, {0: 50}), size).count() == drawn


def test_flight_sample_is_uniform_nested_and_preserves_values(spark, sample_dir):
    flights_by_id = {
        row["row_id"]: row
        for row in to_rows(run_reference_sql(sample_dir, "study_flights"))
    }
    sample = sorted(
        to_rows(jobs.flight_sample(spark, sample_dir, size=4000)),
        key=lambda row: row["draw_no"],
    )
    assert [row["draw_no"] for row in sample] == list(range(1, 4001))
    assert len({row["row_id"] for row in sample}) == 4000
    assert all(
        row[col_name] == flights_by_id[row["row_id"]][col_name]
        for row in sample
        for col_name in row.keys() - {"draw_no"}
    )
    assert_same_rows(jobs.flight_sample(spark, sample_dir, size=2000), sample[:2000])

    sample_counts = Counter(row["fl_date"].year for row in sample)
    for year, count in Counter(row["year"] for row in flights_by_id.values()).items():
        fraction = count / len(flights_by_id)
        assert abs(sample_counts[year] - 4000 * fraction) <= 5 * math.sqrt(
            4000 * fraction * (1 - fraction)
        )


def test_flight_split_is_exact_per_label_and_proportional_by_year_and_airline(
    spark, data_dir
):
    split_by_id = {
        row["row_id"]: row["split"]
        for row in to_rows(jobs.stratified_split(spark, data_dir))
    }
    flights = to_rows(run_reference_sql(data_dir, "study_flights"))
    assert len(split_by_id) == len(flights)
    for col_name in ("is_delayed", "year", "airline_code"):
        test_counts = Counter(
            row[col_name] for row in flights if split_by_id[row["row_id"]] == "test"
        )
        for value, size in Counter(row[col_name] for row in flights).items():
            if col_name == "is_delayed":
                assert test_counts[value] == math.ceil(size / 5)
            else:
                assert abs(test_counts[value] - size / 5) <= 5 * math.sqrt(size * 0.16)
