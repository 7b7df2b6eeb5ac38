"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tarmac.operators.joins import BROADCAST_ROWS_SETTING
from tarmac.plans.catalog import all_jobs
from tarmac.session import session_settings
from tests.support import get_physical_plan


def get_job_plan(spark, data_dir: str, job_name: str) -> str:
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        return get_physical_plan(all_jobs()[job_name](spark, data_dir))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_cleaning_avoids_shuffle_and_pushes_down_pandemic_year_filter(spark, tiny_dir):
    plan = get_job_plan(spark, tiny_dir, "study_flights")
    assert count_shuffles(plan) == 0
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert (
        "EqualTo(cancelled,0.0)" in pushed_filters
        and "Not(StringStartsWith(fl_date,2020-))" in pushed_filters
    )


def test_report_prunes_columns_and_shuffles_only_partial_aggregates(spark, tiny_dir):
    plan = get_job_plan(spark, tiny_dir, "delays_by_time")
    assert len(re.search(r"ReadSchema: struct<(.*?)>", plan)[1].split(",")) == 8
    assert count_shuffles(plan) == 1 and plan.index("Exchange") < plan.index(
        "partial_count"
    )


def test_flights_are_shuffled_once_for_all_large_lookups_and_once_for_weather(
    spark, tiny_dir
):
    with session_settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        plan = get_job_plan(spark, tiny_dir, "model_inputs")
    assert (
        len(re.findall(r"SortMergeJoin .*_salt", plan)) == 2 and "Broadcast" not in plan
    )


def test_both_models_score_in_single_python_udf_pass(spark, tiny_dir):
    assert get_job_plan(spark, tiny_dir, "batch_score").count("EvalPython") == 1


def test_json_and_csv_text_is_parsed_once(spark, tiny_dir):
    assert (
        get_job_plan(spark, tiny_dir, "weather_json_flatten").count(
            "StructField(temperature_2m"
        )
        == 1
    )
    assert (
        get_job_plan(spark, tiny_dir, "flight_file_audit").count(
            "regexp_extract_all(concat(line"
        )
        == 1
    )


def test_top_routes_apply_window_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_job_plan(spark, tiny_dir, "worst_routes_per_airline"),
    )
