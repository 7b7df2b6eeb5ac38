"""Tests for isotonic regression, using its min-max formula as the reference."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from tarmac.plans.evaluation.jobs import recalibrate_delay_probability
from tarmac.session import session_settings
from tests.support import assert_same_rows, column


def reference_isotonic_regression(
    outcomes: dict[float, list[bool]],
) -> tuple[list[float], list[float]]:
    """Return the sorted scores and their fitted values, computed with the min-max formula.

    The fitted value at index i is the maximum over start <= i of the minimum over end >= i
    of the mean outcome from start to end, inclusive.
    """
    scores = sorted(outcomes)
    cum_delayed = np.cumsum([0, *(sum(outcomes[score]) for score in scores)])
    cum_count = np.cumsum([0, *(len(outcomes[score]) for score in scores)])
    fitted = np.zeros(len(scores))
    for start in range(len(scores)):
        means = (cum_delayed[start + 1 :] - cum_delayed[start]) / (
            cum_count[start + 1 :] - cum_count[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return scores, fitted


def test_holdout_scores_are_calibrated_with_isotonic_fit_on_earlier_scores(
    spark, data_dir, folder
):
    score_log = {
        row["score_id"]: row
        for row in pq.read_table(f"{data_dir}/score_log.parquet").to_pylist()
    }
    scores = [
        row
        for row in score_log.values()
        if row["delay_prob"] is not None and 0 <= row["delay_prob"] <= 1
    ]
    outcomes = defaultdict(lambda: defaultdict(list))
    for row in scores:
        if (
            row["fl_date"].year < 2023
            and row["actual_delay"] is not None
            and not np.isnan(row["actual_delay"])
        ):
            outcomes[row["model_version"]][row["delay_prob"]].append(
                row["actual_delay"] >= 15
            )
    fits = {
        version: reference_isotonic_regression(by_score)
        for version, by_score in outcomes.items()
    }

    def calibrate_row(row: dict) -> dict:
        fit = fits.get(row["model_version"])
        prob = fit and float(np.interp(row["delay_prob"], *fit))
        return {
            **{name: row[name] for name in ("score_id", "model_version", "delay_prob")},
            "calibrated_prob": prob,
        }

    # Disable AQE coalescing so each version's scores are pooled in several partitions, as they are for a large log.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = recalibrate_delay_probability(spark, data_dir, folder.path)
    assert_same_rows(
        actual, [calibrate_row(row) for row in scores if row["fl_date"].year >= 2023]
    )
    assert set(column((folder / "calibration_maps").read(), "model_version")) == set(
        fits
    )
