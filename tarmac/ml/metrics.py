"""Model evaluation metrics, computed over arbitrary grouping keys.

Delay scores have the columns ``is_delayed`` and ``delay_prob``. Bracket scores have ``delay_bracket``
and ``bracket_probs``. Metrics pre-aggregate row counts per confusion matrix cell or distinct score. This
avoids data skew from a dominant model version or heavily tied scores, without binning the scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import BRACKETS, delay_bracket, is_delayed
from tarmac.functions.numeric import arg_max, indicator, ratio, ratio_or_zero
from tarmac.functions.parsing import nan_to_null
from tarmac.ml.tree_math import MIN_PROBABILITY
from tarmac.operators.joins import join_lookup_to_aggregates
from tarmac.operators.relational import running_totals, stack
from tarmac.storage import materialize

DECISION_THRESHOLD = 0.5
SEGMENT_TYPES = ("airline_code", "origin", "dep_hour")

# Labels for the four delay brackets in the evaluation report.
REPORT_LABELS = (
    "On Time (<15 mins)",
    "Short Delay (15-45 mins)",
    "Medium Delay (45-120 mins)",
    "Long Delay (120+ mins)",
)


def label_scores(score_log: DataFrame) -> DataFrame:
    """Add binary and bracket labels to logged scores. Unknown outcomes and invalid probabilities become null."""
    actual_delay = nan_to_null(F.col("actual_delay"))
    delay_prob = F.col("delay_prob")
    columns = {
        "is_delayed": F.when(actual_delay.isNotNull(), is_delayed(actual_delay)),
        "delay_bracket": delay_bracket(actual_delay),
        "delay_prob": F.when(delay_prob.between(0, 1), delay_prob),
    }
    if "bracket_probs" in score_log.columns:
        probs = F.col("bracket_probs")
        is_valid = (F.size(probs) == len(BRACKETS)) & F.forall(
            probs, lambda p: p.between(0, 1)
        )
        columns["bracket_probs"] = F.when(is_valid, probs)
    return score_log.withColumns(columns)


def select_valid_scores(
    score_log: DataFrame,
    required_cols: Sequence[str],
    optional_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the identifiers and given columns, drop rows with nulls in ``required_cols``, and deduplicate."""
    scores = label_scores(score_log).select(
        "score_id", "model_version", *required_cols, *optional_cols
    )
    return scores.dropna(subset=list(required_cols)).distinct()


def delay_scores(score_log: DataFrame, optional_cols: Sequence[str] = ()) -> DataFrame:
    return select_valid_scores(score_log, ["is_delayed", "delay_prob"], optional_cols)


def bracket_scores(
    score_log: DataFrame, optional_cols: Sequence[str] = ()
) -> DataFrame:
    return select_valid_scores(
        score_log, ["delay_bracket", "bracket_probs"], optional_cols
    )


def is_correct() -> Column:
    """Return whether the delay prediction matches the label, or null if either is null."""
    return (F.col("delay_prob") > DECISION_THRESHOLD) == (F.col("is_delayed") == 1)


def binary_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute binary confusion matrix counts, accuracy, precision, recall and F1."""
    actual_positive = F.col("is_delayed") == 1
    predicted_positive = F.col("delay_prob") > DECISION_THRESHOLD
    conditions = {
        "tp": actual_positive & predicted_positive,
        "fp": ~actual_positive & predicted_positive,
        "fn": actual_positive & ~predicted_positive,
        "tn": ~actual_positive & ~predicted_positive,
    }
    tp, fp, fn, tn = map(F.col, conditions)
    counts = scores.groupBy(*keys).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            **_class_metrics(tp, tp + fp, tp + fn),
        }
    )


def _class_metrics(
    tp: Column, predicted_count: Column, actual_count: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, predicted_count),
        "recall": ratio_or_zero(tp, actual_count),
        "f1": ratio_or_zero(2 * tp, predicted_count + actual_count),
    }


def _cumulative_score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals over higher scores and group totals."""
    counts = scores.groupBy(*keys, "delay_prob").agg(
        F.count_if(F.col("is_delayed") == 1).alias("positives"),
        F.count_if(F.col("is_delayed") == 0).alias("negatives"),
    )
    return running_totals(
        counts, keys, [F.desc("delay_prob")], ["positives", "negatives"]
    )


def _auc() -> Column:
    """Compute AUC from cumulative score counts. Pairs are counted as doubles to avoid overflowing a long."""
    ranked_above = F.col("positives_before") + F.col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return ratio(F.sum(F.col("negatives") * ranked_above), pair_count).alias("auc")


def roc_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC, weighting tied pairs by 0.5. The AUC is null if either class is absent."""
    grouped_counts = _cumulative_score_counts(scores, keys).groupBy(*keys)
    return grouped_counts.agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _auc(),
    )


def threshold_sweep(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points at each distinct score and flag the threshold with the best F1."""
    tp = F.col("positives_before") + F.col("positives")
    fp = F.col("negatives_before") + F.col("negatives")
    metrics = _class_metrics(tp, tp + fp, F.col("positives_total"))
    curve = materialize(
        _cumulative_score_counts(scores, keys).select(
            *keys,
            F.col("delay_prob").alias("threshold"),
            tp.alias("tp"),
            fp.alias("fp"),
            metrics["precision"].alias("precision"),
            metrics["recall"].alias("recall"),
            ratio_or_zero(fp, "negatives_total").alias("false_positive_rate"),
            metrics["f1"].alias("f1"),
        )
    )
    best_thresholds = curve.groupBy(*keys).agg(
        F.max_by("threshold", F.struct("f1", "threshold")).alias("best")
    )
    return (
        join_lookup_to_aggregates(curve, best_thresholds, keys)
        .withColumn("is_best", indicator(F.col("threshold") == F.col("best")))
        .drop("best")
    )


def quality_by_segment(
    scores: DataFrame, keys: Sequence[str], segment_types: Sequence[str] = SEGMENT_TYPES
) -> DataFrame:
    """Compute observed delay rate, accuracy and exact AUC per value of each ``segment_types`` column."""
    projections = [
        {"segment_type": name, "segment": F.col(name).cast("string")}
        for name in segment_types
    ]
    segmented = stack(scores, [*keys, "is_delayed", "delay_prob"], projections).filter(
        F.isnotnull("segment")
    )
    segment_keys = [*keys, "segment_type", "segment"]
    score_count = F.sum("positives") + F.sum("negatives")
    correct_count = F.when(
        F.col("delay_prob") > DECISION_THRESHOLD, F.col("positives")
    ).otherwise(F.col("negatives"))
    return (
        _cumulative_score_counts(segmented, segment_keys)
        .groupBy(*segment_keys)
        .agg(
            score_count.alias("scores"),
            ratio(F.sum("positives"), score_count).alias("observed_rate"),
            ratio(F.sum(correct_count), score_count).alias("accuracy"),
            _auc(),
        )
    )


def probability_calibration(
    scores: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute mean predicted probability, observed delay rate and Brier score in equal-width probability bins."""
    prob_bin = F.least(F.floor(F.col("delay_prob") * bins), F.lit(bins - 1)).cast("int")
    return scores.groupBy(*keys, prob_bin.alias("prob_bin")).agg(
        F.count("*").alias("scores"),
        F.avg("delay_prob").alias("mean_prob"),
        F.avg("is_delayed").alias("observed_rate"),
        F.avg(F.pow(F.col("delay_prob") - F.col("is_delayed"), 2)).alias("brier"),
    )


def binary_log_loss() -> Column:
    """Return the per-row binary log loss, or null if the score is null."""
    delay_prob = F.col("delay_prob")
    return _negative_log_prob(
        F.when(F.col("is_delayed") == 1, delay_prob).otherwise(1 - delay_prob)
    )


def bracket_log_loss() -> Column:
    return _negative_log_prob(F.get("bracket_probs", F.col("delay_bracket")))


def _negative_log_prob(probability: Column) -> Column:
    return -F.log(
        F.when(probability < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(probability)
    )


def validation_log_loss(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean log loss for the 'binary' and 'bracket' tasks, skipping rows with no score for that task."""
    tasks = [
        {"task": "binary", "loss": binary_log_loss()},
        {"task": "bracket", "loss": bracket_log_loss()},
    ]
    return (
        stack(scores, keys, tasks)
        .filter(F.isnotnull("loss"))
        .groupBy(*keys, "task")
        .agg(F.count("*").alias("scores"), F.avg("loss").alias("log_loss"))
    )


def _bracket_confusion_counts(
    scores: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    actual = F.col("delay_bracket").alias("bracket_actual")
    predicted = arg_max(F.col("bracket_probs")).alias("bracket_predicted")
    return scores.groupBy(*keys, actual, predicted).agg(
        F.count("*").alias("flights"), *extra_aggs
    )


def _count_flights_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("flights")).otherwise(0))


def bracket_confusion_matrix(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the dense 4x4 bracket confusion matrix, with the mean ``actual_delay`` per cell."""
    cell_keys = ["bracket_actual", "bracket_predicted"]
    counts = _bracket_confusion_counts(
        scores, keys, F.avg("actual_delay").alias("delay")
    )
    matrix = counts.groupBy(*keys).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.array(*cell_keys), F.struct("flights", "delay")))
        ).alias("cells"),
        F.array(
            *[
                _count_flights_where(F.col("bracket_actual") == bracket)
                for bracket in BRACKETS
            ]
        ).alias("support"),
    )
    bracket_pairs = [
        dict(zip(cell_keys, (actual, predicted)))
        for actual in BRACKETS
        for predicted in BRACKETS
    ]
    cell_stats = F.try_element_at("cells", F.array(*cell_keys))
    flight_count = F.coalesce(cell_stats["flights"], F.lit(0))
    return stack(matrix, ["*"], bracket_pairs).select(
        *keys,
        *cell_keys,
        flight_count.alias("flights"),
        ratio(flight_count, F.get("support", F.col("bracket_actual"))).alias(
            "share_of_actual"
        ),
        cell_stats["delay"].alias("avg_actual_delay"),
    )


def classification_report(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report precision, recall, F1 and support per bracket, plus accuracy and macro and weighted averages."""
    actual = F.col("bracket_actual")
    predicted = F.col("bracket_predicted")
    bracket_metrics = []
    for bracket in BRACKETS:
        support = _count_flights_where(actual == bracket)
        tp = _count_flights_where((actual == bracket) & (predicted == bracket))
        metrics = {
            **_class_metrics(tp, _count_flights_where(predicted == bracket), support),
            "support": support,
        }
        bracket_metrics.append(
            F.struct(*[value.alias(name) for name, value in metrics.items()])
        )
    summary = (
        _bracket_confusion_counts(scores, keys)
        .groupBy(*keys)
        .agg(
            F.array(*bracket_metrics).alias("brackets"),
            ratio(_count_flights_where(actual == predicted), F.sum("flights")).alias(
                "accuracy"
            ),
            F.sum("flights").alias("total"),
        )
    )

    brackets = [F.col("brackets")[bracket] for bracket in BRACKETS]
    total = F.col("total")

    def build_row(label: str, get_metric, support: Column) -> dict:
        return {
            "label": label,
            **{name: get_metric(name) for name in ("precision", "recall", "f1")},
            "support": support,
        }

    report_rows = [
        *[
            build_row(label, bracket.getField, bracket["support"])
            for label, bracket in zip(REPORT_LABELS, brackets)
        ],
        build_row("accuracy", lambda name: F.col("accuracy"), total),
        build_row(
            "macro avg",
            lambda name: sum(bracket[name] for bracket in brackets) / len(brackets),
            total,
        ),
        build_row(
            "weighted avg",
            lambda name: sum(bracket[name] * bracket["support"] for bracket in brackets)
            / total,
            total,
        ),
    ]
    return stack(summary, keys, report_rows)


def split_summary(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report train and test row counts, plus accuracy and mean per-class recall on the test split."""
    is_test = F.col("split") == "test"
    class_counts = predictions.groupBy(*keys, "actual").agg(
        F.count_if(~is_test).alias("trained"),
        F.count_if(is_test).alias("tested"),
        F.count_if(is_test & (F.col("predicted") == F.col("actual"))).alias("hits"),
    )
    return class_counts.groupBy(*keys).agg(
        F.sum("trained").alias("train_rows"),
        F.sum("tested").alias("test_rows"),
        ratio(F.sum("hits"), F.sum("tested")).alias("accuracy"),
        F.avg(ratio("hits", "tested")).alias("mean_recall"),
    )


def delay_model_report(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy, precision, recall, F1, ROC AUC and log loss from the same cumulative score counts."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    delay_prob = F.col("delay_prob")
    predicted_positive = indicator(delay_prob > DECISION_THRESHOLD)
    tp = F.sum(positives * predicted_positive)
    fp = F.sum(negatives * predicted_positive)
    score_count = F.sum(positives + negatives)
    total_loss = F.sum(
        positives * _negative_log_prob(delay_prob)
        + negatives * _negative_log_prob(1 - delay_prob)
    )
    return (
        _cumulative_score_counts(scores, keys)
        .groupBy(*keys)
        .agg(
            ratio(tp + F.sum(negatives) - fp, score_count).alias("accuracy"),
            *[
                value.alias(name)
                for name, value in _class_metrics(tp, tp + fp, F.sum(positives)).items()
            ],
            _auc(),
            ratio(total_loss, score_count).alias("log_loss"),
        )
    )


def regression_report(scores: DataFrame) -> DataFrame:
    """Compare test RMSE and MAE of ``predicted_minutes`` with a baseline that predicts the training mean."""
    is_test = F.col("split") == "test"
    actual = F.col("delay_minutes")
    training_mean = scores.filter(~is_test).agg(F.avg(actual)).first()[0]
    errors = [
        {"predictor": "model", "error": F.col("predicted_minutes") - actual},
        {"predictor": "training mean", "error": F.lit(training_mean) - actual},
    ]
    return (
        stack(scores.filter(is_test), [], errors)
        .groupBy("predictor")
        .agg(
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
            F.avg(F.abs("error")).alias("mae"),
        )
    )
