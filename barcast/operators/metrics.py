"""Model evaluation metrics. Every input has a ``raw_score`` in log-odds and a 0/1 ``label``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, floor, greatest, when

from barcast.functions.numeric import fraction_where, sigmoid, softplus
from barcast.operators.slices import (
    SLICE_ID_COLUMN,
    preceding_slices_window,
    with_slice_id,
    within_slice_window,
)
from barcast.runtime.workspace import materialize

AUC_BINS = 2**16


def predicted_label(prob_up: Column) -> Column:
    """Return the predicted class used for evaluation. A probability of exactly 0.5 maps to 0."""
    return (prob_up > 0.5).cast("long")


def is_up_prediction(prob_up: Column) -> Column:
    """Return whether an insight predicts an up move. A probability of exactly 0.5 counts as up."""
    return prob_up >= 0.5


def is_prediction_correct(prob_up: Column) -> Column:
    """Return whether an insight's predicted direction matches the label. A flat day counts as down."""
    return is_up_prediction(prob_up) == (col("label") == 1)


def classification_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute test_rows, accuracy, exact auc, naive_accuracy, lift and log_loss per group.

    The AUC counts, for each label-1 row, the label-0 rows with a lower score, with ties counting as
    half. Pairs are counted within range partitions of the scores and then across partition totals,
    so it scales to groups of any size. The AUC is null if either class is absent.
    """
    score = col("raw_score")
    ups = col("ups")
    downs = col("downs")
    order = ["raw_score"]
    counts = scored.groupBy(*by, "raw_score").agg(*_class_counts())
    lower_scores_window = within_slice_window(by, order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals = (
        with_slice_id(counts, by, order)
        .withColumn("downs_below", F.sum("downs").over(lower_scores_window))
        .groupBy(*by, SLICE_ID_COLUMN)
        .agg(
            *_class_totals(),
            _concordant_pairs().alias("pairs"),
            F.sum(
                when(predicted_label(sigmoid(score)) == 1, ups).otherwise(downs)
            ).alias("correct"),
            F.sum(ups * softplus(-score) + downs * softplus(score)).alias("loss"),
        )
    )
    totals = (
        slice_totals.withColumn(
            "downs_below", F.sum("downs").over(preceding_slices_window(by))
        )
        .groupBy(*by)
        .agg(
            *_class_totals(),
            expr("sum(pairs + double(ups) * zeroifnull(downs_below)) AS pairs"),
            expr("sum(correct) AS correct"),
            expr("sum(loss) AS loss"),
        )
    )
    return totals.selectExpr(
        *by,
        "ups + downs AS test_rows",
        "correct / (ups + downs) AS accuracy",
        "try_divide(pairs, double(ups) * downs) AS auc",
        "greatest(ups, downs) / (ups + downs) AS naive_accuracy",
        "(correct - greatest(ups, downs)) / (ups + downs) AS lift",
        "loss / (ups + downs) AS log_loss",
    )


def bounded_auc(
    scored: DataFrame, by: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Compute up_rows, down_rows and an auc within ``max_error`` of the exact value per group.

    Scores are aggregated into fixed probability bins, so shuffle size does not grow with row count.
    Only pairs in the same bin can be misranked; groups with too many fall back to the exact AUC.
    """
    binned = scored.withColumn("bin", floor(sigmoid(col("raw_score")) * AUC_BINS))
    bin_counts = binned.groupBy(*by, "bin").agg(
        *_class_counts(), expr("min(raw_score) < max(raw_score) AS blurred")
    )
    lower_bins_window = (
        Window.partitionBy(*by)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        bin_counts.withColumn("downs_below", F.sum("downs").over(lower_bins_window))
        .groupBy(*by)
        .agg(
            *_class_totals(),
            _concordant_pairs().alias("pairs"),
            expr("sum(if(blurred, ups * (downs / 2), 0)) AS doubtful_pairs"),
        )
    )
    estimates = totals.selectExpr(
        *by,
        "ups AS up_rows",
        "downs AS down_rows",
        "try_divide(pairs, double(ups) * downs) AS auc",
        f"doubtful_pairs > double({max_error}) * ups * downs AS too_coarse",
    )
    estimates = materialize(estimates, "auc-estimates")
    fallback_groups = estimates.filter("too_coarse").drop("too_coarse", "auc")
    within_tolerance = estimates.filter("NOT too_coarse").drop("too_coarse")
    if fallback_groups.isEmpty():
        return within_tolerance
    exact_metrics = classification_metrics(
        scored.join(fallback_groups, list(by), "left_semi"), by
    )
    return within_tolerance.unionByName(
        fallback_groups.join(exact_metrics.select(*by, "auc"), list(by))
    )


def compute_accuracy_by_date(scored: DataFrame, trailing_dates: int = 20) -> DataFrame:
    """Compute daily accuracy and rolling accuracy over ``trailing_dates`` dates (null until the window is full)."""
    daily_stats = scored.groupBy("trading_date", "side").agg(
        expr("count(*) AS row_count"),
        count_if(predicted_label(col("prob_up")) == col("label")).alias("correct"),
        expr("avg(label) AS up_share"),
        expr("avg(prob_up) AS mean_prob_up"),
    )
    # An unpartitioned window is safe here: there is one row per calendar day.
    rolling_window = Window.orderBy("trading_date").rowsBetween(1 - trailing_dates, 0)
    rolling_accuracy = F.sum("correct").over(rolling_window) / F.sum("row_count").over(
        rolling_window
    )
    return daily_stats.select(
        "trading_date",
        "side",
        "row_count",
        "correct",
        expr("correct / row_count AS accuracy"),
        "up_share",
        "mean_prob_up",
        when(count("*").over(rolling_window) == trailing_dates, rolling_accuracy).alias(
            f"accuracy_{trailing_dates}d"
        ),
    )


def compute_calibration_curve(scored: DataFrame) -> DataFrame:
    """Compare predicted confidence with the observed hit rate in 1% confidence bins."""
    prob_up = col("prob_up")
    outcomes = scored.select(
        greatest(prob_up, 1 - prob_up).alias("confidence"),
        is_prediction_correct(prob_up).alias("hit"),
    )
    confidence_bins = outcomes.groupBy(
        expr("int(floor(100 * confidence)) AS confidence_pct")
    ).agg(
        expr("count(*) AS row_count"),
        expr("avg(confidence) AS mean_confidence"),
        expr("count_if(hit) AS hits"),
    )
    # An unpartitioned window is safe here: there are at most 51 rows.
    cumulative_window = "OVER (ORDER BY confidence_pct DESC)"
    return confidence_bins.selectExpr(
        "confidence_pct",
        "row_count",
        "mean_confidence",
        "hits / row_count AS hit_rate",
        "hits / row_count - mean_confidence AS gap",
        f"sum(hits) {cumulative_window} / sum(row_count) {cumulative_window} AS hit_rate_at_least",
    )


def compare_predictions(
    df: DataFrame, by: Column, old_col: str, new_col: str
) -> DataFrame:
    """Compare two probability columns per group by correct prediction counts and mean absolute difference."""
    old_correct, new_correct = (
        predicted_label(col(name)) == col("label") for name in (old_col, new_col)
    )
    return df.groupBy(by).agg(
        count("*").alias("row_count"),
        count_if(old_correct & new_correct).alias("both_right"),
        count_if(old_correct & ~new_correct).alias("only_old_right"),
        count_if(~old_correct & new_correct).alias("only_new_right"),
        count_if(~old_correct & ~new_correct).alias("both_wrong"),
        avg(F.abs(col(new_col) - col(old_col))).alias("mean_prob_gap"),
    )


def compute_imputation_impact(
    df: DataFrame, by: str, actual_col: str, imputed_col: str
) -> DataFrame:
    """Measure per group how predictions change between the actual and imputed probability columns."""
    actual_prob = col(actual_col)
    imputed_prob = col(imputed_col)
    return df.groupBy(by).agg(
        count("*").alias("row_count"),
        count_if(is_up_prediction(actual_prob) != is_up_prediction(imputed_prob)).alias(
            "flipped"
        ),
        avg(F.abs(imputed_prob - actual_prob)).alias("mean_prob_gap"),
        fraction_where(is_prediction_correct(actual_prob)).alias("hit_rate"),
        fraction_where(is_prediction_correct(imputed_prob)).alias("hit_rate_filled"),
    )


def _class_counts() -> list[Column]:
    return [expr("count_if(label = 1) AS ups"), expr("count_if(label = 0) AS downs")]


def _class_totals() -> list[Column]:
    return [expr("sum(ups) AS ups"), expr("sum(downs) AS downs")]


def _concordant_pairs() -> Column:
    """Count concordant pairs as a double, since pair counts overflow a bigint long before row counts do."""
    return expr("sum(ups * (zeroifnull(downs_below) + downs / 2))")
