"""Platt scaling: calibrate predicted probabilities against observed outcomes with logistic regression."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from barcast.functions.numeric import log_loss
from barcast.operators.matrix import held_out, filter_train_split
from barcast.runtime.concurrency import run_concurrently
from barcast.runtime.literals import create_local_df
from barcast.runtime.workspace import materialize

# The loss has a unique finite minimum only if each class has a score above the other's lowest score.
CLASSES_OVERLAP = """
    min(raw_score) FILTER (WHERE label = 1) < max(raw_score) FILTER (WHERE label = 0) AND
    min(raw_score) FILTER (WHERE label = 0) < max(raw_score) FILTER (WHERE label = 1)
"""


def calibrate(scored_df: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Fit each model's ``slope`` and ``intercept`` on the train split and report test loss before and after.

    ``scored_df`` must have model_version, side, label and raw_score. If the fit has no unique finite
    solution, the coefficients and the calibrated loss are null.
    """
    spark = scored_df.sparkSession
    counts = scored_df.groupBy("model_version", "side", "label", "raw_score").agg(
        count("*").alias("rows")
    )
    counts = materialize(counts, "score-counts")
    return create_local_df(
        spark,
        run_concurrently(
            spark, *(partial(_calibrate_one, counts, version) for version in versions)
        ),
        "model_version string, train_rows long, slope double, intercept double, "
        "test_loss_before double, test_loss_after double",
    )


def _calibrate_one(counts: DataFrame, version: str) -> tuple:
    model_counts = counts.filter(col("model_version") == version)
    train_rows, solvable = (
        filter_train_split(model_counts)
        .selectExpr("zeroifnull(sum(rows))", CLASSES_OVERLAP)
        .collect()[0]
    )
    slope = intercept = None
    if solvable:
        train_df = filter_train_split(model_counts).withColumn(
            "features", array_to_vector(array("raw_score"))
        )
        calibrator = LogisticRegression(weightCol="rows", tol=1e-12, maxIter=200).fit(
            train_df
        )
        slope = float(calibrator.coefficients[0])
        intercept = calibrator.intercept

    raw = col("raw_score")
    calibrated = raw * slope + intercept
    losses = (
        F.sum(col("rows") * log_loss(score, col("label"))) / F.sum("rows")
        for score in (raw, calibrated)
    )
    return (
        version,
        train_rows,
        slope,
        intercept,
        *held_out(model_counts).agg(*losses).collect()[0],
    )
