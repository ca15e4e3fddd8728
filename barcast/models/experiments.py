"""Experiments that fit multiple models to a model matrix. Fits within an experiment run concurrently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, count, lit, when, zeroifnull

from barcast.errors import TrainingError
from barcast.functions.numeric import clip, log_loss, sigmoid
from barcast.models.ensemble import Ensemble
from barcast.models.scoring import score_with_selected_model, raw_score, scores_by_model
from barcast.models.training import (
    Boosting,
    fit_classifiers,
    fit_on_parts,
    fit_regressor,
)
from barcast.operators.bars import trading_dates
from barcast.operators.matrix import (
    RETURN_LIMIT,
    held_out,
    filter_train_split,
    with_train_test_split,
)
from barcast.operators.metrics import classification_metrics
from barcast.runtime.literals import create_local_df
from barcast.schemas import BAR_KEY, FEATURES, ASSET_FEATURES, REQUIRED_FEATURES

FEATURE_SETS = {
    "all": FEATURES,
    "single_asset": ASSET_FEATURES,
    "no_volume": REQUIRED_FEATURES,
}


def walk_forward(
    matrix: DataFrame, settings: Boosting, blocks: int = 5, first_fold: int = 2
) -> DataFrame:
    """Split the dates into equal blocks and predict each from ``first_fold`` on, training on all earlier blocks."""
    dates = trading_dates(matrix)
    if len(dates) < blocks:
        raise TrainingError(
            f"a walk over {blocks} blocks needs as many dates, not {len(dates)}"
        )
    start_dates = [
        dates[ceil(block * len(dates) / blocks)] for block in range(1, blocks)
    ]
    folds_df = matrix.withColumn(
        "fold", sum((col("trading_date") >= start).cast("int") for start in start_dates)
    )
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())

    folds = range(first_fold, blocks)
    models = fit_on_parts(
        folds_df, {f"fold:{fold}": col("fold") < fold for fold in folds}, settings
    )
    train_rows = lit(
        [sum(fold_sizes[block] for block in range(fold)) for fold in folds]
    )
    model_index = col("fold") - first_fold
    return folds_df.filter(model_index >= 0).select(
        *BAR_KEY,
        "fold",
        train_rows[model_index].cast("long").alias("train_rows"),
        "label",
        sigmoid(score_with_selected_model(models, model_index)).alias("prob_up"),
    )


def tune(
    matrix: DataFrame,
    version: str,
    settings: Boosting,
    depths: Sequence[int] = (3, 5),
    learning_rates: Sequence[float] = (0.03, 0.1),
) -> tuple[Ensemble, Boosting, DataFrame]:
    """Grid-search depth and learning rate, returning the best model, its settings and all trials.

    Trials are validated on the last dates of the train split. Ties go to the lower depth, then the lower
    learning rate. Only the best model is evaluated on the test split.
    """
    inner_split_df = with_train_test_split(filter_train_split(matrix))
    fit_df = filter_train_split(inner_split_df)
    validation_df = held_out(inner_split_df)
    grid = [
        replace(settings, max_depth=depth, learning_rate=rate)
        for depth, rate in sorted(product(depths, learning_rates))
    ]
    models = fit_classifiers(
        fit_df, {f"trial:{i}": trial for i, trial in enumerate(grid)}
    )

    scores_df = validation_df.select(
        "label", *(raw_score(model).alias(model.version) for model in models)
    )
    loss_exprs = (avg(log_loss(col(model.version), col("label"))) for model in models)
    validation_rows, *losses = scores_df.agg(count("*"), *loss_exprs).collect()[0]
    best_index = losses.index(min(losses))
    best_model = Ensemble(version, models[best_index].nodes())

    sizes = fit_df.count(), validation_rows, settings.trees
    trials_df = create_local_df(
        matrix.sparkSession,
        [
            (trial.max_depth, trial.learning_rate, *sizes, losses[i], i == best_index)
            for i, trial in enumerate(grid)
        ],
        "max_depth int, learning_rate double, fit_rows long, validation_rows long, trees long, "
        "validation_loss double, is_best boolean",
    )
    test_auc = evaluate(held_out(matrix), [best_model]).select("auc").scalar()
    return (
        best_model,
        grid[best_index],
        trials_df.withColumn("test_auc", when(col("is_best"), test_auc)),
    )


def ablate(
    matrix: DataFrame,
    settings: Boosting,
    feature_sets: Mapping[str, tuple[str, ...]] = FEATURE_SETS,
) -> DataFrame:
    """Fit one model per feature set on the same rows and evaluate each on the test split."""
    train_df = filter_train_split(matrix)
    models = fit_classifiers(
        train_df,
        {name: replace(settings, features=cols) for name, cols in feature_sets.items()},
    )
    train_rows = train_df.count()
    feature_sets_df = create_local_df(
        matrix.sparkSession,
        [
            (name, len(cols), train_rows, settings.trees)
            for name, cols in feature_sets.items()
        ],
        "feature_set string, feature_count int, train_rows long, trees long",
    )
    metrics_df = evaluate(held_out(matrix), models).withColumnRenamed(
        "model_version", "feature_set"
    )
    return feature_sets_df.join(metrics_df, "feature_set").select(
        "feature_set",
        "feature_count",
        "train_rows",
        "test_rows",
        "trees",
        "accuracy",
        "auc",
        "log_loss",
    )


def fit_by_sector(
    matrix: DataFrame, settings: Boosting, min_percent: int = 5
) -> tuple[list[Ensemble], DataFrame]:
    """Fit a pooled model and one per large sector, returning the models and their test split predictions.

    A sector is large if it has at least ``min_percent`` percent of the train rows, which also bounds the model count.
    """
    train_df = filter_train_split(matrix)
    train_rows = train_df.count()
    sector_counts = train_df.filter("sector IS NOT NULL").groupBy("sector").count()
    large_sectors = dict(
        sorted(
            sector_counts.filter(
                col("count") * 100 >= train_rows * min_percent
            ).collect()
        )
    )

    sector_filters = {f"sector:{name}": col("sector") == name for name in large_sectors}
    models = fit_on_parts(train_df, {"pooled": lit(True), **sector_filters}, settings)
    model_index = zeroifnull(
        array_position(lit(list(large_sectors)).cast("array<string>"), col("sector"))
    )
    predictions_df = held_out(matrix).select(
        *BAR_KEY,
        "sector",
        when(model_index == 0, "pooled").otherwise("sector").alias("model_scope"),
        lit([train_rows, *large_sectors.values()])[model_index]
        .cast("long")
        .alias("train_rows"),
        "label",
        sigmoid(score_with_selected_model(models, model_index)).alias("prob_up"),
    )
    return models, predictions_df


def regress_next_return(
    matrix: DataFrame, settings: Boosting, limit: float = RETURN_LIMIT
) -> DataFrame:
    """Predict ``target_next_return`` on the test split, clipping it to ``limit`` so stock splits do not dominate."""
    clipped_df = matrix.withColumn("clipped_return", clip("target_next_return", limit))
    model = fit_regressor(
        filter_train_split(clipped_df), "clipped_return", settings, "next_return"
    )
    return held_out(clipped_df).select(
        *BAR_KEY, "clipped_return", raw_score(model).alias("predicted_return")
    )


def evaluate(rows: DataFrame, models: Sequence[Ensemble]) -> DataFrame:
    """Compute classification metrics for each model on the same labelled rows."""
    return classification_metrics(
        scores_by_model(rows, models, "label"), ["model_version"]
    )
