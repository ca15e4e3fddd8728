"""Model scoring for DataFrames that contain the feature columns.

Expressed as SQL, a model has thousands of branches that take seconds to plan and are too large for the
JIT compiler, so scoring uses Arrow UDFs instead. Only the feature columns are sent to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, lit, struct

from barcast.functions.numeric import sigmoid
from barcast.models.ensemble import Ensemble
from barcast.operators.batches import as_matrix
from barcast.schemas import FEATURES


def to_feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the feature columns of an Arrow batch or table to the (row, slot) array that a model expects."""
    return as_matrix(batch[name] for name in FEATURES)


def raw_score(model: Ensemble, **overrides: Column) -> Column:
    """Return the model's score for each row. Keyword arguments override the features of the same name."""

    @arrow_udf("double")
    def score(*features: pa.Array) -> pa.Array:
        return pa.array(model.scores(as_matrix(features)))

    return score(*(overrides.get(name, name) for name in FEATURES))


def score_with_selected_model(
    models: Sequence[Ensemble], model_index: Column | str
) -> Column:
    """Score each row with the model in ``models`` selected by its ``model_index``."""

    @arrow_udf("double")
    def score(model_indices: pa.Array, *features: pa.Array) -> pa.Array:
        indices = model_indices.to_numpy()
        matrix = as_matrix(features)
        scores = np.empty(len(model_indices))
        for index in np.unique(indices):
            scores[indices == index] = models[index].scores(matrix[indices == index])
        return pa.array(scores)

    return score(model_index, *FEATURES)


def with_scores(df: DataFrame, model: Ensemble) -> DataFrame:
    """Add the ``raw_score`` and ``prob_up`` columns."""
    return df.withColumn("raw_score", raw_score(model)).withColumn(
        "prob_up", sigmoid(col("raw_score"))
    )


def scores_by_model(
    df: DataFrame, models: Sequence[Ensemble], *keep_cols: Column | str
) -> DataFrame:
    """Return ``keep_cols``, ``model_version`` and ``raw_score`` for each input row and model, in a single scan."""
    entries = array(
        *(
            struct(lit(model.version), raw_score(model).alias("score"))
            for model in models
        )
    )
    return df.select(
        *keep_cols,
        inline(entries.cast("array<struct<model_version:string,raw_score:double>>")),
    )
