"""Save and load fitted classifiers, so later corpora can be scored consistently and without labels.

Each model is saved to a new folder on any file system that Spark can access. The summary is written last
and acts as a commit marker, so a partial write is never loaded as a model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession

from barcast.errors import ModelError
from barcast.llm.quality_classifier import (
    FEATURE_BITS,
    SHAPE_ORDER,
    WORD_ORDER,
    QualityModel,
)
from barcast.llm.toxicity import ConstantModel, ToxicityModel
from barcast.llm.toxicity_features import FEATURES
from barcast.runtime import filesystem
from barcast.runtime.literals import create_local_df

# Feature signatures stored with each model. Loading fails if the saved signature does not match.
QUALITY_INPUTS = f"{WORD_ORDER}-grams of words and {SHAPE_ORDER}-grams of shapes in {FEATURE_BITS} bits"
TOXICITY_INPUTS = ", ".join(FEATURES)

# The constant column holds the bias of a QualityModel or the probability of a ConstantModel.
SUMMARY_SCHEMA = "inputs string, constant double"


def save_model(
    spark: SparkSession,
    model: QualityModel | ToxicityModel | ConstantModel,
    folder: str,
) -> None:
    """Write the model to ``folder``. Raises ``ModelError`` if the folder exists; nothing is ever overwritten."""
    if filesystem.exists(spark, folder):
        raise ModelError(f"{folder} already exists")
    if isinstance(model, QualityModel):
        nonzero = np.flatnonzero(model.ratios)
        ngrams = pa.table(
            {
                "ngram": nonzero,
                "ratio": model.ratios[nonzero],
                "weight": model.weights[nonzero],
            }
        )
        spark.createDataFrame(ngrams).write.parquet(f"{folder}/ngrams")
        summary = QUALITY_INPUTS, model.bias
    elif isinstance(model, ToxicityModel):
        spark.createDataFrame(model.lexicon).write.parquet(f"{folder}/lexicon")
        model.trees.save(f"{folder}/trees")
        model.calibration.save(f"{folder}/calibration")
        summary = TOXICITY_INPUTS, None
    else:
        summary = TOXICITY_INPUTS, model.probability
    create_local_df(spark, [summary], SUMMARY_SCHEMA).write.parquet(f"{folder}/summary")


def load_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load the quality model from ``folder``, preserving its scores exactly. Raises ``ModelError`` if not found."""
    bias = _load_constant(spark, folder, QUALITY_INPUTS)
    ngrams = spark.read.parquet(f"{folder}/ngrams").toArrow()
    params = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    params[:, ngrams["ngram"].to_numpy()] = (
        ngrams["ratio"].to_numpy(),
        ngrams["weight"].to_numpy(),
    )
    return QualityModel(*params, bias)


def load_toxicity_model(
    spark: SparkSession, folder: str
) -> ToxicityModel | ConstantModel:
    """Load the toxicity model from ``folder``, preserving its scores exactly. Raises ``ModelError`` if not found."""
    probability = _load_constant(spark, folder, TOXICITY_INPUTS)
    if probability is not None:
        return ConstantModel(probability)
    return ToxicityModel(
        spark.read.parquet(f"{folder}/lexicon").toArrow(),
        GBTClassificationModel.load(f"{folder}/trees"),
        IsotonicRegressionModel.load(f"{folder}/calibration"),
    )


def _load_constant(
    spark: SparkSession, folder: str, expected_inputs: str
) -> float | None:
    path = f"{folder}/summary"
    summary = (
        spark.read.schema(SUMMARY_SCHEMA).parquet(path).first()
        if filesystem.exists(spark, path)
        else None
    )
    if summary is None:
        raise ModelError(f"no complete model in {folder}")
    if summary.inputs != expected_inputs:
        raise ModelError(f"the model in {folder} takes other inputs: {summary.inputs}")
    return summary.constant
