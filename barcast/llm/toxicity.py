"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon is learned from the same labels as the trees. To avoid target leakage, features for each
training text are computed with an out-of-fold lexicon.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from barcast.llm.labelled import labelled_sample
from barcast.llm.tables import checkpoint_table
from barcast.llm.toxicity_features import FOLDS, learn_lexicon, toxicity_features
from barcast.runtime.literals import create_local_df
from barcast.runtime.workspace import enable_checkpoints

ROWS_PER_TASK = 12_500

# Calibration maps ranges of scores to one value; blending in this fraction of the raw score preserves ranking.
TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters. A fit uses at most ``max_examples`` full texts and keeps ``max_terms`` lexicon terms."""

    max_examples: int = 50_000
    max_terms: int = 20_000
    trees: int = 20
    max_depth: int = 3
    learning_rate: float = 0.2
    calibrate_one_in: int = 4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the trees trained on its features, and a calibrator that maps their output to a probability."""

    lexicon: pa.Table
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is toxic, based only on its full ``text``.

        No shuffle is needed. Null and empty texts get all-zero features. All rows are preserved, and identical
        texts get the same score. An existing ``score`` column is replaced, and empty input produces empty output.
        """
        features = toxicity_features(self.lexicon, lit(FOLDS))
        features_df = docs.select(
            struct("*").alias("document"), array_to_vector(features).alias("features")
        )
        scored_df = self.calibration.transform(_with_raw_score(features_df, self.trees))
        score = (1 - TIE_BREAK) * col("calibrated") + TIE_BREAK * col("raw_score")
        passthrough_cols = (
            col("document")[name].alias(name) for name in docs.drop("score").columns
        )
        return scored_df.select(*passthrough_cols, score.alias("score"))


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that predicts a constant probability when the labels have fewer than two classes."""

    probability: float

    def score(self, docs: DataFrame) -> DataFrame:
        return docs.withColumn("score", lit(self.probability))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel | ConstantModel:
    """Fit a model to ``labels`` (doc_id, toxic) on a bounded sample of the labelled documents.

    Null labels are skipped, and rows and texts are deduplicated. With a single class, every text is
    scored as that class; with no labelled texts, every score is 0. The model depends only on the data
    and settings, not on the cluster.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, "toxic", settings.max_examples).withColumn(
        "fold", pmod("draw", FOLDS)
    )
    class_stats = (
        sample.groupBy("label")
        .agg(count("*").alias("texts"), F.min("draw").alias("first"))
        .collect()
    )
    if len(class_stats) < 2:
        return ConstantModel(float(sum(row.label for row in class_stats)))

    lexicon = learn_lexicon(sample, settings.max_terms)
    features_df = sample.select(
        "draw", "label", toxicity_features(lexicon, col("fold")).alias("measures")
    )
    examples = checkpoint_table(features_df, "toxicity-features").withColumn(
        "features", array_to_vector("measures")
    )
    # Keep the first example of each class in the training split so that it contains both classes.
    is_calibration = (pmod(xxhash64("draw"), settings.calibrate_one_in) == 0) & ~col(
        "draw"
    ).isin([row.first for row in class_stats])

    enable_checkpoints(spark)
    num_partitions = ceil(sum(row.texts for row in class_stats) / ROWS_PER_TASK)
    gbt_model = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        maxBins=128,
        minInstancesPerNode=5,
        seed=settings.seed,
    ).fit(
        examples.filter(~is_calibration)
        .repartition(num_partitions, "draw")
        .sortWithinPartitions("draw")
    )

    # Two synthetic points anchor the ends of the curve beyond the range of the calibration data.
    endpoints_df = create_local_df(
        spark, [(0.0, 0), (1.0, 1)], "raw_score double, label int"
    )
    holdout_df = _with_raw_score(examples.filter(is_calibration), gbt_model).select(
        endpoints_df.columns
    )
    calibration = IsotonicRegression(
        featuresCol="raw_score", predictionCol="calibrated"
    ).fit(holdout_df.union(endpoints_df))
    return ToxicityModel(lexicon, gbt_model, calibration)


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("raw_score")
    )
