"""Queries for the training dataset, its train/test split and its feature distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.bar_sets import with_membership
from barcast.operators.correlation import pairwise_correlations
from barcast.operators.dataset import build_profile
from barcast.operators.feature_stats import (
    population_stability,
    quantile_edges,
    summarize_features,
)
from barcast.operators.matrix import profile_splits, filter_train_split
from barcast.plans.dataset import build_dataset, refresh
from barcast.queries.common import output_folder, read_matrix
from barcast.schemas import ASSET_PRICES, ASSETS, BAR_KEY, DATASET, FEATURES
from barcast.sources.locations import open_source


def build_training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the labelled dataset from the full price history, and return the stored rows."""
    output = output_folder(spark, "dataset")
    build_dataset(open_source(spark, data_dir), output)
    return output.read(DATASET)


def refresh_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset, refresh it from the price feed, and return it with an ``is_new`` flag."""
    source = open_source(spark, data_dir)
    output = output_folder(spark, "dataset")
    build_dataset(source, output)
    existing_keys = output.read(DATASET).select(*BAR_KEY).dropna()
    refresh(source, output)
    refreshed = with_membership(output.read(DATASET), existing_keys, "was_there")
    return refreshed.selectExpr(*DATASET.columns, "NOT was_there AS is_new")


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row reconciliation of a dataset build: rows loaded, dropped (by reason) and retained."""
    source = open_source(spark, data_dir)
    return build_profile(source.read(ASSET_PRICES), source.read(ASSETS))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronologically split dataset with the 15 model features in slot order and the label."""
    return read_matrix(open_source(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split date and the size, date range and class balance of the train and test splits."""
    return profile_splits(feature_matrix(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's counts, range, mean, standard deviation and exact median per split."""
    return summarize_features(feature_matrix(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's population stability index (PSI) between the train and test splits."""
    return population_stability(feature_matrix(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among the features and the next-day return on the train split."""
    matrix = read_matrix(open_source(spark, data_dir), "target_next_return")
    return pairwise_correlations(
        filter_train_split(matrix), (*FEATURES, "target_next_return")
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantile edges that divide each feature's training values into 255 bins."""
    return quantile_edges(filter_train_split(feature_matrix(spark, data_dir)))
