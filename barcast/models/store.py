"""Model persistence. The table has one row per tree node, so its size is independent of the price data."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, try_divide

from barcast.errors import ModelError
from barcast.models.ensemble import TOP_FACTORS, Ensemble, Node
from barcast.models.training import Boosting
from barcast.runtime.literals import create_local_df
from barcast.runtime.workspace import materialize
from barcast.schemas import FEATURES, MODEL_NODES, TEXT, Table, struct
from barcast.sources.locations import Folder, Source

# Approximate node limit per pass, because models scored together are serialized with every task.
NODES_PER_PASS = 1_000_000

MODEL_SETTINGS = Table(
    "model_settings", struct(model_version=TEXT, settings=TEXT), ("model_version",)
)


def load_models(source: Source, *versions: str) -> list[Ensemble]:
    """Load the given versions in order, or all models if none are given. Raise if a version is missing."""
    nodes = source.read(MODEL_NODES)
    if versions:
        nodes = nodes.filter(col("model_version").isin(*versions))
    nodes_by_version = defaultdict(list)
    for version, *fields in nodes.collect():
        nodes_by_version[version].append(Node(*fields))
    missing_versions = [
        version for version in versions if version not in nodes_by_version
    ]
    if missing_versions:
        raise ModelError(f"no saved model {', '.join(missing_versions)}")
    return [
        Ensemble(version, nodes_by_version[version])
        for version in versions or sorted(nodes_by_version)
    ]


def load_model(source: Source, version: str) -> Ensemble:
    return load_models(source, version)[0]


def evaluate_saved_models(
    source: Source, evaluate: Callable[[list[Ensemble]], DataFrame]
) -> DataFrame:
    """Run ``evaluate`` on all saved models in batches of about ``NODES_PER_PASS`` nodes and union the results."""
    batches: list[list[str]] = [[]]
    remaining_capacity = NODES_PER_PASS
    for version, node_count in sorted(
        source.read(MODEL_NODES).groupBy("model_version").count().collect()
    ):
        if batches[-1] and node_count > remaining_capacity:
            batches.append([])
            remaining_capacity = NODES_PER_PASS
        batches[-1].append(version)
        remaining_capacity -= node_count
    results = [
        materialize(evaluate(load_models(source, *batch)), "measured")
        for batch in batches[:-1]
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df),
        results,
        evaluate(load_models(source, *batches[-1])),
    )


def save_models(folder: Folder, *models: Ensemble) -> None:
    """Upsert the models by version in a single write, leaving other versions unchanged."""
    folder.table(MODEL_NODES).upsert(node_table(folder.spark, models))


def save_settings(folder: Folder, version: str, settings: Boosting) -> None:
    """Save a model version's training settings as JSON."""
    rows = [(version, json.dumps(asdict(settings)))]
    folder.table(MODEL_SETTINGS).upsert(
        create_local_df(folder.spark, rows, MODEL_SETTINGS.schema)
    )


def node_table(spark: SparkSession, models: Iterable[Ensemble]) -> DataFrame:
    """Convert models to a DataFrame with the ``MODEL_NODES`` schema."""
    rows = [(model.version, *node) for model in models for node in model.nodes()]
    return create_local_df(spark, rows, MODEL_NODES.schema)


def split_importance(nodes: DataFrame, top_n: int = TOP_FACTORS) -> DataFrame:
    """Compute the split count, share of splits and rank per model and feature, including unused features."""
    feature_structs = ", ".join(
        f"struct({slot} AS slot, '{name}' AS feature, count_if(slot = {slot}) AS importance)"
        for slot, name in enumerate(FEATURES)
    )
    split_counts = nodes.groupBy("model_version").agg(
        expr(f"array({feature_structs}) AS features")
    )
    model_window = Window.partitionBy("model_version")
    ranked = split_counts.selectExpr("model_version", "inline(features)").select(
        "*",
        try_divide("importance", F.sum("importance").over(model_window)).alias(
            "weight"
        ),
        row_number()
        .over(model_window.orderBy(desc("importance"), "slot"))
        .cast("long")
        .alias("importance_rank"),
    )
    return ranked.withColumn("is_top", col("importance_rank") <= top_n)
