"""Retraining pipeline: build the dataset, train a model and publish its predictions."""

from __future__ import annotations

from datetime import date

from barcast.models.training import FULL_SIZE, Boosting
from barcast.plans.dataset import build_dataset
from barcast.plans.publish import PublishReport, publish
from barcast.plans.train import train
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Folder, Source

STAGES = ("build", "train", "publish")


def retrain(
    source: Source,
    tables: Folder,
    version: str,
    as_of: date,
    config: Boosting = FULL_SIZE,
    start_at: str = "build",
) -> PublishReport:
    """Run the stages starting from ``start_at``; a failed stage aborts the remaining ones.

    Stages share state only through ``tables``, so a restart can resume from the stored dataset or
    the saved model.
    """
    remaining_stages = STAGES[STAGES.index(start_at) :]
    if "build" in remaining_stages:
        build_dataset(source, tables)
    if "train" in remaining_stages:
        train(tables, tables, version, config)
    return publish(source, tables, InsightStore(tables), version, as_of)
