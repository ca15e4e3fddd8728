"""Connected components over an edge list of id pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barcast.llm.tables import checkpoint_table


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with its minimum reachable id, ``component``.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., SoCC
    2014). No step increases the edge count or collects a node's neighbours. Both sides of each join are
    checkpointed tables, which lets adaptive query execution split the skewed key at a large star's centre.
    """
    edges_df = _canonicalize_edges(pairs_df)
    is_large_star = True
    while True:
        adjacency_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        labels_df = adjacency_df.groupBy("node").agg(
            expr("least(node, min(other)) AS component"), expr("count(*) AS degree")
        )
        labels_df = checkpoint_table(labels_df, "least-neighbours")
        if labels_df.filter("component < node AND degree > 1").count() == 0:
            return labels_df.select("node", "component")
        if is_large_star:
            next_edges_df = edges_df.join(labels_df, expr("low = node")).select(
                "high", "component"
            )
        else:
            next_edges_df = edges_df.join(labels_df, expr("high = node")).selectExpr(
                "explode(array(high, low))", "component"
            )
        edges_df = _canonicalize_edges(next_edges_df)
        is_large_star = not is_large_star


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = (
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    return checkpoint_table(canonical_df.distinct(), "edges")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component labels after adding the given edges, computed locally within a task.

    Each label is the minimum index in its component.
    """
    labels = labels.copy()
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def min_ids_by_label(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum id among the elements with the same label."""
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]
