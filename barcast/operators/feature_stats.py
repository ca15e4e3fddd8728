"""Distribution statistics for model features. Inputs are model matrices unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, expr, floor

from barcast.operators.matrix import filter_train_split
from barcast.operators.quantiles import get_values_at_ranks
from barcast.operators.sketches import limit_sketch_partitions
from barcast.runtime.literals import create_local_df
from barcast.schemas import FEATURES

MATCH_TOLERANCE = 1e-9


def all_features(spark: SparkSession) -> DataFrame:
    """Return one row per model feature, with its index (``slot``) and name (``feature``)."""
    return create_local_df(spark, list(enumerate(FEATURES)), "slot int, feature string")


def summarize_features(matrix: DataFrame) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation and exact median per split and feature."""
    group_cols = ["side", "slot"]
    values = _unpivot_features(matrix, "side")
    stats = values.groupBy(*group_cols).agg(
        expr("count(value) AS present"),
        expr("count_if(value IS NULL) AS missing"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("avg(value) AS mean_value"),
        expr("stddev_samp(value) AS sd_value"),
    )
    median_bounds = get_values_at_ranks(
        values, group_cols, lambda count: [ceil(count / 2), floor(count / 2) + 1]
    )
    summary = stats.join(median_bounds, group_cols, "left").join(
        all_features(matrix.sparkSession), "slot"
    )
    median_sql = "(picked[0] + picked[1]) / 2 AS median_value"
    return summary.selectExpr(
        "side", "feature", *stats.columns[len(group_cols) :], median_sql
    )


def population_stability(matrix: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each feature's population stability index (PSI), test versus train, on train quantile bins.

    Values are rounded to nine decimals so floating-point error cannot put equal values in different
    bins. Add-one smoothing keeps the index finite when a bin is empty.
    """
    non_null_values = _unpivot_features(matrix, "side").filter("value IS NOT NULL")
    values = non_null_values.withColumn("value", expr("rint(value * 1e9) / 1e9"))
    edges = get_values_at_ranks(
        filter_train_split(values),
        ["slot"],
        lambda count: [ceil(count * k / num_bins) for k in range(1, num_bins)],
    )
    bin_index = expr(
        " + ".join(f"int(picked[{k}] < value)" for k in range(num_bins - 1))
    )
    bin_counts = (
        values.join(broadcast(edges), "slot", "left")
        .groupBy("slot", bin_index)
        .agg(
            expr("count_if(side = 'train') AS train"),
            expr("count_if(side = 'test') AS test"),
        )
    )
    histograms = bin_counts.groupBy("slot").agg(
        expr("sum(train) AS train_values"),
        expr("sum(test) AS test_values"),
        expr("collect_list(struct(train, test)) AS used"),
    )
    padded_bins_sql = f"concat(used, array_repeat(struct(0L AS train, 0L AS test), {num_bins} - size(used)))"
    train_share, test_share = (
        f"((bin.{split} + 1) / ({split}_values + {num_bins}))"
        for split in ("train", "test")
    )
    psi_sql = f"aggregate({padded_bins_sql}, 0d, (total, bin) -> total + ({test_share} - {train_share}) * ln({test_share} / {train_share}))"
    return (
        all_features(matrix.sparkSession)
        .join(histograms, "slot", "left")
        .selectExpr(
            "feature",
            "zeroifnull(train_values) AS train_values",
            "zeroifnull(test_values) AS test_values",
            f"if(train_values > 0 AND test_values > 0, {psi_sql}, null) AS psi",
        )
    )


def quantile_edges(
    df: DataFrame, num_bins: int = 255, accuracy: int = 4000
) -> DataFrame:
    """Compute ``num_bins`` quantile bins per feature and return their edges, within ``1 / accuracy`` in rank."""
    percentiles_sql = ", ".join(f"{k / num_bins}d" for k in range(1, num_bins))
    sketches = (
        _unpivot_features(limit_sketch_partitions(df))
        .groupBy("slot")
        .agg(
            expr("count(value) AS value_count"),
            expr(
                f"percentile_approx(value, array({percentiles_sql}), {accuracy}) AS edges"
            ),
        )
    )
    edges = sketches.join(all_features(df.sparkSession), "slot").selectExpr(
        "*", "posexplode(edges)"
    )
    return edges.selectExpr(
        "feature", "pos + 1 AS edge_no", "value_count", "col AS edge"
    )


def compare_features(serving_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Count serving/training matches, mismatches and nulls per feature. Both inputs have one row per asset."""
    pairs_sql = ", ".join(
        f"struct(serving.{name} AS served, training.{name} AS trained)"
        for name in FEATURES
    )
    joined_df = serving_df.alias("serving").join(
        training_df.alias("training"), "asset_id"
    )
    values = joined_df.selectExpr(
        f"posexplode(array({pairs_sql})) AS (slot, pair)"
    ).select("slot", "pair.*")
    counts = values.groupBy("slot").agg(
        expr("count(*) AS assets"),
        expr(f"count_if(abs(served - trained) <= {MATCH_TOLERANCE}) AS same"),
        expr(f"count_if(abs(served - trained) > {MATCH_TOLERANCE}) AS different"),
        expr("count_if(served IS NULL AND trained IS NOT NULL) AS serving_null"),
        expr("count_if(served IS NOT NULL AND trained IS NULL) AS training_null"),
        expr("count_if(served IS NULL AND trained IS NULL) AS both_null"),
    )
    return (
        all_features(serving_df.sparkSession)
        .join(counts, "slot", "left")
        .drop("slot")
        .fillna(0)
    )


def _unpivot_features(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.selectExpr(
        *id_cols, f"posexplode(array({', '.join(FEATURES)})) AS (slot, value)"
    )
