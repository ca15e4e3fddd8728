"""DuckDB reference SQL for the dataset queries."""

from barcast.queries.common_sql import (
    ALL_BARS_CTE,
    FEATURE_LIST,
    FEATURE_NAMES_CTE,
    MATRIX_CTE,
    MERGED_BARS_CTE,
    PANEL_CTE,
    format_each,
    build_query,
)
from barcast.schemas import DATASET, FEATURES

_COLUMNS = ", ".join(DATASET.columns)
_FEATURE_VALUES_CTE = f"""{MATRIX_CTE}, {FEATURE_NAMES_CTE},
feature_values AS (SELECT side, feature, [{FEATURE_LIST}][slot + 1] AS v FROM matrix, feature_names)"""

BUILD_TRAINING_DATASET = build_query(
    ALL_BARS_CTE, PANEL_CTE, f"SELECT {_COLUMNS} FROM dataset"
)

REFRESH_DATASET = build_query(
    f"first_keys AS (SELECT asset_id, trading_date, true AS was_there FROM ({BUILD_TRAINING_DATASET}))",
    MERGED_BARS_CTE,
    PANEL_CTE,
    f"""
    SELECT {_COLUMNS}, was_there IS NULL AS is_new
    FROM dataset LEFT JOIN first_keys USING (asset_id, trading_date)""",
)

DATASET_PROFILE = build_query(
    ALL_BARS_CTE,
    PANEL_CTE,
    """
    SELECT (SELECT count(*) FROM assets) AS assets_loaded,
        (SELECT count(*) FROM asset_prices) AS price_rows,
        (SELECT count(*) FROM asset_prices) - (SELECT count(*) FROM bars) AS repeated_rows,
        (SELECT count(*) FROM technical WHERE ma_50 IS NULL) AS no_ma_50,
        (SELECT count(ma_50) FROM technical WHERE volatility_20d IS NULL) AS no_volatility,
        (SELECT count(ma_50 + volatility_20d) FROM technical WHERE target_next_return IS NULL) AS no_target,
        count(*) AS rows_kept, min(trading_date) AS first_date, max(trading_date) AS last_date,
        count(DISTINCT asset_id) AS distinct_assets
    FROM dataset""",
)

FEATURE_MATRIX = build_query(
    MATRIX_CTE,
    f"SELECT asset_id, trading_date, side, {FEATURE_LIST}, label FROM matrix",
)

SPLIT_PROFILE = build_query(
    MATRIX_CTE,
    f"""
    SELECT side, split_date, count(*) AS row_count, count(DISTINCT trading_date) AS dates,
        count(DISTINCT asset_id) AS assets, min(trading_date) AS first_date, max(trading_date) AS last_date,
        avg(label) AS up_share, count(*) FILTER ({format_each("{0} IS NULL", FEATURES, " OR ")}) AS incomplete_rows
    FROM matrix GROUP BY ALL""",
)

FEATURE_PROFILE = build_query(
    _FEATURE_VALUES_CTE,
    """
    SELECT side, feature, count(v) AS present, count(*) - count(v) AS missing, min(v) AS min_value,
        max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS sd_value, median(v) AS median_value
    FROM feature_values GROUP BY ALL""",
)

FEATURE_DRIFT = build_query(
    _FEATURE_VALUES_CTE,
    "rounded AS (SELECT side, feature, round(v, 9) AS v FROM feature_values WHERE v IS NOT NULL)",
    """edges AS (
        SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT feature, list(v ORDER BY v) AS sorted FROM rounded WHERE side = 'train' GROUP BY ALL))""",
    """binned AS (
        SELECT side, feature, coalesce(len([edge FOR edge IN edges IF edge < v]), 0) AS bin
        FROM rounded LEFT JOIN edges USING (feature))""",
    """counts AS (
        SELECT feature, bin, count(*) FILTER (side = 'train') AS train, count(*) FILTER (side = 'test') AS test
        FROM (FROM feature_names, range(10) bins(bin)) LEFT JOIN binned USING (feature, bin) GROUP BY ALL)""",
    """
    SELECT feature, sum(train)::BIGINT AS train_values, sum(test)::BIGINT AS test_values,
        CASE WHEN train_values > 0 AND test_values > 0 THEN sum((q - p) * ln(q / p)) END AS psi
    FROM (
        SELECT *, (train + 1) / (sum(train) OVER whole + 10) AS p, (test + 1) / (sum(test) OVER whole + 10) AS q
        FROM counts WINDOW whole AS (PARTITION BY feature))
    GROUP BY feature""",
)

FEATURE_CORRELATIONS = build_query(
    MATRIX_CTE,
    FEATURE_NAMES_CTE,
    "variables AS (FROM feature_names UNION ALL SELECT 15, 'target_next_return')",
    f"vectors AS (SELECT [{FEATURE_LIST}, target_next_return] AS v FROM matrix WHERE side = 'train')",
    """
    SELECT name_a, name_b, count(x + y) AS pair_rows, nullif(corr(x, y), 'nan'::DOUBLE) AS correlation
    FROM (
        SELECT a.feature AS name_a, b.feature AS name_b, v[a.slot + 1] AS x, v[b.slot + 1] AS y
        FROM variables a JOIN variables b ON a.slot < b.slot LEFT JOIN vectors ON true)
    GROUP BY ALL""",
)
