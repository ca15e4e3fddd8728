"""DuckDB SQL equivalents of the feature queries."""

from barcast.queries.common import AS_OF
from barcast.queries.common_sql import (
    ALL_BARS_CTE,
    FEATURE_LIST,
    FEATURE_NAMES_CTE,
    LATEST_FEATURES_CTE,
    LATEST_STORED_FEATURES_CTE,
    PANEL_CTE,
    STORED_PRICES_CTE,
    TECHNICAL_CTE,
    format_each,
    build_lookback_cte,
    build_query,
)
from barcast.schemas import BENCHMARKS, INDICATORS, REQUIRED_FEATURES, TARGETS

TECHNICAL_FEATURES = build_query(
    ALL_BARS_CTE,
    TECHNICAL_CTE,
    f"SELECT asset_id, trading_date, close_price, volume, {', '.join(INDICATORS + TARGETS)} FROM technical",
)

RSI_COMPONENTS = build_query(
    ALL_BARS_CTE,
    TECHNICAL_CTE,
    "SELECT asset_id, trading_date, price_delta, avg_gain, avg_loss, rsi_14 FROM technical",
)

ADJUSTED_PRICE_FEATURES = build_query(
    STORED_PRICES_CTE,
    f"raw AS (WITH bars AS (FROM stored), {TECHNICAL_CTE} FROM technical)",
    f"""adjusted AS (
        WITH bars AS (SELECT * REPLACE (adjusted_close AS close_price) FROM stored), {TECHNICAL_CTE}
        FROM technical)""",
    """
    SELECT asset_id, trading_date, a.return_1d, a.return_5d, a.return_10d, a.return_20d, a.ma_20, a.ma_50,
        a.price_vs_ma20, a.volatility_5d, a.volatility_20d, a.rsi_14, a.target_next_return,
        a.target_next_direction,
        CASE WHEN a.target_next_return IS NOT NULL AND raw.target_next_return IS NOT NULL
            THEN a.target_next_direction != raw.target_next_direction END AS label_changed
    FROM adjusted a JOIN raw USING (asset_id, trading_date)""",
)

CROSS_SECTIONAL_FEATURES = build_query(
    ALL_BARS_CTE,
    PANEL_CTE,
    f"SELECT asset_id, trading_date, sector, return_1d, {', '.join(BENCHMARKS)} FROM panel",
)

LATEST_RELATIVE_PERFORMANCE = build_query(
    ALL_BARS_CTE,
    LATEST_FEATURES_CTE,
    f"SELECT asset_id, trading_date, symbol, sector, return_1d, {', '.join(BENCHMARKS)} FROM newest",
)

MARKET_RETURN = build_query(
    ALL_BARS_CTE,
    TECHNICAL_CTE,
    """
    SELECT trading_date, count(*) AS bars, count(return_1d) AS with_return, avg(return_1d) AS market_return_1d
    FROM technical GROUP BY ALL""",
)

SECTOR_RETURN = build_query(
    ALL_BARS_CTE,
    TECHNICAL_CTE,
    """
    SELECT trading_date, sector, count(*) AS bars, count(return_1d) AS with_return,
        avg(return_1d) AS sector_return_1d
    FROM technical JOIN assets ON asset_id = id WHERE sector IS NOT NULL GROUP BY ALL""",
)

SECTOR_ROTATION = build_query(
    f"""sector_days AS (
        SELECT *, date_trunc('month', trading_date)::DATE AS month_start
        FROM ({SECTOR_RETURN}) WHERE sector_return_1d IS NOT NULL)""",
    f"""market_months AS (
        SELECT date_trunc('month', trading_date)::DATE AS month_start,
            product(1 + market_return_1d) - 1 AS market_month_return
        FROM ({MARKET_RETURN}) GROUP BY ALL)""",
    """sector_months AS (
        SELECT month_start, sector, product(1 + sector_return_1d) - 1 AS sector_month_return
        FROM sector_days GROUP BY ALL)""",
    """
    SELECT *, sector_month_return - market_month_return AS excess_return,
        (SELECT 100 * product(1 + sector_return_1d) FROM sector_days d
         WHERE d.sector = m.sector AND d.month_start <= m.month_start) AS index_level,
        rank() OVER (PARTITION BY month_start ORDER BY round(sector_month_return, 9) DESC) AS sector_rank
    FROM sector_months m JOIN market_months USING (month_start)""",
)

LATEST_FEATURES = build_query(
    LATEST_STORED_FEATURES_CTE,
    f"SELECT asset_id, trading_date, symbol, sector, {FEATURE_LIST}, volume_filled FROM latest",
)

REJECTED_ASSETS = build_query(
    LATEST_STORED_FEATURES_CTE,
    f"""
    SELECT asset_id, symbol, trading_date, bar_count AS bars,
        {format_each("if({0} IS NULL, ['{0}'], [])", REQUIRED_FEATURES, " || ")} AS missing_features
    FROM newest ANTI JOIN latest USING (asset_id)""",
)

TRAIN_SERVE_SKEW = build_query(
    STORED_PRICES_CTE,
    FEATURE_NAMES_CTE,
    f"""serving AS (
        WITH {build_lookback_cte("stored", AS_OF)}, {LATEST_FEATURES_CTE}
        SELECT asset_id, trading_date, [{FEATURE_LIST}] AS served FROM filled)""",
    f"""training AS (
        WITH bars AS (FROM stored), {PANEL_CTE}
        SELECT asset_id, trading_date, [{FEATURE_LIST}] AS trained FROM panel)""",
    """
    SELECT feature, count(asset_id) AS assets,
        count(asset_id) FILTER (abs(s - t) <= 1e-9) AS same,
        count(asset_id) FILTER (abs(s - t) > 1e-9) AS different,
        count(asset_id) FILTER (s IS NULL AND t IS NOT NULL) AS serving_null,
        count(asset_id) FILTER (s IS NOT NULL AND t IS NULL) AS training_null,
        count(asset_id) FILTER (s IS NULL AND t IS NULL) AS both_null
    FROM (
        SELECT feature, asset_id, served[slot + 1] AS s, trained[slot + 1] AS t
        FROM feature_names LEFT JOIN (FROM serving JOIN training USING (asset_id, trading_date)) ON true)
    GROUP BY ALL""",
)
