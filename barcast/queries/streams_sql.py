"""DuckDB SQL equivalents of the streaming queries, computing their final results in batch over the full input."""

from barcast.queries.common import CURRENT_MODEL, FEED_AS_OF
from barcast.queries.common_sql import (
    ACTUAL_DIRECTION,
    INSIGHT_INVENTORY_SELECT,
    LATEST_FEATURES_CTE,
    MERGED_PRICES_CTE,
    MERGED_BARS_CTE,
    NEXT_RETURNS_CTE,
    BAR_VALUE_LIST,
    PANEL_CTE,
    PUBLISHED_CTE,
    REQUESTS_CTE,
    PREDICTED_DIRECTION,
    UPDATES_CTE,
    build_lookback_cte,
    scored,
    build_query,
)
from barcast.schemas import INDICATORS

STREAM_PRICE_BARS = build_query(
    UPDATES_CTE,
    f"SELECT asset_id, trading_date, {BAR_VALUE_LIST}, update_id, sent_at FROM winners",
)

STREAM_FEED_HEALTH = build_query(
    UPDATES_CTE,
    """
    SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, feed_kind,
        count(*) AS updates, count(reason) AS invalid,
        count(*) FILTER (reason IS NULL AND volume IS NULL) AS no_volume,
        count(*) FILTER (reason IS NULL AND trading_date < make_timestamp(epoch_us(sent_at))::DATE) AS backdated
    FROM parsed GROUP BY ALL""",
)

STREAM_INDICATORS = build_query(
    MERGED_BARS_CTE,
    LATEST_FEATURES_CTE,
    f"SELECT asset_id, trading_date, close_price, volume, {', '.join(INDICATORS)} FROM newest",
)

STREAM_SECTOR_RETURNS = build_query(
    MERGED_BARS_CTE,
    PANEL_CTE,
    """
    SELECT trading_date, sector, count(*) AS bars, count(return_1d) AS with_return,
        avg(return_1d) AS sector_return_1d, max(market_return_1d) AS market_return_1d
    FROM panel WHERE sector IS NOT NULL GROUP BY ALL""",
)

STREAM_LIVE_PREDICTIONS = build_query(
    MERGED_PRICES_CTE,
    build_lookback_cte("merged", FEED_AS_OF),
    LATEST_FEATURES_CTE,
    scored("latest", version=CURRENT_MODEL),
    "SELECT asset_id, symbol, trading_date, prob_up, direction, confidence, volume_filled FROM scored",
)

STREAM_PUBLISH_INSIGHTS = build_query(
    REQUESTS_CTE, PUBLISHED_CTE, INSIGHT_INVENTORY_SELECT
)

STREAM_PREDICTION_OUTCOMES = build_query(
    MERGED_BARS_CTE,
    NEXT_RETURNS_CTE,
    REQUESTS_CTE,
    f"""
    SELECT asset_id, event_date, request_id, {PREDICTED_DIRECTION} AS direction, next_date, next_return,
        direction = {ACTUAL_DIRECTION} AS correct
    FROM drafts LEFT JOIN next_moves USING (asset_id, event_date)""",
)
