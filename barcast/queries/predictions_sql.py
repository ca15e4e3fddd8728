"""DuckDB SQL equivalents of the prediction queries."""

from barcast.queries.common import AS_OF, CURRENT_MODEL
from barcast.queries.common_sql import (
    DRAFTS_CTE,
    LATEST_STORED_FEATURES_CTE,
    EXPLANATIONS_CTE,
    scored,
    build_query,
)

SCORE_LATEST = build_query(
    LATEST_STORED_FEATURES_CTE,
    scored("latest", version=CURRENT_MODEL),
    "SELECT asset_id, symbol, trading_date, prob_up, direction, confidence FROM scored",
)

TOP_PREDICTIONS = build_query(
    LATEST_STORED_FEATURES_CTE,
    scored("latest", version=CURRENT_MODEL),
    f"""
    SELECT sector, direction,
        row_number() OVER (PARTITION BY sector, direction ORDER BY round(confidence, 12) DESC, asset_id) AS place,
        asset_id, symbol, confidence
    FROM scored WHERE trading_date = DATE '{AS_OF}' QUALIFY place <= 10""",
)

STALE_PREDICTIONS = build_query(
    LATEST_STORED_FEATURES_CTE,
    scored("latest", version=CURRENT_MODEL),
    """
    SELECT asset_id, symbol, trading_date, count(*) AS later_dates, direction, confidence
    FROM scored JOIN (SELECT DISTINCT trading_date AS day FROM bars) ON day > trading_date GROUP BY ALL""",
)

DESCRIBE_FEATURES = build_query(
    LATEST_STORED_FEATURES_CTE,
    EXPLANATIONS_CTE,
    "SELECT asset_id, feature, feature_value, explanation FROM sentences",
)

INSIGHT_RECORDS = build_query(
    LATEST_STORED_FEATURES_CTE, DRAFTS_CTE, "SELECT * FROM drafts"
)

FACTOR_RECORDS = build_query(
    LATEST_STORED_FEATURES_CTE, DRAFTS_CTE, "SELECT * FROM draft_factors"
)
