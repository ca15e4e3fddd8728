"""DuckDB SQL equivalents of the publishing queries."""

from datetime import timedelta

from barcast.queries.common import BACKFILL_DATE_RANGE
from barcast.queries.common_sql import (
    ACTUAL_DIRECTION,
    ALL_BARS_CTE,
    DRAFTS_CTE,
    INSIGHT_INVENTORY_SELECT,
    LATEST_FEATURES_CTE,
    LATEST_STORED_FEATURES_CTE,
    NEXT_RETURNS_CTE,
    PANEL_CTE,
    PUBLISHED_CTE,
    REQUESTS_CTE,
    PREDICTED_DIRECTION,
    STORED_PRICES_CTE,
    build_lookback_cte,
    build_query,
)
from barcast.queries.prices_sql import SPLIT_JUMPS

PUBLISH_INSIGHTS = build_query(
    LATEST_STORED_FEATURES_CTE,
    DRAFTS_CTE,
    PUBLISHED_CTE,
    """
    SELECT asset_id, event_date, insight_id, action, title, summary, confidence, model_version,
        factor_type, factor_name, factor_value, weight, explanation
    FROM published JOIN final_factors ON id = insight_id""",
)

RESUME_PUBLISH = build_query(
    LATEST_STORED_FEATURES_CTE, DRAFTS_CTE, PUBLISHED_CTE, INSIGHT_INVENTORY_SELECT
)

_RUN_DATES = [
    BACKFILL_DATE_RANGE[0] + timedelta(day_offset)
    for day_offset in range((BACKFILL_DATE_RANGE[1] - BACKFILL_DATE_RANGE[0]).days + 1)
]
_RUN_SUBQUERIES = (
    f"(WITH {build_lookback_cte('stored', run_date)}, {LATEST_FEATURES_CTE}, {DRAFTS_CTE} SELECT *, DATE '{run_date}' AS as_of FROM drafts)"
    for run_date in _RUN_DATES
)

BACKFILL_PREDICTIONS = build_query(
    STORED_PRICES_CTE,
    f"all_runs AS ({' UNION ALL '.join(_RUN_SUBQUERIES)})",
    """
    SELECT asset_id, event_date, max(as_of) AS as_of, count(*) AS runs, arg_max(r.title, as_of) AS title,
        arg_max(r.confidence, as_of) AS confidence, if(id IS NULL, 'inserted', 'updated') AS action,
        3::BIGINT AS factor_rows
    FROM all_runs r LEFT JOIN (FROM insights WHERE insight_type = 'predictive') USING (asset_id, event_date)
    GROUP BY asset_id, event_date, id""",
)

UPSERT_INSIGHTS = build_query(
    REQUESTS_CTE, PUBLISHED_CTE, "SELECT * FROM final_insights"
)

REPLACE_FACTORS = build_query(
    REQUESTS_CTE,
    PUBLISHED_CTE,
    """
    SELECT insight_id, CASE WHEN action IS DISTINCT FROM 'inserted' THEN insight_id END AS stored_id,
        asset_id, event_date, factor_type, factor_name, factor_value, weight, explanation, origin
    FROM final_factors LEFT JOIN final_insights ON insight_id = id""",
)

PUBLISH_OUTCOME = build_query(
    REQUESTS_CTE,
    """
    SELECT run_name, count(*) - count(reason) AS success, count(reason) AS failed,
        count(*) FILTER (reason = 'no_asset') AS no_asset,
        count(*) FILTER (reason = 'no_date') AS no_date,
        count(*) FILTER (reason = 'bad_confidence') AS bad_confidence,
        success = 0 AND failed > 0 AS run_failed
    FROM requests GROUP BY run_name""",
)

PUBLISH_TO_DATABASE = build_query(
    REQUESTS_CTE,
    """
    SELECT asset_id,
        (SELECT count(*) FROM drafts d WHERE d.asset_id = r.asset_id) AS delivered,
        (SELECT count(*) FROM draft_factors f WHERE f.asset_id = r.asset_id) AS factor_rows,
        count(reason) AS failed, min(reason) AS first_error
    FROM requests r GROUP BY asset_id""",
)

REPAIR_FACTORS = build_query(
    "ids AS (SELECT id AS insight_id FROM insights UNION SELECT insight_id FROM insight_factors)",
    "distinct_rows AS (SELECT DISTINCT * FROM insight_factors)",
    """counts AS (
        SELECT insight_id,
            (SELECT count(*) FROM insight_factors f WHERE f.insight_id = ids.insight_id) AS factor_rows,
            (SELECT count(*) FROM distinct_rows f WHERE f.insight_id = ids.insight_id) AS distinct_factors
        FROM ids)""",
    """
    SELECT insight_id,
        CASE WHEN id IS NULL THEN 'orphan'
             WHEN insight_type = 'predictive' AND factor_rows = 0 THEN 'no_factors'
             WHEN factor_rows > distinct_factors THEN 'copies' ELSE 'ok' END AS status,
        factor_rows, distinct_factors, if(id IS NULL, 0, distinct_factors) AS kept_rows
    FROM counts LEFT JOIN insights ON insight_id = id""",
)

PUBLISHED_HIT_RATE = build_query(
    ALL_BARS_CTE,
    NEXT_RETURNS_CTE,
    f"""
    SELECT model_version, date_trunc('month', event_date)::DATE AS month_start, count(*) AS published,
        count(hit) AS judged, count(*) FILTER (hit) AS correct, correct / nullif(judged, 0) AS hit_rate,
        avg(confidence) FILTER (hit IS NOT NULL AND confidence BETWEEN 0 AND 1) AS mean_confidence
    FROM (
        SELECT *, {PREDICTED_DIRECTION} = {ACTUAL_DIRECTION} AS hit
        FROM insights LEFT JOIN next_moves USING (asset_id, event_date) WHERE insight_type = 'predictive')
    GROUP BY model_version, month_start""",
)

PUBLISH_COVERAGE = build_query(
    """predictions AS (
        SELECT asset_id, event_date AS trading_date, id FROM insights
        WHERE insight_type = 'predictive' AND asset_id IS NOT NULL AND event_date IS NOT NULL)""",
    """days AS (
        SELECT trading_date, count(DISTINCT asset_id) AS priced_assets,
            count(DISTINCT asset_id) FILTER (id IS NOT NULL) AS predicted_assets
        FROM asset_prices LEFT JOIN predictions USING (asset_id, trading_date)
        WHERE trading_date >= (SELECT min(trading_date) FROM predictions) GROUP BY ALL)""",
    """
    SELECT * EXCLUDE (stretch), predicted_assets / priced_assets AS coverage,
        count(*) FILTER (predicted_assets = 0) OVER (PARTITION BY stretch ORDER BY trading_date) AS silent_dates
    FROM (SELECT *, sum(predicted_assets) OVER (ORDER BY trading_date) AS stretch FROM days)""",
)

LATEST_INSIGHT_CARDS = build_query(
    """newest AS (
        FROM insights WHERE insight_type = 'predictive' AND event_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY event_date DESC, id DESC) = 1)""",
    """lists AS (
        SELECT insight_id,
            list(struct_pack(factor_name, factor_value, weight, explanation)
                 ORDER BY weight DESC NULLS LAST, factor_name, factor_value, explanation) AS factors
        FROM (SELECT DISTINCT * EXCLUDE (factor_type) FROM insight_factors) GROUP BY ALL)""",
    """
    SELECT a.id AS asset_id, symbol, n.id AS insight_id, event_date, title, confidence,
        coalesce(factors, []) AS factors
    FROM assets a LEFT JOIN newest n ON n.asset_id = a.id LEFT JOIN lists ON lists.insight_id = n.id""",
)

EXPLAIN_PAST_MOVES = build_query(
    ALL_BARS_CTE,
    PANEL_CTE,
    f"""unusual AS (
        SELECT asset_id, trading_date AS event_date, return_1d, market_return_1d AS market_part,
            if(sector IS NULL, 0, sector_return_1d - market_return_1d) AS sector_part
        FROM (SELECT *, lag(volatility_20d) OVER (PARTITION BY asset_id ORDER BY trading_date) AS usual FROM panel)
        ANTI JOIN ({SPLIT_JUMPS}) USING (asset_id, trading_date)
        WHERE close_price > 0 AND usual > 1e-6 AND abs(return_1d) > 3 * usual)""",
    """noted AS (
        SELECT asset_id, event_date, count(DISTINCT id) AS given_notes, count(insight_id) AS given_factors
        FROM insights LEFT JOIN insight_factors ON insight_id = id WHERE insight_type = 'historical' GROUP BY ALL)""",
    """
    SELECT unusual.*, return_1d - market_part - sector_part AS own_part,
        if(given_notes IS NULL, 'inserted', 'kept') AS action, coalesce(given_notes, 1) AS notes,
        coalesce(given_factors, 3) AS factor_rows
    FROM unusual LEFT JOIN noted USING (asset_id, event_date)""",
)
