"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They follow each definition as literally as possible and ignore scalability, so they share no optimizations
with the Spark code they validate. The source tables must be registered under their original names.
"""

from __future__ import annotations

from barcast.queries.common import AS_OF, CURRENT_MODEL
from barcast.schemas import BAR_VALUE_COLUMNS, FEATURES, REQUIRED_FEATURES

BAR_VALUE_LIST = ", ".join(BAR_VALUE_COLUMNS)
FEATURE_LIST = ", ".join(FEATURES)


def build_query(*parts: str) -> str:
    """Combine CTEs and a final SELECT into one query."""
    *ctes, select = parts
    return f"WITH {', '.join(ctes)}\n{select}"


def format_each(
    template: str, values: tuple[object, ...], separator: str = ", "
) -> str:
    """Substitute each value for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def _full_window_sql(agg_func: str, expr: str, window_size: int) -> str:
    frame = f"OVER (history ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({expr}) {frame} = {window_size} THEN {agg_func}({expr}) {frame} END"


STORED_PRICES_CTE = f"""
stored AS (
    SELECT DISTINCT asset_id, trading_date, {format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", BAR_VALUE_COLUMNS)}
    FROM asset_prices)"""

ALL_BARS_CTE = f"{STORED_PRICES_CTE}, bars AS (FROM stored)"


def build_lookback_cte(table: str, as_of: object) -> str:
    """Build a ``bars`` CTE that filters ``table`` to the 180-day lookback window ending on ``as_of``."""
    return f"bars AS (FROM {table} WHERE trading_date BETWEEN DATE '{as_of}' - 180 AND DATE '{as_of}')"


TECHNICAL_CTE = f"""
moves AS (
    SELECT *,
        {format_each("close_price / nullif(lag(close_price, {0}) OVER history, 0) - 1 AS return_{0}d", (1, 5, 10, 20))},
        volume / nullif(lag(volume) OVER history, 0) - 1 AS volume_change_1d,
        close_price - lag(close_price) OVER history AS price_delta
    FROM bars WINDOW history AS (PARTITION BY asset_id ORDER BY trading_date)),
windows AS (
    SELECT *,
        {", ".join(f"{_full_window_sql('avg', 'close_price', n)} AS ma_{n}" for n in (5, 10, 20, 50))},
        {", ".join(f"{_full_window_sql('stddev_samp', 'return_1d', n)} AS volatility_{n}d" for n in (5, 20))},
        {_full_window_sql("avg", "volume", 20)} AS volume_ma_20,
        {_full_window_sql("avg", "(abs(price_delta) + price_delta) / 2", 14)} AS avg_gain,
        {_full_window_sql("avg", "(abs(price_delta) - price_delta) / 2", 14)} AS avg_loss,
        lead(return_1d) OVER history AS target_next_return
    FROM moves WINDOW history AS (PARTITION BY asset_id ORDER BY trading_date)),
technical AS (
    SELECT *,
        close_price / nullif(ma_20, 0) - 1 AS price_vs_ma20,
        volume / nullif(volume_ma_20, 0) - 1 AS volume_vs_avg,
        100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi_14,
        (high_price - low_price) / nullif(close_price, 0) AS high_low_range,
        CASE WHEN target_next_return > 0 THEN 1 ELSE 0 END::BIGINT AS target_next_direction
    FROM windows)"""

PANEL_CTE = f"""{TECHNICAL_CTE},
benchmarked AS (
    SELECT technical.*, assets.*,
        avg(return_1d) OVER (PARTITION BY trading_date) AS market_return_1d,
        CASE WHEN sector IS NOT NULL
            THEN avg(return_1d) OVER (PARTITION BY trading_date, sector) END AS sector_return_1d
    FROM technical LEFT JOIN assets ON asset_id = id),
panel AS (
    SELECT *,
        return_1d - market_return_1d AS relative_return_vs_market,
        return_1d - sector_return_1d AS relative_return_vs_sector
    FROM benchmarked),
dataset AS (
    FROM panel WHERE ma_50 IS NOT NULL AND volatility_20d IS NOT NULL AND target_next_return IS NOT NULL)"""

MATRIX_CTE = f"""{ALL_BARS_CTE}, {PANEL_CTE},
split AS (
    SELECT list(DISTINCT trading_date ORDER BY trading_date)[count(DISTINCT trading_date) * 85 // 100 + 1]
        AS split_date
    FROM dataset),
matrix AS MATERIALIZED (
    SELECT *, if(trading_date < split_date, 'train', 'test') AS side, target_next_direction AS label
    FROM dataset, split)"""

LATEST_FEATURES_CTE = f"""{PANEL_CTE},
newest AS (
    SELECT *, count(*) OVER (PARTITION BY asset_id) AS bar_count
    FROM panel QUALIFY trading_date = max(trading_date) OVER (PARTITION BY asset_id)),
filled AS (
    SELECT
        * REPLACE (
            coalesce(volume_change_1d, 0) AS volume_change_1d, coalesce(volume_vs_avg, 0) AS volume_vs_avg),
        newest.volume_change_1d IS NULL OR newest.volume_vs_avg IS NULL AS volume_filled
    FROM newest),
latest AS MATERIALIZED (FROM filled WHERE {format_each("{0} IS NOT NULL", REQUIRED_FEATURES, " AND ")})"""

LATEST_STORED_FEATURES_CTE = (
    f"{STORED_PRICES_CTE}, {build_lookback_cte('stored', AS_OF)}, {LATEST_FEATURES_CTE}"
)

FEATURE_NAMES_CTE = f"""
feature_names(slot, feature) AS (VALUES {", ".join(map(str, enumerate(FEATURES)))})"""


def scored(table: str, cte_name: str = "scored", version: str | None = None) -> str:
    """Build CTEs for each row's score per model (``cte_name``) and leaf value per tree (``<cte_name>_leaves``)."""
    value_expr = f"CASE slot {' '.join(f'WHEN {slot} THEN {feature}' for slot, feature in enumerate(FEATURES))} END"
    version_filter = f"AND model_version = '{version}'" if version else ""
    passthrough_cols = f"asset_id, trading_date, {FEATURE_LIST}, model_version, tree_no"
    traversal_sql = f"SELECT {passthrough_cols}, node_no FROM {table}, model_nodes WHERE node_no = 1 {version_filter}"
    for _ in range(5):
        traversal_sql = f"""
        SELECT {passthrough_cols},
            CASE WHEN slot = -1 THEN node_no
                 WHEN coalesce({value_expr} <= threshold, missing_left) THEN 2 * node_no
                 ELSE 2 * node_no + 1 END AS node_no
        FROM ({traversal_sql}) JOIN model_nodes USING (model_version, tree_no, node_no)"""
    return f"""
{cte_name}_leaves AS (
    SELECT asset_id, trading_date, model_version, tree_no, leaf_value
    FROM ({traversal_sql}) JOIN model_nodes USING (model_version, tree_no, node_no)),
{cte_name} AS MATERIALIZED (
    SELECT *,
        1 / (1 + exp(-raw_score)) AS prob_up,
        (prob_up > 0.5)::BIGINT AS predicted,
        if(prob_up >= 0.5, 'up', 'down') AS direction,
        if(prob_up >= 0.5, prob_up, 1 - prob_up) AS confidence
    FROM {table} JOIN (
        SELECT asset_id, trading_date, model_version, sum(leaf_value) AS raw_score
        FROM {cte_name}_leaves GROUP BY ALL) USING (asset_id, trading_date))"""


EXPLANATIONS_CTE = f"""{FEATURE_NAMES_CTE},
sentences AS (
    SELECT asset_id, trading_date, feature, v AS feature_value,
        CASE feature
            WHEN 'market_return_1d' THEN printf('Overall market moved %+.2f%% today.', 100 * v)
            WHEN 'sector_return_1d' THEN printf('This stock''s sector averaged %+.2f%% today.', 100 * v)
            WHEN 'relative_return_vs_market'
                THEN printf('Stock %s the market by %.2f%% today.', verb, 100 * abs(v))
            WHEN 'relative_return_vs_sector'
                THEN printf('Stock %s its sector by %.2f%% today.', verb, 100 * abs(v))
            WHEN 'volatility_20d' THEN printf('20-day volatility is at %.4f.', v)
            WHEN 'volatility_5d' THEN printf('5-day volatility is at %.4f.', v)
            WHEN 'volume_vs_avg' THEN printf('Volume is %+.1f%% vs its 20-day average.', 100 * v)
            WHEN 'rsi_14' THEN printf('RSI(14) is at %d.', round_even(v, 0)::BIGINT)
            WHEN 'return_1d' THEN printf('Closed %+.2f%% today.', 100 * v)
            WHEN 'return_5d' THEN printf('Up %+.2f%% over the last 5 days.', 100 * v)
            ELSE printf('%s = %.4f', feature, v) END AS explanation
    FROM (
        SELECT *, [{FEATURE_LIST}][slot + 1] AS v, if(v > 0, 'outperformed', 'underperformed') AS verb
        FROM latest, feature_names))"""

IMPORTANCE_CTE = """
importance AS (
    SELECT *,
        importance / nullif(sum(importance) OVER (PARTITION BY model_version), 0) AS weight,
        row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, slot) AS importance_rank
    FROM (
        SELECT model_version, f.slot, feature, count(*) FILTER (n.slot = f.slot) AS importance
        FROM model_nodes n, feature_names f GROUP BY ALL))"""

DRAFTS_CTE = f"""{scored("latest", version=CURRENT_MODEL)}, {EXPLANATIONS_CTE}, {IMPORTANCE_CTE},
drafts AS (
    SELECT asset_id, 'predictive' AS insight_type, trading_date AS event_date,
        symbol || ': model leans ' || direction || ' for tomorrow (' || pct || '%)' AS title,
        'Model predicts ' || symbol || ' is more likely to move ' || direction || ' tomorrow (' || pct
            || '% confidence), based on today''s price/volume patterns and market conditions. This is a '
            || 'statistical estimate from historical patterns, not financial advice.' AS summary,
        round_even(confidence, 4) AS confidence, model_version
    FROM (SELECT *, round_even(100 * confidence, 0)::BIGINT AS pct FROM scored)),
draft_factors AS (
    SELECT asset_id, trading_date AS event_date, 'model_feature' AS factor_type, feature AS factor_name,
        printf('%.4f', feature_value) AS factor_value, weight, explanation
    FROM sentences JOIN importance USING (feature)
    WHERE model_version = '{CURRENT_MODEL}' AND importance_rank <= 3)"""

REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT *,
        CASE WHEN asset_id IS NULL THEN 'no_asset'
             WHEN event_date IS NULL THEN 'no_date'
             WHEN confidence IS NULL OR isnan(confidence) OR confidence < 0 OR confidence > 1
                THEN 'bad_confidence' END AS reason
    FROM insight_requests),
drafts AS (
    FROM requests WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY asset_id, event_date ORDER BY sent_at DESC, request_id DESC) = 1),
draft_factors AS (
    SELECT asset_id, event_date, factor.*
    FROM (SELECT asset_id, event_date, unnest(factors) AS factor FROM drafts) WHERE factor IS NOT NULL)"""

PUBLISHED_CTE = """
published AS (
    SELECT coalesce(i.id, md5('predictive|' || d.asset_id || '|' || d.event_date)) AS id, i.id AS stored_id,
        d.asset_id, 'predictive' AS insight_type, d.event_date, d.title, d.summary, d.confidence,
        d.model_version, if(i.id IS NULL, 'inserted', 'updated') AS action
    FROM drafts d LEFT JOIN (FROM insights WHERE insight_type = 'predictive') i USING (asset_id, event_date)),
final_insights AS (
    FROM published UNION ALL BY NAME
    SELECT *, id AS stored_id, 'kept' AS action FROM insights ANTI JOIN published USING (id)),
final_factors AS (
    SELECT *, 'kept' AS origin FROM insight_factors ANTI JOIN published ON insight_id = id
    UNION ALL BY NAME
    SELECT id AS insight_id, f.* EXCLUDE (asset_id, event_date), 'new' AS origin
    FROM draft_factors f JOIN published USING (asset_id, event_date))"""

INSIGHT_INVENTORY_SELECT = """
SELECT stored_id, asset_id, insight_type, event_date, title, confidence, model_version,
    (SELECT count(*) FROM final_factors WHERE insight_id = id) AS factor_rows
FROM final_insights"""

_IS_VALID_NUMBER = r"""coalesce(
    regexp_full_match({0}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast({0} AS DOUBLE)), false)"""
_IS_MALFORMED_NUMBER = (
    f"(lower(trim({{0}}, ' ')) NOT IN ('', 'nan') AND NOT {_IS_VALID_NUMBER})"
)

UPDATES_CTE = f"""
parsed AS (
    SELECT update_id, sent_at, feed_kind, asset_id, day AS trading_date,
        {format_each(f"CASE WHEN {_IS_VALID_NUMBER} THEN try_cast({{0}} AS DOUBLE) END AS {{0}}", BAR_VALUE_COLUMNS)},
        CASE WHEN asset_id IS NULL THEN 'no_asset'
             WHEN day IS NULL THEN 'bad_date'
             WHEN malformed THEN 'bad_number' END AS reason
    FROM (
        SELECT DISTINCT *,
            CASE WHEN regexp_full_match(trading_date, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
                AND trading_date NOT LIKE '%0000-%' THEN try_cast(trading_date AS DATE) END AS day,
            {format_each(_IS_MALFORMED_NUMBER, BAR_VALUE_COLUMNS, " OR ")} AS malformed
        FROM price_feed)),
updates AS (FROM parsed WHERE reason IS NULL),
winners AS (
    FROM updates
    QUALIFY row_number() OVER (PARTITION BY asset_id, trading_date ORDER BY sent_at DESC, update_id DESC) = 1)"""

MERGED_PRICES_CTE = f"""{STORED_PRICES_CTE}, {UPDATES_CTE},
merged AS MATERIALIZED (
    SELECT asset_id, trading_date, {BAR_VALUE_LIST}, update_id FROM winners
    UNION ALL BY NAME
    FROM stored ANTI JOIN winners USING (asset_id, trading_date))"""

MERGED_BARS_CTE = f"{MERGED_PRICES_CTE}, bars AS (FROM merged)"

NEXT_RETURNS_CTE = """
next_moves AS (
    SELECT asset_id, trading_date AS event_date, lead(trading_date) OVER history AS next_date,
        lead(close_price) OVER history / nullif(close_price, 0) - 1 AS next_return
    FROM bars WINDOW history AS (PARTITION BY asset_id ORDER BY trading_date))"""

PREDICTED_DIRECTION = "CASE WHEN title LIKE '% leans up %' THEN 'up' WHEN title LIKE '% leans down %' THEN 'down' END"
ACTUAL_DIRECTION = (
    "CASE WHEN next_return > 0 THEN 'up' WHEN next_return <= 0 THEN 'down' END"
)
