"""DuckDB SQL equivalents of the feed queries."""

from barcast.queries.common_sql import (
    MERGED_PRICES_CTE,
    BAR_VALUE_LIST,
    STORED_PRICES_CTE,
    UPDATES_CTE,
    format_each,
    build_query,
)
from barcast.schemas import BAR_VALUE_COLUMNS

PARSE_PRICE_FEED = build_query(UPDATES_CTE, "SELECT * FROM parsed")

MERGE_PRICE_FEED = build_query(
    MERGED_PRICES_CTE,
    f"""
    SELECT m.*,
        CASE WHEN update_id IS NULL THEN 'kept'
             WHEN s.asset_id IS NULL THEN 'inserted'
             WHEN {format_each("m.{0} IS NOT DISTINCT FROM s.{0}", BAR_VALUE_COLUMNS, " AND ")} THEN 'unchanged'
             ELSE 'updated' END AS action
    FROM merged m LEFT JOIN stored s USING (asset_id, trading_date)""",
)

_VERSIONS = f"""{STORED_PRICES_CTE}, {UPDATES_CTE},
versions AS (SELECT *, 'stored' AS origin FROM stored UNION ALL BY NAME SELECT *, 'feed' AS origin FROM updates)"""

UNION_PANELS = build_query(
    _VERSIONS,
    f"""
    SELECT asset_id, trading_date, origin, update_id, {BAR_VALUE_LIST},
        row_number() OVER in_order AS row_no,
        dense_rank() OVER (PARTITION BY asset_id ORDER BY trading_date) AS bar_no,
        lead(trading_date) OVER in_order IS DISTINCT FROM trading_date AS is_current
    FROM versions
    WINDOW in_order AS (PARTITION BY asset_id ORDER BY trading_date, sent_at NULLS FIRST, update_id)""",
)

LIVE_QUOTE_RETURNS = build_query(
    _VERSIONS,
    """known_dates AS (
        SELECT asset_id, trading_date, min(coalesce(sent_at, '-infinity')) AS since FROM versions GROUP BY ALL)""",
    """quotes AS (
        SELECT update_id, sent_at, q.asset_id, q.trading_date, close_price, max(k.trading_date) AS previous_date
        FROM (FROM updates WHERE feed_kind = 'live') q LEFT JOIN known_dates k
            ON k.asset_id = q.asset_id AND k.trading_date < q.trading_date AND since < sent_at
        GROUP BY ALL)""",
    """
    SELECT q.*, v.close_price AS previous_close, q.close_price / nullif(v.close_price, 0) - 1 AS return_1d
    FROM quotes q LEFT JOIN versions v
        ON v.asset_id = q.asset_id AND v.trading_date = previous_date
        AND coalesce(v.sent_at, '-infinity') < q.sent_at
    QUALIFY row_number() OVER (PARTITION BY q.update_id ORDER BY v.sent_at DESC NULLS LAST, v.update_id DESC) = 1""",
)

PRICE_REVISIONS = build_query(
    UPDATES_CTE,
    """
    SELECT asset_id, trading_date, count(*) AS updates, count(*) FILTER (late) AS late_updates,
        count(*) FILTER (place > 1 AND close_price IS DISTINCT FROM close_before) AS close_changes,
        last(close_price ORDER BY place) FILTER (NOT late) AS seen_close,
        last(close_price ORDER BY place) AS final_close,
        final_close / nullif(seen_close, 0) - 1 AS revision
    FROM (
        SELECT *, make_timestamp(epoch_us(sent_at))::DATE > trading_date AS late,
            row_number() OVER in_order AS place, lag(close_price) OVER in_order AS close_before
        FROM updates WINDOW in_order AS (PARTITION BY asset_id, trading_date ORDER BY sent_at, update_id))
    GROUP BY asset_id, trading_date""",
)
