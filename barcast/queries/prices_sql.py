"""DuckDB SQL equivalents of the price history queries."""

from barcast.queries.common import AS_OF
from barcast.queries.common_sql import (
    ALL_BARS_CTE,
    STORED_PRICES_CTE,
    TECHNICAL_CTE,
    build_lookback_cte,
    build_query,
)

EXTRACT_PRICE_HISTORY = build_query(
    STORED_PRICES_CTE,
    """
    SELECT *,
        row_number() OVER (PARTITION BY asset_id ORDER BY trading_date) AS bar_no,
        (SELECT count(*) FROM asset_prices p
         WHERE p.asset_id = s.asset_id AND p.trading_date = s.trading_date) AS source_rows,
        asset_id IN (SELECT id FROM assets) AS known_asset
    FROM stored s""",
)

RECENT_BARS = build_query(
    STORED_PRICES_CTE,
    build_lookback_cte("stored", AS_OF),
    "SELECT bars.* EXCLUDE (adjusted_close), symbol, sector FROM bars LEFT JOIN assets ON asset_id = id",
)

PRICE_QUALITY_AUDIT = build_query(
    STORED_PRICES_CTE,
    "ids AS (SELECT id AS asset_id FROM assets UNION SELECT asset_id FROM asset_prices)",
    """
    SELECT ids.asset_id, ids.asset_id IN (SELECT id FROM assets) AS known_asset,
        count(trading_date) AS bars,
        (SELECT count(*) FROM asset_prices p WHERE p.asset_id = ids.asset_id) - bars AS repeated_rows,
        min(trading_date) AS first_date, max(trading_date) AS last_date,
        count(trading_date) FILTER (close_price IS NULL) AS missing_close,
        count(trading_date) FILTER (close_price <= 0) AS nonpositive_close,
        count(trading_date) FILTER (high_price IS NULL OR low_price IS NULL) AS missing_range,
        count(trading_date) FILTER (high_price < low_price) AS high_below_low,
        count(trading_date) FILTER (volume IS NULL) AS missing_volume,
        count(trading_date) FILTER (volume = 0) AS zero_volume
    FROM ids LEFT JOIN stored USING (asset_id) GROUP BY ids.asset_id""",
)

MISSPELLED_SECTORS = build_query(
    r"""spellings AS (
        SELECT sector, lower(regexp_replace(sector, '\s', '', 'g')) AS words, count(*) AS assets
        FROM assets GROUP BY ALL)""",
    """
    SELECT s.sector, s.assets, first(o.sector ORDER BY o.assets DESC, o.sector) AS usual_sector,
        max(o.assets) AS usual_assets
    FROM spellings s JOIN spellings o USING (words) GROUP BY s.sector, s.assets HAVING s.sector != usual_sector""",
)

PRICE_GAPS = build_query(
    ALL_BARS_CTE,
    TECHNICAL_CTE,
    "market AS (SELECT DISTINCT trading_date AS day FROM bars)",
    """
    SELECT asset_id, previous_date, trading_date, count(*) AS missed_dates, return_1d
    FROM (
        SELECT *, lag(trading_date) OVER (PARTITION BY asset_id ORDER BY trading_date) AS previous_date
        FROM technical)
    JOIN market ON day > previous_date AND day < trading_date
    GROUP BY ALL""",
)

SPLIT_JUMPS = build_query(
    STORED_PRICES_CTE,
    """
    SELECT asset_id, trading_date,
        close_price / close_before - 1 AS raw_return,
        adjusted_close / adjusted_before - 1 AS adjusted_return,
        (1 + adjusted_return) / nullif(1 + raw_return, 0) AS implied_ratio
    FROM (
        SELECT *, lag(close_price) OVER history AS close_before,
            lag(adjusted_close) OVER history AS adjusted_before
        FROM stored WINDOW history AS (PARTITION BY asset_id ORDER BY trading_date))
    WHERE close_price > 0 AND adjusted_close > 0 AND close_before > 0 AND adjusted_before > 0
        AND abs(raw_return - adjusted_return) > 0.1""",
)
