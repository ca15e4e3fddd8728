"""DuckDB SQL equivalents of the evaluation queries."""

from barcast.queries.common import CURRENT_MODEL, PREVIOUS_MODEL
from barcast.queries.common_sql import (
    FEATURE_NAMES_CTE,
    IMPORTANCE_CTE,
    MATRIX_CTE,
    format_each,
    scored,
    build_query,
)
from barcast.schemas import FEATURES

_HOLDOUT_CTE = f"{MATRIX_CTE}, held_out AS (FROM matrix WHERE side = 'test')"


def _build_metrics_cte(group_by: str) -> str:
    """Build the ``metrics`` CTE, aggregating ``scored`` per group. AUC uses the rank sum of the positive rows."""
    return f"""
    metrics AS (
        SELECT {group_by}, count(*) AS test_rows, sum(label)::BIGINT AS up_rows, test_rows - up_rows AS down_rows,
            avg((predicted = label)::INT) AS accuracy,
            (sum(label * middle_rank) - up_rows * (up_rows + 1) / 2) / nullif(up_rows * down_rows, 0) AS auc,
            greatest(avg(label), 1 - avg(label)) AS naive_accuracy, accuracy - naive_accuracy AS lift,
            avg(-ln(if(label = 1, prob_up, 1 - prob_up))) AS log_loss
        FROM (
            SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank
            FROM scored WINDOW by_score AS (PARTITION BY {group_by} ORDER BY raw_score))
        GROUP BY {group_by})"""


SCORE_HISTORY = build_query(
    MATRIX_CTE,
    scored("matrix", version=CURRENT_MODEL),
    "SELECT asset_id, trading_date, side, label, raw_score, prob_up, predicted FROM scored",
)

EVALUATE_MODELS = build_query(
    _HOLDOUT_CTE,
    scored("held_out"),
    _build_metrics_cte("model_version"),
    "SELECT * EXCLUDE (up_rows, down_rows) FROM metrics",
)

FEATURE_IMPORTANCE = build_query(
    FEATURE_NAMES_CTE,
    IMPORTANCE_CTE,
    "SELECT *, importance_rank <= 3 AS is_top FROM importance",
)

METRICS_BY_SECTOR = build_query(
    _HOLDOUT_CTE,
    scored("held_out", version=CURRENT_MODEL),
    _build_metrics_cte("sector"),
    "SELECT * EXCLUDE (up_rows, down_rows, log_loss) FROM metrics",
)

EXACT_MONTHLY_AUC = build_query(
    MATRIX_CTE,
    "monthly AS (SELECT *, date_trunc('month', trading_date)::DATE AS month_start FROM matrix)",
    scored("monthly"),
    _build_metrics_cte("model_version, month_start"),
    "SELECT model_version, month_start, up_rows, down_rows, auc FROM metrics",
)

DAILY_ACCURACY = build_query(
    MATRIX_CTE,
    scored("matrix", version=CURRENT_MODEL),
    """
    SELECT *,
        CASE WHEN count(*) OVER recent = 20
            THEN sum(correct) OVER recent / sum(row_count) OVER recent END AS accuracy_20d
    FROM (
        SELECT trading_date, side, count(*) AS row_count, count(*) FILTER (predicted = label) AS correct,
            correct / row_count AS accuracy, avg(label) AS up_share, avg(prob_up) AS mean_prob_up
        FROM scored GROUP BY trading_date, side)
    WINDOW recent AS (ORDER BY trading_date ROWS 19 PRECEDING)""",
)

CONFIDENCE_CALIBRATION = build_query(
    _HOLDOUT_CTE,
    scored("held_out", version=CURRENT_MODEL),
    """calls AS (
        SELECT confidence, floor(100 * confidence)::INT AS confidence_pct,
            (direction = if(label = 1, 'up', 'down'))::INT AS hit
        FROM scored)""",
    """
    SELECT confidence_pct, count(*) AS row_count, avg(confidence) AS mean_confidence, avg(hit) AS hit_rate,
        hit_rate - mean_confidence AS gap,
        (SELECT avg(o.hit) FROM calls o WHERE o.confidence_pct >= c.confidence_pct) AS hit_rate_at_least
    FROM calls c GROUP BY confidence_pct""",
)

CALL_BACKTEST = build_query(
    _HOLDOUT_CTE,
    scored("held_out", version=CURRENT_MODEL),
    """gains AS (
        SELECT asset_id, trading_date,
            lead(price) OVER (PARTITION BY asset_id ORDER BY trading_date) / price - 1 AS gain
        FROM (SELECT *, CASE WHEN adjusted_close > 0 THEN adjusted_close END AS price FROM stored))""",
    """days AS (
        SELECT trading_date, count(*) FILTER (direction = 'up') AS up_calls,
            count(*) FILTER (direction = 'down') AS down_calls, count(*) - count(gain) AS unpriced_calls,
            avg((direction != earlier)::INT) AS turnover,
            avg(gain) AS hold_return, avg(if(direction = 'up', gain, -gain)) AS call_return
        FROM (
            SELECT *, lag(direction) OVER (PARTITION BY asset_id ORDER BY trading_date) AS earlier
            FROM scored JOIN gains USING (asset_id, trading_date))
        GROUP BY ALL)""",
    """
    SELECT *, 1 - growth / greatest(1, max(growth) OVER (ORDER BY trading_date)) AS drawdown
    FROM (
        SELECT *, product(1 + coalesce(hold_return, 0)) OVER (ORDER BY trading_date) AS hold_growth,
            product(1 + coalesce(call_return, 0)) OVER (ORDER BY trading_date) AS growth
        FROM days)""",
)

COMPARE_MODELS = build_query(
    _HOLDOUT_CTE,
    scored("held_out"),
    f"""
    SELECT date_trunc('month', trading_date)::DATE AS month_start, count(*) AS row_count,
        count(*) FILTER (o.predicted = label AND n.predicted = label) AS both_right,
        count(*) FILTER (o.predicted = label AND n.predicted != label) AS only_old_right,
        count(*) FILTER (o.predicted != label AND n.predicted = label) AS only_new_right,
        count(*) FILTER (o.predicted != label AND n.predicted != label) AS both_wrong,
        avg(abs(o.prob_up - n.prob_up)) AS mean_prob_gap
    FROM scored o JOIN scored n USING (asset_id, trading_date, label)
    WHERE o.model_version = '{PREVIOUS_MODEL}' AND n.model_version = '{CURRENT_MODEL}'
    GROUP BY ALL""",
)

VOLUME_FILL_IMPACT = build_query(
    _HOLDOUT_CTE,
    f"complete AS (FROM held_out WHERE {format_each('{0} IS NOT NULL', FEATURES, ' AND ')})",
    "zeroed AS (SELECT * REPLACE (0::DOUBLE AS volume_change_1d, 0::DOUBLE AS volume_vs_avg) FROM complete)",
    scored("complete", "actual", CURRENT_MODEL),
    scored("zeroed", "filled", CURRENT_MODEL),
    """
    SELECT a.country, count(*) AS row_count, count(*) FILTER (a.direction != f.direction) AS flipped,
        avg(abs(a.prob_up - f.prob_up)) AS mean_prob_gap,
        avg((a.direction = if(label = 1, 'up', 'down'))::INT) AS hit_rate,
        avg((f.direction = if(label = 1, 'up', 'down'))::INT) AS hit_rate_filled
    FROM actual a JOIN filled f USING (asset_id, trading_date, label) GROUP BY ALL""",
)

EARLY_STOPPING_CURVE = build_query(
    _HOLDOUT_CTE,
    scored("held_out"),
    """staged AS (
        SELECT model_version, label, row_number() OVER so_far AS round_no,
            1 / (1 + exp(-sum(leaf_value) OVER so_far)) AS prob_up
        FROM scored_leaves JOIN held_out USING (asset_id, trading_date)
        WINDOW so_far AS (PARTITION BY model_version, asset_id, trading_date ORDER BY tree_no))""",
    """losses AS MATERIALIZED (
        SELECT model_version, round_no, avg(-ln(if(label = 1, prob_up, 1 - prob_up))) AS log_loss
        FROM staged GROUP BY ALL)""",
    """curve AS (
        SELECT *,
            (SELECT first(o.round_no ORDER BY o.log_loss, o.round_no) FROM losses o
             WHERE o.model_version = l.model_version AND o.round_no <= l.round_no) AS best_round
        FROM losses l)""",
    """stops AS (
        SELECT model_version,
            coalesce(min(round_no) FILTER (round_no = best_round + 30), max(round_no)) AS last_round
        FROM curve GROUP BY ALL)""",
    """
    SELECT curve.*, round_no = max(best_round) OVER (PARTITION BY model_version) AS is_kept
    FROM curve JOIN stops USING (model_version) WHERE round_no <= last_round""",
)
