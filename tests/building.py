"""Factory helpers for building test data."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barcast import schemas
from barcast.models.ensemble import Node

SOURCE_TABLES = (
    schemas.ASSETS,
    schemas.ASSET_PRICES,
    schemas.PRICE_FEED,
    schemas.INSIGHTS,
    schemas.INSIGHT_FACTORS,
    schemas.INSIGHT_REQUESTS,
    schemas.MODEL_NODES,
)

LAST_DAY = date(2024, 12, 31)
FIRST_SENT_AT = datetime(2025, 1, 2, tzinfo=UTC)


def day(offset):
    """Return the date ``offset`` days after the last stored date."""
    return LAST_DAY + timedelta(offset)


def asset(asset_id, sector="Tech", symbol=None):
    return {
        "id": asset_id,
        "symbol": symbol or f"A{asset_id}",
        "sector": sector,
        "country": "NO",
    }


def bars(asset_id, closes, volumes=None, end=0, step=1):
    """Build one price bar every ``step`` days ending on ``day(end)``, with high and low set to close +/- 1."""
    closes = [None if close is None else float(close) for close in closes]
    return [
        {
            "asset_id": asset_id,
            "trading_date": day(end - step * (len(closes) - 1 - index)),
            "open_price": close,
            "high_price": None if close is None else close + 1,
            "low_price": None if close is None else close - 1,
            "close_price": close,
            "adjusted_close": close,
            "volume": volume,
        }
        for index, (close, volume) in enumerate(
            zip(closes, volumes or [1000.0] * len(closes), strict=True)
        )
    ]


def random_walk(rng, count, momentum=0.0):
    """Generate closing prices whose daily return is ``momentum`` times the previous return plus Gaussian noise."""
    close, daily_return, closes = 100.0, 0.0, []
    for _ in range(count):
        daily_return = momentum * daily_return + rng.gauss(0, 0.01)
        close *= 1 + daily_return
        closes.append(round(close, 4))
    return closes


def update(update_id, asset_id, offset, close, hours=0.0, kind="live", **text):
    """Build a price feed row for the bar on ``day(offset)``, sent ``hours`` after the start of the feed."""
    return {
        "update_id": update_id,
        "sent_at": FIRST_SENT_AT + timedelta(hours=hours),
        "feed_kind": kind,
        "asset_id": asset_id,
        "trading_date": str(day(offset)),
        **dict.fromkeys(
            schemas.BAR_VALUE_COLUMNS, None if close is None else str(close)
        ),
        **text,
    }


def factor(name="rsi_14", weight=0.5, **overrides):
    return {
        "factor_type": "model_feature",
        "factor_name": name,
        "factor_value": "1.0000",
        "weight": weight,
        **overrides,
    }


def make_insight(
    insight_id, asset_id, offset=0, insight_type="predictive", **overrides
):
    event_date = None if offset is None else day(offset)
    fields = {
        "title": "X: model leans up for tomorrow (60%)",
        "confidence": 0.6,
        "model_version": "old",
        **overrides,
    }
    return {
        "id": insight_id,
        "asset_id": asset_id,
        "insight_type": insight_type,
        "event_date": event_date,
        **fields,
    }


def request(request_id, asset_id, offset=0, hours=0.0, **overrides):
    envelope = {
        "request_id": request_id,
        "run_name": "run",
        "sent_at": FIRST_SENT_AT + timedelta(hours=hours),
    }
    return {
        **make_insight(None, asset_id, offset, model_version="new"),
        **envelope,
        "factors": [factor()],
        **overrides,
    }


def make_stump(tree_no, slot, threshold, left_value, right_value, missing_left=False):
    """Build a decision tree with a single split."""
    leaves = Node(tree_no, 2, leaf_value=left_value), Node(
        tree_no, 3, leaf_value=right_value
    )
    return [Node(tree_no, 1, slot, threshold, missing_left), *leaves]


def make_random_tree(rng, tree_no, slots, thresholds, node_no=1):
    if node_no >= 32 or rng.random() < 0.15:
        return [Node(tree_no, node_no, leaf_value=rng.randint(-64, 64) / 256)]
    split = Node(
        tree_no, node_no, rng.choice(slots), rng.choice(thresholds), rng.random() < 0.5
    )
    left, right = (
        make_random_tree(rng, tree_no, slots, thresholds, 2 * node_no + side)
        for side in (0, 1)
    )
    return [split, *left, *right]


def make_node_rows(version, nodes):
    return [{"model_version": version, **node._asdict()} for node in nodes]


def arrow(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(arrow(table, rows), table.schema)


def write_source(source, **tables):
    for table in SOURCE_TABLES:
        pq.write_table(
            arrow(table, tables.pop(table.name, [])), source.delivered(table)
        )
    assert not tables, f"unknown tables {list(tables)}"
    return source
