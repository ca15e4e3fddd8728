"""Column groups and schema definitions for all stored tables."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
FLAG = BooleanType()

BAR_KEY = ("asset_id", "trading_date")
INSIGHT_KEY = ("asset_id", "event_date")

BAR_VALUE_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adjusted_close",
    "volume",
)
FEATURE_INPUTS = ("high_price", "low_price", "close_price", "volume")

INDICATORS = (
    "return_1d",
    "return_5d",
    "return_10d",
    "return_20d",
    "ma_5",
    "ma_10",
    "ma_20",
    "ma_50",
    "price_vs_ma20",
    "volatility_5d",
    "volatility_20d",
    "volume_change_1d",
    "volume_ma_20",
    "volume_vs_avg",
    "rsi_14",
    "high_low_range",
)
TARGETS = ("target_next_return", "target_next_direction")
BENCHMARKS = (
    "market_return_1d",
    "sector_return_1d",
    "relative_return_vs_market",
    "relative_return_vs_sector",
)

# Model input features. Order matters: a feature's index is its slot in every saved model.
FEATURES = (
    "return_1d",
    "return_5d",
    "return_10d",
    "return_20d",
    "price_vs_ma20",
    "volatility_5d",
    "volatility_20d",
    "volume_change_1d",
    "volume_vs_avg",
    "rsi_14",
    "high_low_range",
    "market_return_1d",
    "sector_return_1d",
    "relative_return_vs_market",
    "relative_return_vs_sector",
)
ASSET_FEATURES = tuple(name for name in FEATURES if name not in BENCHMARKS)
VOLUME_FEATURES = ("volume_change_1d", "volume_vs_avg")
REQUIRED_FEATURES = tuple(name for name in FEATURES if name not in VOLUME_FEATURES)

PREDICTIVE = "predictive"
HISTORICAL = "historical"


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    An upsert replaces all rows with the same ``key``. If ``version`` is set, its columns are stored
    with each row and the highest version per key is retained, regardless of write order.
    ``hot_keys`` marks skewed tables, where one key may have any number of rows; keys must be non-null.
    The table is partitioned by the month of ``dated_by``, a date that is immutable for each key.
    Files are sorted by ``sorted_by`` to enable data skipping on those columns. ``wide_bars`` marks
    tables keyed by asset and date that are too wide to shuffle for a key lookup.

    Asset ids are declared as longs, but string ids in the input are preserved.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    version: StructType = field(default_factory=StructType)
    hot_keys: bool = False
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    wide_bars: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def asset_ids(self) -> list[str]:
        """Names of the asset id columns."""
        return [
            column.name
            for column in self.schema
            if column.name in ("asset_id", "id") and column.dataType == LONG
        ]

    def has_text_ids(self, actual_schema: StructType) -> bool:
        """Return whether the given schema has string asset ids."""
        return any(
            column.name.lower() in self.asset_ids and column.dataType == TEXT
            for column in actual_schema
        )

    def with_text_ids(self, enabled: bool = True) -> Table:
        """Return a copy of this table definition, with asset ids typed as strings if ``enabled``."""
        type_overrides = {name: TEXT for name in self.asset_ids if enabled}
        return replace(
            self,
            schema=struct(
                **{column.name: column.dataType for column in self.schema}
                | type_overrides
            ),
        )

    def extended(self, name: str, /, **columns: DataType) -> Table:
        """Return a copy of this table definition with a new name and the given columns appended."""
        return replace(
            self, name=name, schema=StructType([*self.schema, *struct(**columns)])
        )


def double_fields(*names: str) -> dict[str, DataType]:
    """Return keyword arguments for ``struct`` that declare the named columns as doubles."""
    return dict.fromkeys(names, DOUBLE)


UPDATE_VERSION_SCHEMA = struct(sent_at=TIMESTAMP, update_id=LONG)
REQUEST_VERSION_SCHEMA = struct(sent_at=TIMESTAMP, request_id=LONG)
FACTOR_SCHEMA = struct(
    factor_type=TEXT,
    factor_name=TEXT,
    factor_value=TEXT,
    weight=DOUBLE,
    explanation=TEXT,
)

ASSETS = Table(
    "assets",
    struct(id=LONG, symbol=TEXT, sector=TEXT, industry=TEXT, country=TEXT),
    ("id",),
)
ASSET_PRICES = Table(
    "asset_prices",
    struct(asset_id=LONG, trading_date=DATE, **double_fields(*BAR_VALUE_COLUMNS)),
    BAR_KEY,
    UPDATE_VERSION_SCHEMA,
    dated_by="trading_date",
)
PRICE_FEED = Table(
    "price_feed",
    struct(
        update_id=LONG,
        sent_at=TIMESTAMP,
        feed_kind=TEXT,
        asset_id=LONG,
        trading_date=TEXT,
        **dict.fromkeys(BAR_VALUE_COLUMNS, TEXT),
    ),
    ("update_id",),
)
DATASET = Table(
    "training_dataset",
    StructType(
        [
            *ASSET_PRICES.schema,
            *struct(
                **double_fields(*INDICATORS),
                target_next_return=DOUBLE,
                target_next_direction=LONG,
            ),
            *ASSETS.schema,
            *struct(**double_fields(*BENCHMARKS)),
        ]
    ),
    BAR_KEY,
    wide_bars=True,
)
MODEL_NODES = Table(
    "model_nodes",
    struct(
        model_version=TEXT,
        tree_no=LONG,
        node_no=LONG,
        slot=INT,
        threshold=DOUBLE,
        missing_left=FLAG,
        leaf_value=DOUBLE,
    ),
    ("model_version",),
)
INSIGHTS = Table(
    "insights",
    struct(
        id=TEXT,
        asset_id=LONG,
        insight_type=TEXT,
        event_date=DATE,
        title=TEXT,
        summary=TEXT,
        confidence=DOUBLE,
        model_version=TEXT,
    ),
    ("id",),
)
INSIGHT_FACTORS = Table(
    "insight_factors",
    StructType([*struct(insight_id=TEXT), *FACTOR_SCHEMA]),
    ("insight_id",),
    hot_keys=True,
)
INSIGHT_REQUESTS = Table(
    "insight_requests",
    struct(
        request_id=LONG,
        run_name=TEXT,
        sent_at=TIMESTAMP,
        asset_id=LONG,
        event_date=DATE,
        title=TEXT,
        summary=TEXT,
        confidence=DOUBLE,
        model_version=TEXT,
        factors=ArrayType(FACTOR_SCHEMA),
    ),
    ("request_id",),
)
