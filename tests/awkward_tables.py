"""Source tables with the edge cases that the jobs must handle. All added rows are synthetic."""

from itertools import count, product
from math import inf, nan
from random import Random

import pyarrow.parquet as pq

from barcast.models.ensemble import Node
from barcast.schemas import BAR_VALUE_COLUMNS
from tests.building import (
    SOURCE_TABLES,
    asset,
    bars,
    factor,
    make_insight,
    make_node_rows,
    random_walk,
    request,
    make_stump,
    update,
    write_source,
)

# Synthetic strings that are deliberately malformed or unusual.
UNUSUAL_NUMBERS = ("", " ", "nAn", " +07.5 ", ".5", "5.", "3E1", "-2", "0")
MALFORMED_NUMBERS = ("1e999", "9f", "0x1p3", "7\n", "\t7", "-NaN", ".")
UNUSUAL_DATES = (" 2025-01-03 ", "9999-12-31")
MALFORMED_DATES = (
    None,
    "",
    "2025-02-30",
    "2025-1-7",
    "2025-01-03\n",
    "2025-01-03T00",
    "0000-01-01",
)
SECTORS = ("Tech", "Tech", "Tech ", "tech", "", "Énergie", None)


def write(base_source, target):
    """Write the tables of ``base_source`` to ``target``, shuffled and with edge-case and duplicate rows added."""
    rng = Random(7)
    rows_by_table = {
        "assets": [
            asset(i, SECTORS[i % len(SECTORS)], "%s 100% 'Ü'" if i % 4 == 0 else None)
            for i in range(28)
        ],
        "asset_prices": _add_duplicates_and_skew(rng, _prices(rng)),
        "price_feed": _add_duplicates_and_skew(rng, _make_feed_rows(rng)),
        "insights": _make_insight_rows(),
        "insight_factors": _add_duplicates_and_skew(rng, _make_factor_rows()),
        "insight_requests": _add_duplicates_and_skew(rng, _make_request_rows(rng)),
        "model_nodes": make_node_rows("one_leaf", [Node(1, 1)])
        + make_node_rows("one_split", make_stump(1, 12, 0.0021, -0.25, 0.5)),
    }
    for table in SOURCE_TABLES:
        rows_by_table[table.name] += pq.read_table(
            base_source.delivered(table)
        ).to_pylist()
        rng.shuffle(rows_by_table[table.name])
    return write_source(target, **rows_by_table)


def _add_duplicates_and_skew(rng, rows):
    """Duplicate 5% of the rows and add skew by repeating the first until it is about a third of the result."""
    return rows + rng.sample(rows, len(rows) // 20) + rows[:1] * (len(rows) // 2)


def _prices(rng):
    def make_history(asset_id, length, **kwargs):
        volumes = [float(rng.randint(1, 5_000_000_000)) for _ in range(length)]
        return bars(asset_id, random_walk(rng, length), volumes, **kwargs)

    rows = [
        bar
        for asset_id, length in enumerate((21, 20, 1, 50, 51, 15, 90))
        for bar in make_history(asset_id, length)
    ]
    rows += (
        make_history(7, 90, end=20)
        + make_history(8, 80, end=-170)
        + make_history(9, 70, end=-400)
        + make_history(99, 80)
    )
    rows += (
        make_history(10, 60, step=9)
        + make_history(11, 60, step=10)
        + make_history(12, 21, end=-47, step=8)
    )
    rows += bars(14, random_walk(rng, 60) + [50] * 15) + bars(
        15, [-close for close in random_walk(rng, 70)]
    )
    for asset_id, value in enumerate((None, nan, inf, -inf, 0.0, 1e7), start=16):
        corrupted_bars = make_history(asset_id, 150)
        for column in BAR_VALUE_COLUMNS:
            rng.choice(corrupted_bars[55:125])[column] = value
        corrupted_bars[-1]["volume"] = value
        rows += corrupted_bars
    return rows


def _make_feed_rows(rng):
    ids = count(10**9)
    rows = []
    for _ in range(900):
        hot_bar = (7, 3)
        hot_asset = (7, rng.randint(-5, 30))
        asset_id, offset = rng.choice(
            [hot_bar, hot_asset, (rng.randrange(30), rng.randint(-60, 95))]
        )
        close = rng.choice(
            [None, 101.37, 101.37, *(round(rng.uniform(90, 110), 3) for _ in range(20))]
        )
        kind = rng.choice(["live", "live", "eod", "correction", "LIVE", None])
        rows.append(
            update(next(ids), asset_id, offset, close, rng.randrange(60) * 1.75, kind)
        )
    for i, text in enumerate(UNUSUAL_NUMBERS + MALFORMED_NUMBERS):
        rows.append(
            update(next(ids), 22, i, 100, i, **{rng.choice(BAR_VALUE_COLUMNS): text})
        )
    rows += [
        update(next(ids), 23, 0, 100, trading_date=text)
        for text in UNUSUAL_DATES + MALFORMED_DATES
    ]
    return [*rows, update(next(ids), None, 0, "$9", trading_date="n/a")]


def _make_insight_rows():
    return [
        make_insight("a", 0),
        make_insight("A", 0, insight_type="Predictive"),
        make_insight("a ", 0, insight_type="historical"),
        make_insight("", 7, -27, title="X leans down leans up now", confidence=nan),
        make_insight("no date", 7, None),
        make_insight("no date either", 7, None),
        make_insight("no asset", None),
        make_insight(
            "flat", 14, -3, title="X leans down now", confidence=7.0, model_version=None
        ),
        make_insight("shouted", 16, -3, title="X LEANS UP NOW"),
    ]


def _make_factor_rows():
    names = (None, "", "Z", "a", "ｚ", "\U0001f4c8")
    weights = (nan, None, inf, 0.5, 0.0, -inf)
    rows = [
        factor(name, weight, insight_id="a") for name, weight in product(names, weights)
    ]
    rows += [
        factor(insight_id=insight_id, factor_type=factor_type)
        for insight_id, factor_type in product(("A", "", "lost"), "xy")
    ]
    return rows + [factor(insight_id="a"), factor(insight_id="flat")] * 1500


def _make_request_rows(rng):
    factor_lists = (
        None,
        [],
        [None],
        [{}],
        [factor(), None, factor()],
        [factor("return_1d", nan)],
    )
    return [
        request(
            10**9 + i,
            rng.choice([0, 0, 7, 14, 99, None]),
            rng.choice([0, 0, 3, -3, -27, 20, 29, None]),
            rng.randrange(4),
            run_name=rng.choice(["run", "Run", ""]),
            title=rng.choice([None, "X leans up now", "X leans down now"]),
            confidence=rng.choice([0.0, 1.0, 0.55, 0.7, None, nan, 55.0, -0.1]),
            factors=rng.choice(factor_lists),
        )
        for i in range(200)
    ]
