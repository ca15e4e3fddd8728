"""Command-line interface: ``python -m barcast JOB --source LOCATION --tables FOLDER``."""

from __future__ import annotations

import argparse
import importlib
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from barcast.errors import BarcastError
from barcast.models.store import load_model
from barcast.models.training import Boosting
from barcast.operators.bars import LOOKBACK_DAYS
from barcast.operators.moves import VOLATILITY_MULTIPLE
from barcast.plans.dataset import build_dataset, refresh
from barcast.plans.delivery import deliver_insights, deliver_requests, load_database
from barcast.plans.explain import explain_moves
from barcast.plans.extract import extract
from barcast.plans.feed import merge_feed, parse_feed
from barcast.plans.publish import backfill, publish
from barcast.plans.repair import repair
from barcast.plans.requests import apply_requests
from barcast.plans.retrain import STAGES, retrain
from barcast.plans.train import train
from barcast.schemas import INSIGHT_REQUESTS, PRICE_FEED, Table
from barcast.sources.insight_store import InsightStore
from barcast.sources.locations import Folder, open_source
from barcast.sources.serving import open_database
from barcast.streaming.features import IndicatorStream, SectorReturnStream
from barcast.streaming.feed import BarStream, HealthStream
from barcast.streaming.inputs import read_file_stream
from barcast.streaming.predictions import OutcomeStream, PredictionStream, RequestStream

log = logging.getLogger("barcast")

# Read credentials from the environment, since command-line arguments are visible to all users on the host.
JDBC_VARIABLES = {"user": "BARCAST_JDBC_USER", "password": "BARCAST_JDBC_PASSWORD"}


def _query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, func_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"barcast.queries.{module_name}"), func_name
        )
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(f"no query {name}") from None


OPTIONS = {
    "--source": {"required": True, "help": "folder of input tables, or a jdbc: URL"},
    "--tables": {
        "required": True,
        "help": "folder that holds the tables this job writes",
    },
    "--models": {"help": "folder of saved models (default: --tables)"},
    "--model": {"required": True, "help": "model version"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "date of the run (default: today in UTC)",
    },
    "--first": {
        "type": date.fromisoformat,
        "required": True,
        "help": "date of the first missed run",
    },
    "--last": {
        "type": date.fromisoformat,
        "required": True,
        "help": "date of the last missed run",
    },
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "calendar days of prices to score from",
    },
    "--trees": {"type": int, "default": Boosting.trees, "help": "most trees to fit"},
    "--multiple": {
        "type": float,
        "default": VOLATILITY_MULTIPLE,
        "help": "volatilities from which a move is unusual",
    },
    "--start-at": {
        "choices": STAGES,
        "default": STAGES[0],
        "help": "stage to go on from",
    },
    "--query": {
        "type": _query,
        "required": True,
        "help": "module and name, such as prices.price_gaps",
    },
    "--database": {
        "required": True,
        "help": "postgresql:// URL, or the path of a SQLite file",
    },
    "--deliver-to": {
        "help": "also send the insights to this postgresql:// URL or SQLite file"
    },
    "--feed": {
        "required": True,
        "help": "folder in which Parquet files of price updates land",
    },
    "--requests": {
        "required": True,
        "help": "folder in which Parquet files of insight requests land",
    },
    "--files-per-batch": {"type": int, "help": "most files to take into one batch"},
    "--text-ids": {
        "action": "store_true",
        "help": "the landing files name assets by text, not by number",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: stop when caught up)"
    },
}
SCORING_OPTIONS = ("--source", "--models", "--model", "--lookback-days")
STREAMING_OPTIONS = ("--files-per-batch", "--text-ids", "--every")


class Run:
    """Context for one job run: the parsed options and the sources and stores they refer to."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.options = options
        self.tables = Folder(spark, options.tables)
        self.store = InsightStore(self.tables)
        self.models = Folder(spark, getattr(options, "models", None) or options.tables)
        self.as_of = getattr(options, "as_of", None) or datetime.now(UTC).date()
        if "source" in options:
            credentials = {
                option: os.environ[name]
                for option, name in JDBC_VARIABLES.items()
                if name in os.environ
            }
            self.source = open_source(spark, options.source, credentials)
        if "feed" in options:
            self.feed = self._landing(options.feed, PRICE_FEED)
        if "requests" in options:
            self.requests = self._landing(options.requests, INSIGHT_REQUESTS)

    def _landing(self, path: str, table: Table) -> DataFrame:
        table_spec = table.with_text_ids(self.options.text_ids)
        return read_file_stream(
            self.tables.spark, path, table_spec, self.options.files_per_batch
        )


Job = Callable[[Run], None]
JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def job(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand with the given options, using its docstring as the help text."""

    def register(func: Job) -> Job:
        JOBS[name] = func, ("--tables", *options)
        return func

    return register


@job("extract", "--source")
def _extract(run: Run) -> None:
    """Copy the asset list and the price history into a folder."""
    extract(run.source, run.tables)


@job("build-dataset", "--source")
def _build_dataset(run: Run) -> None:
    """Build the labelled training dataset from the whole price history."""
    build_dataset(run.source, run.tables)


@job("refresh-dataset", "--source")
def _refresh_dataset(run: Run) -> None:
    """Merge the price feed and bring the stored dataset up to date."""
    refresh(run.source, run.tables)


@job("train", "--models", "--model", "--trees")
def _train(run: Run) -> None:
    """Train the classifier on the stored dataset, evaluate it and save it."""
    train(run.tables, run.models, run.options.model, Boosting(trees=run.options.trees))


@job("publish", *SCORING_OPTIONS, "--as-of", "--deliver-to")
def _publish(run: Run) -> None:
    """Score each asset's newest bar and publish its insight with factors."""
    report = publish(
        run.source,
        run.models,
        run.store,
        run.options.model,
        run.as_of,
        run.options.lookback_days,
    )
    if run.options.deliver_to:
        deliver_insights(report.published, open_database(run.options.deliver_to))


@job("backfill", *SCORING_OPTIONS, "--first", "--last")
def _backfill(run: Run) -> None:
    """Publish what a range of missed daily runs would have published."""
    options = run.options
    backfill(
        run.source,
        run.models,
        run.store,
        options.model,
        options.first,
        options.last,
        options.lookback_days,
    )


@job("retrain", "--source", "--model", "--as-of", "--trees", "--start-at")
def _retrain(run: Run) -> None:
    """Build the dataset, train a model and publish with it."""
    options = run.options
    retrain(
        run.source,
        run.tables,
        options.model,
        run.as_of,
        Boosting(trees=options.trees),
        options.start_at,
    )


@job("explain-moves", "--source", "--multiple")
def _explain_moves(run: Run) -> None:
    """Publish a note on every unusually large past move that has none."""
    explain_moves(run.source, run.store, run.options.multiple)


@job("parse-feed", "--source")
def _parse_feed(run: Run) -> None:
    """Type the price feed and quarantine unreadable updates."""
    parse_feed(run.source, run.tables)


@job("merge-feed", "--source")
def _merge_feed(run: Run) -> None:
    """Upsert the price feed into the stored history."""
    merge_feed(run.source, run.tables)


@job("import-insights", "--source")
def _import_insights(run: Run) -> None:
    """Start the insight and factor tables from existing ones."""
    run.store.seed(run.source)


@job("apply-requests", "--source")
def _apply_requests(run: Run) -> None:
    """Apply pending insight requests to the insight and factor tables."""
    apply_requests(run.source.read(INSIGHT_REQUESTS), run.store)


@job("load-database", "--source", "--database")
def _load_database(run: Run) -> None:
    """Fill a new serving database with existing insights and factors."""
    load_database(run.source, open_database(run.options.database))


@job("deliver-requests", "--source", "--database")
def _deliver_requests(run: Run) -> None:
    """Deliver pending insight requests to the serving database."""
    deliver_requests(
        run.source.read(INSIGHT_REQUESTS),
        open_database(run.options.database),
        run.tables,
    )


@job("repair-factors", "--source")
def _repair_factors(run: Run) -> None:
    """Drop copied factors and set orphans aside."""
    for status, count in sorted(
        repair(run.source, run.tables).groupBy("status").count().collect()
    ):
        log.info("%s: %d insights", status, count)


@job("report", "--source", "--query")
def _report(run: Run) -> None:
    """Run a query with its default parameters and store the result under the query's name."""
    result_df = run.options.query(run.tables.spark, run.options.source)
    output_table = run.tables.table(
        Table(run.options.query.__name__, result_df.schema, key=())
    )
    output_table.overwrite(result_df)
    log.info("wrote %s", output_table.compact())


@job("stream-bars", "--feed", *STREAMING_OPTIONS)
def _stream_bars(run: Run) -> None:
    """Keep the daily bars current from the price feed."""
    BarStream(run.tables).run(run.feed, run.options.every)


@job("stream-health", "--feed", *STREAMING_OPTIONS)
def _stream_health(run: Run) -> None:
    """Keep hourly counts of the feed's faults."""
    HealthStream(run.tables).run(run.feed, run.options.every)


@job("stream-indicators", "--source", "--feed", *STREAMING_OPTIONS)
def _stream_indicators(run: Run) -> None:
    """Keep each asset's newest indicators current."""
    IndicatorStream(run.tables, run.source).run(run.feed, run.options.every)


@job("stream-sector-returns", "--source", "--feed", *STREAMING_OPTIONS)
def _stream_sector_returns(run: Run) -> None:
    """Keep the daily sector and market returns current."""
    SectorReturnStream(run.tables, run.source).run(run.feed, run.options.every)


@job("stream-predictions", *SCORING_OPTIONS, "--as-of", "--feed", *STREAMING_OPTIONS)
def _stream_predictions(run: Run) -> None:
    """Keep every asset's prediction current."""
    options = run.options
    model = load_model(run.models, run.options.model)
    PredictionStream(
        run.tables, run.source, model, options.as_of, options.lookback_days
    ).run(run.feed, options.every)


@job("stream-requests", "--requests", *STREAMING_OPTIONS)
def _stream_requests(run: Run) -> None:
    """Apply insight requests as they arrive."""
    RequestStream(run.tables).run(run.requests, run.options.every)


@job("stream-outcomes", "--source", "--feed", "--requests", *STREAMING_OPTIONS)
def _stream_outcomes(run: Run) -> None:
    """Judge predictions by the prices that arrive after them."""
    OutcomeStream(run.tables, run.source).run(
        OutcomeStream.combine(run.requests, run.feed), run.options.every
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="barcast", description="Jobs from daily price bars to published insights."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (func, flags) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for flag in flags:
            subparser.add_argument(flag, **OPTIONS[flag])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"barcast {options.job}").getOrCreate()
    func, _ = JOBS[options.job]
    try:
        func(Run(spark, options))
    except BarcastError as error:
        log.error("%s failed: %s", options.job, error, exc_info=error.__cause__)
        return 1
    return 0
