"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flatgauge.jobs import (
    export,
    ingest,
    monitor,
    prepare,
    regions,
    retrain,
    review,
    score,
    train,
    tune,
)
from flatgauge.jobs.workspace import log, readable
from flatgauge.models.selection import CANDIDATES, draw_candidates
from flatgauge.operators.splits import TemporalSplit
from flatgauge.session import build_session
from flatgauge.sources.tables import read_modelling_table
from flatgauge.streaming import drift, errors, feed, requests


def follow_drift(
    spark: SparkSession,
    request_log: str,
    table: str,
    output: str,
    interval: str | None = None,
    close_after: str | None = None,
    state_partitions: int = drift.STATE_PARTITIONS,
) -> StreamingQuery:
    """Stream the request log and maintain a drift status per day and feature."""
    train_df = read_modelling_table(spark, table)
    return drift.start_drift_stream(
        spark, request_log, train_df, output, interval, close_after, state_partitions
    )


COMMANDS: dict[str, Callable] = {
    "load-export": ingest.load_export,
    "ingest-feed": ingest.ingest_feed,
    "upsert-feed": ingest.upsert_feed,
    "remove-reposts": ingest.remove_reposts,
    "ingest-log": ingest.ingest_log,
    "prepare": prepare.prepare,
    "train": train.train,
    "train-regions": regions.train_per_region,
    "tune": tune.tune,
    "retrain": retrain.retrain,
    "describe": review.describe_model,
    "analyze": review.analyze_errors,
    "explain": review.explain_model,
    "explain-listings": review.explain_listings,
    "export": export.export_assets,
    "screen": score.screen_requests,
    "score": score.score,
    "drift": monitor.check_drift,
    "replay": monitor.replay_log,
    "metrics": monitor.publish_metrics,
    "follow-requests": requests.start_request_stream,
    "follow-drift": follow_drift,
    "follow-errors": errors.start_error_stream,
    "follow-feed": feed.start_feed_stream,
}

# Commands that return a short report to print to stdout.
REPORT_COMMANDS = {"train-regions", "analyze", "explain", "drift", "replay", "metrics"}

OPTIONS = {
    "listings": dict(help="raw listings"),
    "export": dict(help="the portal's CSV export, with its header line"),
    "date_formats": dict(
        nargs="+", help="how the export writes dates, such as dd.MM.yyyy"
    ),
    "feed": dict(help="table of raw CSV records"),
    "requests": dict(help="table of requests"),
    "request_log": dict(help="JSON-lines log, or a .parquet table of its lines"),
    "estimates": dict(help="table of scored offers"),
    "table": dict(help="modelling table"),
    "model": dict(help="folder of model artifacts"),
    "name": dict(help="name of the model within the folder"),
    "workspace": dict(help="folder in which the training jobs keep their results"),
    "output": dict(help="where to write"),
    "quarantine": dict(help="where to write faulty records"),
    "region": dict(help="value of regio1 to model"),
    "key": dict(help="column that names the region"),
    "keep": dict(
        choices=("first", "last", "none"),
        help="which posting of a reposted flat to keep",
    ),
    "models": dict(nargs="+", help="names of the models to compare"),
    "features": dict(nargs="+", help="numeric features to check"),
    "candidates": dict(
        type=lambda count: draw_candidates(int(count)),
        help=f"settings to try (default {CANDIDATES})",
    ),
    "split": dict(
        type=TemporalSplit, metavar="YYYY-MM-DD", help="first day of the test period"
    ),
    "run_id": dict(help="name of the run; repeat it to resume the run"),
    "test_rows_only": dict(
        action="store_true", help="use only the postal codes that training held out"
    ),
    "interval": dict(
        help='keep running and start a batch this often, such as "1 minute"'
    ),
    "close_after": dict(help='ignore rows that are this late, such as "2 days"'),
    "state_partitions": dict(type=int, help="partitions of a new stream's state"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one option per job parameter. Parameters without a default are required."""
    parser = argparse.ArgumentParser(
        prog="flatgauge", description="Rent modelling on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if an input is missing or invalid."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flatgauge").setLevel(logging.INFO)
    try:
        result = COMMANDS[command](
            SparkSession.getActiveSession() or build_session(), **options
        )
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and command in REPORT_COMMANDS:
        print(readable(result))
    return 0
