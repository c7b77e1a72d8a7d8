"""Command-line interface for running jobs from a scheduler: ``python -m starloom <command> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from starloom.forecast import job as forecast_job
from starloom.identity.links import IdentityMap
from starloom.music.job import export_listening_reports
from starloom.plans.inputs import read_tables
from starloom.plans.music import MUSIC_TABLES
from starloom.retail import compaction, etl, feeds, history, repair, sql_reports
from starloom.retail.tables import DIM_CUSTOMER, FACTS, FACT_EVENT, FACT_ORDER
from starloom.retail.warehouse import LoadPolicy, Warehouse
from starloom.session import session_builder
from starloom.sources.export import load_sql_reports
from starloom.sources.store import Store
from starloom.streaming.arrivals import LandingZone
from starloom.streaming.retail import load_new_records

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], bool]


def run_etl(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Read the export files, stage and validate them, and load the warehouse."""
    policy = LoadPolicy(timedelta(days=args.lookback_days), args.include_undated)
    sources = feeds.sources(args.line_per_record, args.fixed_columns)
    return bool(
        etl.run_etl(spark, args.sources, args.store, policy, sources).sources_read
    )


def run_stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the records that arrived since the last run."""
    load_new_records(
        LandingZone(args.landing, args.files_per_batch),
        Warehouse(Store(spark, args.store)),
    )
    return True


def run_repair(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backfill staged rows excluded by the watermarks, and rekey facts that reference UNKNOWN."""
    warehouse = Warehouse(Store(spark, args.store))
    for table in (DIM_CUSTOMER, *FACTS):
        log.info(
            "Backfilled %d rows of %s",
            repair.backfill(warehouse, table).count(),
            table.name,
        )
    for table in (FACT_ORDER, FACT_EVENT):
        log.info(
            "Rekeyed %d rows of %s",
            repair.rekey_unknown(warehouse, table).count(),
            table.name,
        )
    return True


def run_compaction(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compact small files in the fact tables, and print the obsolete directories."""
    for obsolete_dir in compaction.compact_warehouse(spark, args.store):
        print(obsolete_dir)
    return True


def merge_customer_history(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge a Parquet table of raw customer rows into the stored history of names, emails and cities."""
    history.merge_customer_history(
        Store(spark, args.store), spark.read.parquet(args.customers)
    )
    return True


def run_reports(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the built-in sales reports, or the results of a directory of .sql files, as CSV."""
    reports = load_sql_reports(spark, args.queries) if args.queries else None
    store = Store(spark, args.store)
    results = sql_reports.export_reports(
        store, args.output, reports, single_file=args.single_file
    )
    return bool(results) and all(result.status != "failed" for result in results)


def run_listening_reports(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the five listening reports as CSV."""
    export_listening_reports(
        *read_tables(spark, args.tables, *MUSIC_TABLES), args.output
    )
    return True


def run_forecast(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Backtest and forecast monthly series from historical CSV data."""
    keys = dict.fromkeys(args.keys, "string")
    forecast_job.run_forecast(
        spark,
        args.history,
        args.output,
        keys,
        args.horizon,
        args.holdout,
        multiline=args.multiline,
    )
    return True


def merge_links(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge a Parquet table of links (id1, id2) into the stored identity map."""
    version = IdentityMap(Store(spark, args.store)).merge(
        spark.read.parquet(args.links)
    )
    log.info("The identity map is at version %d", version)
    return True


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Run one of the library's jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    subparser = add_command("etl", run_etl, "sources", "store")
    subparser.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="also load rows this far behind a mark",
    )
    subparser.add_argument(
        "--include-undated", action="store_true", help="load customers without a date"
    )
    subparser.add_argument(
        "--line-per-record",
        nargs="+",
        default=[],
        choices=[feed.name for feed in feeds.ALL_FEEDS if feed.line_reader],
        help="exports that are JSON Lines, or CSV without line breaks in fields; their files are split",
    )
    subparser.add_argument(
        "--fixed-columns",
        action="store_true",
        help="skip learning the exports' columns",
    )

    subparser = add_command("stream", run_stream, "landing", "store")
    subparser.add_argument(
        "--files-per-batch", type=int, help="default: everything new in one batch"
    )

    add_command("repair", run_repair, "store")
    add_command("compact", run_compaction, "store")
    add_command("customer-history", merge_customer_history, "customers", "store")

    subparser = add_command("reports", run_reports, "store", "output")
    subparser.add_argument("--queries", help="a folder with one query per .sql file")
    subparser.add_argument(
        "--single-file", action="store_true", help="one file per report; for small ones"
    )

    add_command("listening-reports", run_listening_reports, "tables", "output")

    subparser = add_command("forecast", run_forecast, "history", "output")
    subparser.add_argument(
        "--keys", nargs="*", default=[], help="the columns that tell series apart"
    )
    subparser.add_argument("--horizon", type=int, default=12, help="months to forecast")
    subparser.add_argument(
        "--holdout", type=int, default=24, help="months to backtest on"
    )
    subparser.add_argument(
        "--multiline", action="store_true", help="fields may hold line breaks"
    )

    add_command("merge-links", merge_links, "links", "store")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if no source was read or a report failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    return 0 if args.command(session_builder().getOrCreate(), args) else 1
