"""Commands for running the customer and order warehouse from a scheduler."""

import argparse
import csv
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.quality import DataQualityError
from strongroom.plans.withdrawals import Withdrawal
from strongroom.sales.build import build_warehouse
from strongroom.sales.corrections import back_out_orders, control_vault_tests
from strongroom.sales.deliveries import (
    CUSTOMER_LANDING,
    ORDER_LANDING,
    export_new_orders,
    landing_freshness,
    load_deliveries,
    with_stored_landing,
)
from strongroom.sales.feeds import Feed, LandingFeed, TableFeed
from strongroom.sales.reports import orders_by_region_tier
from strongroom.sales.warehouse import StoredWarehouse
from strongroom.session import session_builder
from strongroom.sources.store import Store

_FEEDS = {feed.name: feed for feed in (LandingFeed, TableFeed)}


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a feed, rebuild the derived tables and run the data tests."""
    feed = with_stored_landing(_FEEDS[args.feed](spark, args.inputs), args.location)
    test_kwargs = {"more_tests": control_vault_tests} if args.reconcile else {}
    result = build_warehouse(feed, args.clock, args.location, **test_kwargs)
    _print_rows(
        result.test_results.orderBy("passed", "relation", "column_name", "test_name")
    )
    result.raise_if_failed()


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new customer and order files into the landing tables and load the vault."""
    source_dirs = {
        CUSTOMER_LANDING: args.customer_files,
        ORDER_LANDING: args.order_files,
    }
    load_deliveries(
        LandingFeed(spark, args.inputs).at(args.clock), args.location, source_dirs
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export source orders not yet in the landing table to CSV files for ingestion."""
    feed = _resolve_landing_feed(spark, args).at(args.clock)
    print(export_new_orders(feed, args.order_files, args.batch_size))


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a record source's order deliveries for a date range and print the corrections."""
    withdrawal = Withdrawal(args.sender, args.first_day, args.last_day)
    _print_rows(
        back_out_orders(_resolve_landing_feed(spark, args), args.location, withdrawal)
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show order counts by region, nation and tier from a stored warehouse."""
    store = Store(spark, f"{args.location}/{args.feed}")
    _print_rows(orders_by_region_tier(StoredWarehouse(store.snapshot())))


def freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the time since each landing table's last load. Warnings do not fail the command."""
    warn_after = timedelta(hours=args.warn_after_hours)
    _print_rows(
        landing_freshness(_resolve_landing_feed(spark, args), args.clock, warn_after)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with status 1 if any data test fails."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(session_builder().getOrCreate(), args)
    except DataQualityError as error:
        raise SystemExit(f"data tests failed: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    option_specs = {
        "inputs": {"required": True, "help": "folder with the input tables"},
        "location": {"required": True, "help": "folder of the stored warehouse"},
        "feed": {"choices": sorted(_FEEDS), "default": LandingFeed.name},
        "clock": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "ISO time",
        },
        "customer-files": {"required": True, "help": "folder of delivered JSON files"},
        "order-files": {"required": True, "help": "folder of delivered CSV files"},
        "warn-after-hours": {"type": float, "default": 24},
        "reconcile": {
            "action": "store_true",
            "help": "also compare with a vault built afresh",
        },
        "batch-size": {"type": int, "default": 1_000_000, "help": "orders per file"},
        "sender": {"required": True, "help": "record source of the faulty deliveries"},
        "first-day": {"required": True, "type": date.fromisoformat, "help": "ISO date"},
        "last-day": {"required": True, "type": date.fromisoformat, "help": "ISO date"},
    }
    options_by_command = {
        build: ["inputs", "location", "feed", "clock", "reconcile"],
        deliver: ["inputs", "location", "customer-files", "order-files", "clock"],
        export: ["inputs", "location", "order-files", "batch-size", "clock"],
        withdraw: ["inputs", "location", "sender", "first-day", "last-day"],
        report: ["location", "feed"],
        freshness: ["inputs", "location", "clock", "warn-after-hours"],
    }
    parser = argparse.ArgumentParser(prog="strongroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command, option_names in options_by_command.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(f"--{name}", **option_specs[name])
    return parser


def _resolve_landing_feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    """Return the landing feed for a build, using the warehouse's landing tables if they exist."""
    return with_stored_landing(LandingFeed(spark, args.inputs), args.location)


def _print_rows(df: DataFrame) -> None:
    """Print every row as tab-separated text, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
