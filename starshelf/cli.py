"""Loads, checks and queries a product-review warehouse."""

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starshelf.analytics import rankings
from starshelf.analytics.dashboards import backfill_category_dashboard
from starshelf.errors import DataError
from starshelf.plans.erasure import erase_reviewers
from starshelf.plans.load import load_from_text
from starshelf.plans.refresh import refresh_warehouse
from starshelf.quality.audit import audit_warehouse
from starshelf.quality.checks import integrity_checks, require_rows
from starshelf.recommend import requests
from starshelf.registry import entry_points
from starshelf.sources.deliveries import read_lines, read_numbered_lines
from starshelf.warehouse.model import Warehouse
from starshelf.warehouse.storage import (
    create_staging_views,
    has_staging,
    run_sql,
    read_staging,
)

Arguments = argparse.Namespace

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site for every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


RECOMMENDATIONS = _index_by_name(*requests.RECOMMENDATIONS)
RANKINGS = _index_by_name(*rankings.ALL_TIME_RANKINGS)
PERIOD_RANKINGS = _index_by_name(
    rankings.best_rated_in_interval, rankings.most_reviewed_since
)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the warehouse from rating and catalog text files."""
    return load_from_text(
        spark, args.ratings, args.catalog, args.root, args.zone, args.strict
    )


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally load a new delivery of text files into the warehouse."""
    ratings = read_lines(spark, args.ratings)
    catalog = read_numbered_lines(spark, args.catalog)
    return refresh_warehouse(ratings, catalog, args.root, args.delivery_id, args.zone)


def _erase(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase all ratings by the users listed in a text file, one ID per line."""
    return erase_reviewers(spark.read.text(args.users).toDF("user_id"), args.root)


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reconcile every table row by row against a rebuild from the stored staging tables."""
    return audit_warehouse(
        args.root, read_staging(spark, args.root), args.findings, args.strict
    )


def _check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fail if a table is empty, and report key, range and referential integrity violations."""
    warehouse = Warehouse.as_found(spark, args.root)
    require_rows(warehouse.by_name())
    return integrity_checks(warehouse, args.strict)


def _get_row_limit(args: Arguments) -> int | None:
    """Return a row limit if the result is only printed, to avoid computing it in full."""
    return None if args.output else args.show


def _recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the alternatives to one or more products."""
    product_requests = requests.create_requests(spark, *args.asins)
    return RECOMMENDATIONS[args.kind](
        Warehouse.load(spark, args.root), product_requests, _get_row_limit(args)
    )


def _rank(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank products or reviewers over all time."""
    return RANKINGS[args.kind](Warehouse.load(spark, args.root), _get_row_limit(args))


def _rank_since(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank products by their reviews since a given year and month."""
    warehouse = Warehouse.load(spark, args.root)
    return PERIOD_RANKINGS[args.kind](
        warehouse, args.year, args.month, limit=_get_row_limit(args)
    )


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement over the warehouse and staging tables."""
    if has_staging(spark, args.root):
        create_staging_views(read_staging(spark, args.root))
    parameters = dict(args.text) | {
        name: json.loads(value) for name, value in args.number
    }
    return run_sql(Warehouse.load(spark, args.root), args.statement, parameters)


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the daily category dashboard for a date range (all dates by default)."""
    staging = read_staging(spark, args.root)
    return backfill_category_dashboard(
        staging, args.root, args.first_day, args.last_day
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data directory."""
    query = entry_points()[args.query]
    writes_tables = "root" in inspect.signature(query).parameters
    return (
        query(spark, args.data, root=args.root)
        if writes_tables
        else query(spark, args.data)
    )


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starshelf", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(name: str, action: Callable, needs_root: bool = True) -> Callable:
        add_arg = subparsers.add_parser(name, help=action.__doc__).add_argument
        subparsers.choices[name].set_defaults(action=action)
        add_arg("--root", required=needs_root, help="folder of the stored tables")
        add_arg("--output", help="write the result to this new Parquet folder")
        add_arg(
            "--show", type=int, default=20, help="rows to print if there is no --output"
        )
        add_arg("--conf", help="a Spark setting", **key_value_kwargs)
        return add_arg

    add_load_arg = add_command("load", _load)
    add_refresh_arg = add_command("refresh", _refresh)
    for add_arg in (add_load_arg, add_refresh_arg):
        add_arg("--ratings", required=True, help="path pattern of the rating files")
        add_arg("--catalog", required=True, help="path pattern of the catalog files")
        add_arg("--zone", default="UTC", help="time zone in which days are cut")
    add_load_arg("--strict", action="store_true", help="fail on a malformed line")
    add_refresh_arg(
        "--delivery-id", help="by default, a delivery is recognised by its content"
    )

    add_command("check", _check)(
        "--strict", action="store_true", help="fail on any violation"
    )

    add_arg = add_command("audit", _audit)
    add_arg("--findings", required=True, help="folder for the missing and surplus rows")
    add_arg("--strict", action="store_true", help="fail if any table differs")

    add_command("erase", _erase)(
        "--users", required=True, help="path pattern of the files of user ids"
    )

    add_arg = add_command("recommend", _recommend)
    add_arg("kind", choices=RECOMMENDATIONS)
    add_arg("asins", nargs="+")

    add_command("rank", _rank)("kind", choices=RANKINGS)

    add_arg = add_command("rank-since", _rank_since)
    add_arg("kind", choices=PERIOD_RANKINGS)
    add_arg("year", type=int)
    add_arg("month", type=int)

    add_arg = add_command("sql", _sql)
    add_arg("statement")
    add_arg("--text", help="a string for the parameter :NAME", **key_value_kwargs)
    add_arg("--number", help="a number for the parameter :NAME", **key_value_kwargs)

    add_arg = add_command("dashboard", _dashboard)
    add_arg("--first-day", type=dt.date.fromisoformat)
    add_arg("--last-day", type=dt.date.fromisoformat)

    add_arg = add_command("run", _run, needs_root=False)
    add_arg(
        "query", choices=entry_points(), metavar="query", help="one of those in 'list'"
    )
    add_arg("--data", required=True, help="folder of the input tables")

    subparsers.add_parser("list", help="Name and describe the queries for 'run'.")
    return parser


def _sort_for_display(result: DataFrame) -> DataFrame:
    """Sort ranked results by their group keys (the columns before ``pos``), then by ``pos``."""
    if "pos" not in result.columns:
        return result
    return result.orderBy(*result.columns[: result.columns.index("pos") + 1])


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in entry_points().items():
            print(f"{name:32}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"starshelf {args.command}")
    spark = builder.config(map=DEFAULT_SETTINGS | dict(args.conf)).getOrCreate()
    try:
        result = args.action(spark, args)
    except (AnalysisException, DataError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        _sort_for_display(result).show(args.show, truncate=48)
    return 0
