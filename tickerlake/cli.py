"""Build, maintain and query a lakehouse of daily equity data."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tickerlake.bronze.dividends import read_all_histories
from tickerlake.bronze.prices import extract_landed_bars
from tickerlake.bronze.wide import land_wide_downloads
from tickerlake.errors import LakeError
from tickerlake.gold.layer import GOLD_SCHEMA, GoldLayer
from tickerlake.gold.reports import REPORT_DEFINITIONS, answer, build_combined_report
from tickerlake.operators.changes import CHANGE_TYPE
from tickerlake.plans import maintain, summaries
from tickerlake.plans.extract import extract_bronze
from tickerlake.plans.medallion import refresh_medallion, run_medallion
from tickerlake.plans.publish import publish_gold
from tickerlake.plans.transform import build_silver
from tickerlake.registry import QUERIES
from tickerlake.session import build_session
from tickerlake.settings import DEFAULT_WINDOW, EXCHANGE_TIME_ZONE, LoadWindow
from tickerlake.sources import files
from tickerlake.sources.inputs import COMPANY_PROFILES, PRICE_DOWNLOADS
from tickerlake.sources.layers import BronzeLayer, SilverLayer

log = logging.getLogger(__name__)

_FOLDER_HELP = {
    "input": "folder with the input tables",
    "bronze": "root of the bronze layer",
    "silver": "root of the silver layer",
    "gold": "root of the gold layer",
    "quotes": "folder for the landed quotes",
}
_KEY_VALUE_ARG_OPTIONS = {"action": "append", "default": [], "metavar": "NAME=VALUE"}


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"'{text}' is neither true nor false")
    return text.lower() == "true"


_CONVERTERS = {
    bool: _parse_bool,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
}


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        name: value for name, _, value in (text.partition("=") for text in assignments)
    }


def _build_load_window(options: argparse.Namespace) -> LoadWindow:
    now = datetime.now(ZoneInfo(EXCHANGE_TIME_ZONE)).replace(tzinfo=None)
    return LoadWindow(options.start, options.run_time or now)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild all three layers from the landing data. To resume an interrupted run, pass the same run time."""
    roots = options.bronze, options.silver, options.gold
    gold = run_medallion(
        spark,
        options.input,
        *roots,
        _build_load_window(options),
        schema=options.schema,
        replace=options.replace,
    )
    return summaries.gold_inventory(gold)


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally update a published lake through to gold with new downloads, dividend histories and profiles."""
    roots = options.silver, options.gold
    gold = refresh_medallion(
        spark, options.input, *roots, _build_load_window(options), schema=options.schema
    )
    return summaries.gold_inventory(gold)


def _land_wide(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Unpivot wide-format downloads into one row per download, ticker and day."""
    return land_wide_downloads(
        spark, options.input, options.quotes, _build_load_window(options)
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract the landing data into the bronze tables."""
    return summaries.bronze_coverage(
        extract_bronze(
            spark, options.input, options.bronze, _build_load_window(options)
        )
    )


def _transform(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the silver facts and dimensions from the bronze tables."""
    return summaries.silver_control_totals(
        build_silver(spark, options.bronze, options.silver)
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the silver tables as gold views and external tables."""
    gold = publish_gold(
        spark,
        options.silver,
        options.gold,
        replace=options.replace,
        schema=options.schema,
    )
    return summaries.gold_inventory(gold)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one or all of the five standard reports, or list the calendar, from the published gold tables."""
    gold = GoldLayer(spark, options.gold, options.schema)
    gold.attach()
    if options.only:
        return (
            gold.calendar()
            if options.only == "calendar"
            else answer(gold, options.only)
        )
    return build_combined_report(gold).orderBy("report", "place")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new downloads and dividend histories into silver, and refresh the yearly facts and calendar."""
    silver = SilverLayer.for_output(spark, options.silver, options.input)
    window = _build_load_window(options)
    changes = maintain.refresh_prices(
        silver, extract_landed_bars(PRICE_DOWNLOADS.read(spark, options.input), window)
    )
    maintain.refresh_dividends(silver, read_all_histories(spark, options.input), window)
    return changes.groupBy(CHANGE_TYPE).count()


def _merge_profiles(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge new profiles into the bronze companies and the silver dimensions, preserving existing keys."""
    bronze = BronzeLayer.for_output(spark, options.bronze, options.input)
    silver = SilverLayer.for_output(spark, options.silver, options.input)
    changes = maintain.merge_companies(
        bronze, COMPANY_PROFILES.read(spark, options.input)
    )
    maintain.refresh_company_dimensions(silver, bronze.companies.read())
    return changes.groupBy(CHANGE_TYPE).count()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query by name."""
    query = QUERIES[options.name]
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    kwargs = (
        {"window": _build_load_window(options)}
        if parameters.pop("window", None)
        else {}
    )
    for name, text in _parse_assignments(options.set).items():
        if name not in parameters:
            raise ValueError(
                f"{options.name} has no parameter '{name}'; it takes: {', '.join(parameters) or 'none'}"
            )
        kwargs[name] = _CONVERTERS.get(parameters[name].annotation, str)(text)
    return query(spark, options.input, **kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries with their purposes.")

    def add_command(
        name: str, job: Callable, *folders: str, windowed: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, folders=folders)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, metavar="DIR", help=_FOLDER_HELP[folder]
            )
        if "gold" in folders:
            subparser.add_argument(
                "--schema",
                default=GOLD_SCHEMA,
                help="catalog schema of the gold tables",
            )
        if windowed:
            subparser.add_argument(
                "--start",
                type=date.fromisoformat,
                default=DEFAULT_WINDOW.start,
                help="first day",
            )
            subparser.add_argument(
                "--run-time",
                type=datetime.fromisoformat,
                help="New York clock time, by default now",
            )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="new folder to write all result rows to, as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="rows to print without --output",
        )
        subparser.add_argument(
            "--conf",
            **_KEY_VALUE_ARG_OPTIONS,
            help="a Spark setting, in place of the library's default",
        )
        return subparser

    run_parser = add_command(
        "run", _run, "input", "bronze", "silver", "gold", windowed=True
    )
    run_parser.add_argument(
        "--replace",
        action="store_true",
        help="take the gold names over from another lake",
    )
    add_command("update", _update, "input", "silver", "gold", windowed=True)
    add_command("land-wide", _land_wide, "input", "quotes", windowed=True)
    add_command("extract", _extract, "input", "bronze", windowed=True)
    add_command("transform", _transform, "bronze", "silver")
    publish_parser = add_command("publish", _publish, "silver", "gold")
    publish_parser.add_argument(
        "--replace", action="store_true", help="replace gold tables that exist"
    )
    report_parser = add_command("report", _report, "gold")
    report_parser.add_argument(
        "--only",
        choices=[*REPORT_DEFINITIONS, "calendar"],
        help="one report in its own columns",
    )
    add_command("refresh", _refresh, "input", "silver", windowed=True)
    add_command("merge-profiles", _merge_profiles, "input", "bronze", "silver")
    query_parser = add_command("query", _query, "input", windowed=True)
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="one of the names that 'list' prints",
    )
    query_parser.add_argument(
        "--set", **_KEY_VALUE_ARG_OPTIONS, help="a parameter of the query"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickerlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options=_parse_assignments(options.conf)
    )
    try:
        if options.output:
            for folder in options.folders:
                files.require_disjoint_paths(
                    spark, getattr(options, folder), options.output
                )
            options.job(spark, options).write.parquet(options.output)
        else:
            options.job(spark, options).show(options.show, truncate=False)
    except (LakeError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
