"""The command line: one subcommand per job, for a shell or a scheduler to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hazeline.catalog import discover_queries
from hazeline.ingest.cities import setup_warehouse
from hazeline.ingest.cycles import load_new_runs
from hazeline.ingest.load import LoadReport, load_responses
from hazeline.ingest.request_log import replay_log
from hazeline.ingest.updates import merge_deliveries
from hazeline.marts.build import build_marts, describe_models, register_models
from hazeline.marts.refresh import refresh_marts
from hazeline.plans.cycle import run_cycle
from hazeline.quality.rules import DataTestsFailed, run_data_tests
from hazeline.reports.publish import publish_dashboard
from hazeline.session import build_session
from hazeline.sources.feeds import FEEDS, plan_requests
from hazeline.sources.fetch import Fetcher, land_run
from hazeline.sources.tables import (
    API_REQUESTS,
    CITIES,
    FEED_RESPONSES,
    INCOMING_CITIES,
    to_ddl,
)
from hazeline.sources.warehouse import Warehouse, read_table
from hazeline.streaming import marts, monitors, responses
from hazeline.streaming.inbox import Inbox, utc_now

_FEEDS_BY_SOURCE = {feed.source: feed for feed in FEEDS}
_STREAMS = {
    "responses": responses.stream_responses,
    "marts": marts.stream_marts,
    "city-alerts": marts.stream_city_alerts,
    "spikes": marts.stream_spikes,
    "aqi-board": monitors.stream_aqi_board,
    "volume": monitors.stream_update_volume,
    **{feed.source: partial(marts.stream_updates, feed=feed) for feed in FEEDS},
}


def setup(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the base tables where absent and register a list of cities."""
    reader = warehouse.spark.read.schema(to_ddl(INCOMING_CITIES.types))
    if options.cities.endswith(".csv"):
        entries = reader.csv(
            options.cities, header=True, enforceSchema=False, mode="FAILFAST"
        )
    else:
        entries = reader.parquet(options.cities)
    _show("Rejected entries", setup_warehouse(warehouse, entries, options.as_of))


def fetch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Call the feeds for all active cities and land the responses."""
    requests = plan_requests(warehouse.read(CITIES), dict(options.url))
    fetcher = Fetcher(options.tasks, options.calls_per_task, options.user_agent)
    landed = land_run(
        Warehouse(warehouse.spark, options.landing),
        requests,
        options.run,
        options.as_of,
        fetcher,
    )
    _show(
        "Attempts",
        landed.groupBy("source", "status_code")
        .count()
        .orderBy("source", "status_code"),
    )


def ingest(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Load the runs that have new responses into the raw tables; exits with 1 if one has newly failed."""
    return _print_load_report(
        _select_loader(options)(warehouse, _read_landed_responses(warehouse, options))
    )


def merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge delivered updates into the raw tables and refresh the marts where they are touched."""
    feeds = [_FEEDS_BY_SOURCE[source] for source in options.feeds]
    deliveries = {
        feed: read_table(warehouse.spark, options.landing, feed.updates)
        for feed in feeds
    }
    refresh_marts(warehouse, merge_deliveries(warehouse, deliveries), options.as_of)


def build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild all marts."""
    _show("Models", describe_models(build_marts(warehouse, options.as_of)))


def check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the data tests on the built models; exits with 1 if one fails."""
    _show("Data tests", run_data_tests(warehouse))


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Ingest, build and check in one go; exits with 1 if a run has newly failed or a data test fails."""
    report = run_cycle(
        warehouse,
        _read_landed_responses(warehouse, options),
        options.as_of,
        loader=_select_loader(options),
    )
    _show("Data tests", report.tests)
    return _print_load_report(report.load)


def publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the dashboard's report tables and print its headline figures."""
    _show("Headline figures", publish_dashboard(warehouse, options.output))


def replay(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Recover the two hourly tables from the request log, into another folder."""
    target = Warehouse(warehouse.spark, options.output)
    if target.holds(API_REQUESTS):
        raise SystemExit(
            f"{options.output} is a warehouse in use, whose tables may hold more than the log"
        )
    replay_log(warehouse.read(API_REQUESTS), target)


def stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Keep tables current from files as they land."""
    inbox = Inbox(
        warehouse.spark,
        options.landing,
        options.checkpoint,
        options.every,
        options.files_per_batch,
    )
    _STREAMS[options.name](warehouse, inbox).awaitTermination()


def query(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a named query over the warehouse's tables."""
    function = discover_queries()[options.name]
    given = {**vars(options), "run_at": options.as_of}
    arguments = {
        name: given[name]
        for name in inspect.signature(function).parameters
        if given.get(name) is not None
    }
    _write_or_show(
        options.name,
        function(warehouse.spark, warehouse.root, **arguments),
        options.save,
    )


def sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL over the staging views and the built marts."""
    register_models(warehouse, options.since, options.until)
    _write_or_show("Result", warehouse.spark.sql(options.statement), options.save)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    warehouse = Warehouse(
        build_session(), options.warehouse, getattr(options, "origin", None)
    )
    if options.job is not setup and not warehouse.holds(CITIES):
        raise SystemExit(f"{warehouse.root} is no warehouse yet; run setup first")
    try:
        return options.job(warehouse, options) or 0
    except DataTestsFailed as failure:
        _show("Failed data tests", failure.results.filter("NOT passed"))
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hazeline", description=__doc__)
    commands = parser.add_subparsers(required=True)
    shared = {
        "landing": {"help": "folder in which responses or updates land"},
        "output": {"help": "folder to write to"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": utc_now(),
            "help": "UTC time; default: now",
        },
        "--feeds": {
            "nargs": "+",
            "choices": _FEEDS_BY_SOURCE,
            "default": list(_FEEDS_BY_SOURCE),
        },
        "--from-run": {
            "type": int,
            "help": "load all runs from this id once, and keep no progress",
        },
        "--save": {
            "help": "write the result to this new folder instead of showing its first rows"
        },
    }

    def command(job, *names: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("warehouse", help="folder of the warehouse")
        for name in names:
            subparser.add_argument(name, **shared[name])
        return subparser

    option = command(setup, "--as-of").add_argument
    option(
        "cities",
        help=f"Parquet or .csv list with the columns {', '.join(INCOMING_CITIES.columns)}",
    )
    option("--origin", help="folder of exported tables to start from")

    option = command(fetch, "landing", "--as-of").add_argument
    option("--run", type=int, required=True, help="id of this polling run")
    option(
        "--url",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "ADDRESS"),
        help="a feed's address",
    )
    option("--user-agent", default=Fetcher.user_agent)
    option("--tasks", type=int, default=Fetcher.tasks)
    option("--calls-per-task", type=int, default=Fetcher.calls_per_task)

    command(ingest, "landing", "--feeds", "--from-run")
    command(merge, "landing", "--feeds", "--as-of")
    command(build, "--as-of")
    command(check)
    command(refresh, "landing", "--from-run", "--as-of")
    command(publish, "output")
    command(replay, "output")

    option = command(stream, "landing").add_argument
    option("name", choices=_STREAMS)
    option(
        "--checkpoint", required=True, help="shared folder for this stream's progress"
    )
    option(
        "--every",
        help="interval between batches, such as '5 minutes'; default: stop when caught up",
    )
    option("--files-per-batch", type=int, default=Inbox.files_per_batch)

    option = command(query, "--as-of", "--save").add_argument
    option(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    option("--city-name")
    option("--hold-out-from", type=datetime.fromisoformat)

    option = command(sql, "--save").add_argument
    option("statement")
    option(
        "--since",
        type=_local_time,
        help="first local time in the hourly models; earlier weeks are not read",
    )
    option(
        "--until",
        type=_local_time,
        help="local time before which the hourly models end",
    )
    return parser


def _local_time(text: str) -> datetime:
    """A wall-clock time. As in the feeds, an offset is dropped and not applied."""
    return datetime.fromisoformat(text).replace(tzinfo=None)


def _select_loader(
    options: argparse.Namespace,
) -> Callable[[Warehouse, DataFrame], LoadReport]:
    """The next cycle, unless the options ask for a one-off load of some runs or feeds."""
    feeds = tuple(
        feed
        for feed in FEEDS
        if feed.source in getattr(options, "feeds", _FEEDS_BY_SOURCE)
    )
    return (
        load_new_runs
        if options.from_run is None and feeds == FEEDS
        else partial(load_responses, feeds=feeds)
    )


def _read_landed_responses(
    warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    landed = read_table(warehouse.spark, options.landing, FEED_RESPONSES)
    return (
        landed
        if options.from_run is None
        else landed.filter(landed.run_id >= options.from_run)
    )


def _print_load_report(report: LoadReport) -> int:
    """Print a load's totals and refused calls; returns the exit status."""
    _show(
        "Runs",
        report.outcomes.groupBy("source", "outcome")
        .count()
        .orderBy("source", "outcome"),
    )
    _show("Refused calls", report.refused_calls)
    return 1 if report.failed_runs else 0


def _write_or_show(title: str, rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        _show(title, rows)


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(50, truncate=40)
