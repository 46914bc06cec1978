"""Operate a warehouse, or run any job, from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import StarloomError
from starloom.jobs.catalog import discover_jobs
from starloom.model.orders import CHANGE_FEED, ORDER_ENTRIES
from starloom.plans.adoption import adopt_strictly
from starloom.plans.backlog import load_feed, load_landed
from starloom.plans.load import process_stage
from starloom.plans.staging import stage_entries, stage_rows
from starloom.plans.warehouse import Warehouse
from starloom.runtime import build_session
from starloom.sources.inbox import stream_inbox
from starloom.sources.tables import open_tables
from starloom.streaming.loader import start_load


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is _list_jobs:
        _list_jobs()
        return 0
    if options.command is _run:
        _check_job_arguments(parser, options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(options.master), options)
    except StarloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _init_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a warehouse if it does not exist."""
    if options.tables:
        adopt = adopt_strictly if options.strict else Warehouse.clone
        adopt(open_tables(spark, options.tables), options.warehouse)
    elif options.reset:
        Warehouse.create(spark, options.warehouse)
    else:
        Warehouse.open_or_create(spark, options.warehouse)


def _stage_orders(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append orders from Parquet to the staging table."""
    warehouse = Warehouse.open(spark, options.warehouse)
    if options.entries:
        stage_entries(
            warehouse, spark.read.schema(ORDER_ENTRIES.ddl).parquet(options.path)
        )
    else:
        stage_rows(warehouse, spark.read.parquet(options.path))


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load staged rows, or pending batches if a feed is given."""
    warehouse = Warehouse.open(spark, options.warehouse)
    if options.feed:
        load_feed(warehouse, spark.read.schema(CHANGE_FEED.ddl).parquet(options.feed))
    elif options.landed:
        load_landed(warehouse, options.landed)
    else:
        process_stage(warehouse)


def _stream_inbox(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load change sets as they arrive in an inbox directory."""
    feed_df = stream_inbox(spark, options.inbox, CHANGE_FEED)
    warehouse = Warehouse.open(spark, options.warehouse)
    start_load(feed_df, warehouse, every=options.every).awaitTermination()


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query the warehouse's tables in Spark SQL."""
    Warehouse.open(spark, options.warehouse, options.version).register_views()
    _save_or_show(spark.sql(options.statement), options)


def _list_jobs() -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a warehouse or a directory of tables."""
    _save_or_show(
        discover_jobs()[options.job](
            spark, options.input, **_get_job_arguments(options)
        ),
        options,
    )


def _get_job_arguments(options: argparse.Namespace) -> dict[str, int | str]:
    return dict(options.set) | (
        {"output_dir": options.output_dir} if options.output_dir else {}
    )


def _check_job_arguments(
    parser: argparse.ArgumentParser, options: argparse.Namespace
) -> None:
    unknown_args = (
        _get_job_arguments(options).keys()
        - inspect.signature(discover_jobs()[options.job]).parameters
    )
    if unknown_args:
        parser.error(f"{options.job} takes no {', '.join(sorted(unknown_args))}")


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, int | str]:
    name, _, value = text.partition("=")
    return name, int(value) if value.removeprefix("-").isdecimal() else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless the cluster's settings name it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    init = add_command("init", _init_warehouse, "warehouse")
    init.add_argument(
        "--strict", action="store_true", help="refuse tables that break a constraint"
    )
    init_mode = init.add_mutually_exclusive_group()
    init_mode.add_argument("--tables", help="start from the tables in this folder")
    init_mode.add_argument(
        "--reset", action="store_true", help="drop the tables that exist"
    )

    stage = add_command("stage", _stage_orders, "warehouse", "path")
    stage.add_argument(
        "--entries", action="store_true", help="typed-in text; quarantine bad rows"
    )

    load_source = add_command(
        "load", _run_load, "warehouse"
    ).add_mutually_exclusive_group()
    load_source.add_argument("--feed", help="a change feed in Parquet")
    load_source.add_argument("--landed", help="a folder of CSV batch folders")

    follow = add_command("follow", _stream_inbox, "warehouse", "inbox")
    follow.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    sql = add_command("sql", _sql, "warehouse", "statement")
    sql.add_argument("--version", type=int, help="query an earlier commit")

    add_command("jobs", _list_jobs)
    run = add_command("run", _run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("input")
    run.add_argument("--output-dir", help="where a job that writes puts its tables")
    run.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    for query in (sql, run):
        query.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        query.add_argument(
            "--show", type=int, default=20, help="or print this many rows"
        )
    return parser
