"""Operate an event warehouse, or run any query on a folder of tables."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import SparkSession

from slatehouse import commands
from slatehouse.catalog import Query, discover_queries, get_query_options
from slatehouse.functions.times import utc_now
from slatehouse.plans.loading.keys import keys_kept_current
from slatehouse.schemas import DIMENSION_TABLES
from slatehouse.session import build_session
from slatehouse.sources.table import WriteConflict
from slatehouse.sources.warehouse import Warehouse

# Adds a command that works on a warehouse, and returns its parser.
_AddCommand = Callable[[Callable], ArgumentParser]

_EDITABLE_TABLES = ("fact_events", *DIMENSION_TABLES, "batch_manifest", "staged_events")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    warehouse = Warehouse(spark, args.location)
    upkeep = (
        keys_kept_current
        if args.command in commands.DIMENSION_WRITE_COMMANDS
        else nullcontext
    )
    try:
        with upkeep(warehouse):
            return args.command(warehouse, args) or 0
    except (WriteConflict, FileNotFoundError) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="slatehouse", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        sub = choices.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.add_argument("location", metavar="warehouse", help="the warehouse's folder")
        sub.set_defaults(command=command)
        return sub

    for add_group in (_add_loads, _add_streams, _add_edits, _add_review):
        add_group(add)
    run = choices.add_parser("run", help=commands.run.__doc__)
    queries = run.add_subparsers(required=True, metavar="query")
    for name, query in discover_queries().items():
        _add_query_arguments(
            queries.add_parser(name, help=query.__doc__.replace("%", "%%")), query
        )
    return parser


def _add_loads(add: _AddCommand) -> None:
    sub = add(commands.bootstrap)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "exports", nargs="?", help="a folder with a <table>.parquet per dimension"
    )
    source.add_argument(
        "--empty", action="store_true", help="to fill them with 'insert' instead"
    )

    ingest = add(commands.ingest)
    reload = add(commands.reload)
    ingest.add_argument(
        "paths", nargs="+", help="JSON files, or folders that hold them"
    )
    ingest.add_argument(
        "--declared-only", action="store_true", help="land no undeclared fields"
    )
    reload.add_argument("days", nargs="+", help="the batches, as yyyy-MM-dd")
    reload.add_argument(
        "--replace", action="store_true", help="drop events that the zone lacks"
    )
    for sub in (ingest, reload):
        sub.add_argument(
            "--manifest", help="the senders' counts; else the source is counted"
        )
        sub.add_argument(
            "--accept-late", action="store_true", help="load other days' records too"
        )
        sub.add_argument(
            "--rows", type=int, default=100, help="how many statuses to print"
        )


def _add_streams(add: _AddCommand) -> None:
    watch = add(commands.watch)
    stream = add(commands.stream)
    stream.add_argument("job", choices=commands.STREAMS)
    for sub in (watch, stream):
        sub.add_argument("folder", help="where the files arrive")
        sub.add_argument(
            "--every", help="such as '5 minutes'; without it, catch up and stop"
        )
        sub.add_argument(
            "--max-files", type=int, help="the most files to take in one increment"
        )


def _add_edits(add: _AddCommand) -> None:
    source = add(commands.update_users).add_mutually_exclusive_group(required=True)
    source.add_argument("--changes", help="Parquet file or folder of profile changes")
    source.add_argument(
        "--late-changes", help="the same, with backdated ones spliced into history"
    )
    source.add_argument("--roster", help="Parquet file or folder that lists all users")

    sub = add(commands.erase_users)
    sub.add_argument(
        "roster", help="Parquet file or folder that lists all users who stay"
    )

    sub = add(commands.insert)
    sub.add_argument("table", choices=_EDITABLE_TABLES)
    sub.add_argument(
        "statement", help="such as \"VALUES (1, 'opened', 'Study', true)\""
    )
    sub.add_argument(
        "--by-name", action="store_true", help="match columns by name, not position"
    )

    sub = add(commands.update)
    sub.add_argument("table", choices=_EDITABLE_TABLES)
    sub.add_argument(
        "--set", action="append", required=True, metavar="COLUMN=EXPRESSION"
    )
    sub.add_argument("--where", required=True, metavar="CONDITION")

    add(commands.tidy).add_argument(
        "chores", nargs="+", choices=commands.MAINTENANCE_TASKS
    )


def _add_review(add: _AddCommand) -> None:
    action = add(commands.branches).add_mutually_exclusive_group()
    action.add_argument(
        "--publish", metavar="BRANCH", help="publish its held days after review"
    )
    action.add_argument("--drop", metavar="BRANCH", help="give up its held days")
    action.add_argument(
        "--drop-idle", metavar="DAYS", type=int, help="drop all idle for so long"
    )

    revert = add(commands.revert)
    unused = add(commands.unused)
    for sub in (revert, unused):
        sub.add_argument(
            "--table", choices=(*_EDITABLE_TABLES, "raw_events"), default="fact_events"
        )
    unused.add_argument(
        "--undo-steps", type=int, default=1, help="reverts to keep possible"
    )

    sub = add(commands.sql)
    sub.add_argument("statement")
    sub.add_argument("--branch", help="see fact_events as this open branch does")
    _add_output_options(sub)


def _add_query_arguments(parser: ArgumentParser, query: Query) -> None:
    parser.add_argument(
        "location", metavar="data_dir", help="Parquet exports, or a warehouse"
    )
    parser.set_defaults(command=commands.run, query=query)
    value_parsers = {datetime: _moment, date: date.fromisoformat, int: int}
    for option in get_query_options(query):
        flag = "--" + option.name.replace("_", "-")
        if option.annotation is bool:
            how = {"action": BooleanOptionalAction}
        else:
            how = {"type": value_parsers.get(option.annotation, str)}
        parser.add_argument(
            flag, default=option.default, help="default: %(default)s", **how
        )
    _add_output_options(parser)


def _moment(text: str) -> datetime:
    return utc_now() if text == "now" else datetime.fromisoformat(text)


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="without --output, rows to print"
    )
