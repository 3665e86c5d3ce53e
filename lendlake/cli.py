"""Command-line interface. Each subcommand is a function whose parameters define its arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.changes import loading
from lendlake.changes.handlers import BATCH_JOBS
from lendlake.plans import batches, daily, upkeep
from lendlake.plans.install import install
from lendlake.registry import QUERIES
from lendlake.reports.catalog import search_books
from lendlake.session import build_session
from lendlake.snapshots import Snapshot
from lendlake.sources.database import Connection, extract_table
from lendlake.sources.imports import read_import_rows
from lendlake.sources.json_lines import write_json_lines
from lendlake.sources.parquet import open_store, open_tables, parquet_path
from lendlake.sources.requests import read_requests
from lendlake.streaming import balances, charts, requests, sessions
from lendlake.streaming.runner import Stream

_SINGLE_FEED_STREAMS = {
    "all-requests": requests.apply_all_requests,
    "circulation": requests.apply_requests,
    "intake": requests.land_requests,
    "book-edits": requests.upsert_book_edits,
    "sessions": sessions.fold_searches,
}

_ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of the names that `list` shows",
    },
    "job": {"choices": BATCH_JOBS},
    "name": {"choices": [*_SINGLE_FEED_STREAMS, "chart", "balances"]},
    "data_dir": {"help": "a folder of <name>.parquet files, or a store"},
    "store": {"help": "the folder of the store"},
    "feed": {"help": "a Parquet file, or a folder of them"},
    "progress": {"help": "the folder in which the stream notes how far it is"},
    "today": {"type": date.fromisoformat, "help": "the business date, as yyyy-mm-dd"},
    "out": {"help": "a new folder for the result; without it the first rows are shown"},
    "json": {"action": "store_true", "help": "write JSON lines instead of Parquet"},
    "by_row": {
        "action": "store_true",
        "help": "quarantine single rows instead of refusing whole batches",
    },
    "interval": {
        "help": 'keep running, with a batch every so often, such as "5 minutes"'
    },
    "files_per_batch": {"type": int},
    "payments": {
        "help": "the request feed that the balances stream takes payments from"
    },
    "slices": {"type": int, "help": "the number of parallel connections"},
}


def _output_result(df: DataFrame, out: str | None, json: bool) -> None:
    if out is None:
        df.show(truncate=False)
    elif json:
        write_json_lines(df, out)
    else:
        df.write.parquet(out)


def _run(
    spark: SparkSession,
    query: str,
    data_dir: str,
    store: str | None = None,
    today: date | None = None,
    out: str | None = None,
    json: bool = False,
) -> None:
    """Run a named query."""
    options = {
        name: value for name, value in {"store": store, "today": today}.items() if value
    }
    if (
        unsupported := options.keys()
        - inspect.signature(QUERIES[query]).parameters.keys()
    ):
        raise SystemExit(f"{query} does not take --{min(unsupported)}")
    _output_result(QUERIES[query](spark, data_dir, **options), out, json)


def _search(
    spark: SparkSession,
    data_dir: str,
    term: str,
    out: str | None = None,
    json: bool = False,
) -> None:
    """Search the catalogue, with the wildcards %, _ and [a-c]."""
    _output_result(search_books(open_tables(spark, data_dir), term), out, json)


def _extract(
    spark: SparkSession, url: str, table: str, data_dir: str, slices: int = 8
) -> None:
    """Extract a table from a JDBC database into a folder of table files."""
    extract_table(spark, Connection(url), table, slices, parquet_path(data_dir, table))


def _install(spark: SparkSession, data_dir: str, store: str, today: date) -> None:
    """Initialize a store from table files and write the standard reports."""
    install(open_tables(spark, data_dir), store, today).show(truncate=False)


def _apply(spark: SparkSession, job: str, feed: str, store: str, today: date) -> None:
    """Apply a batch of requests to a store."""
    batches.run_requests(
        open_store(spark, store), read_requests(spark, feed), BATCH_JOBS[job], today
    )


def _replay(spark: SparkSession, feed: str, store: str) -> None:
    """Replay a log of mixed request kinds against a store, in arrival order."""
    batches.run_log(open_store(spark, store), read_requests(spark, feed))


def _load(
    spark: SparkSession, feed: str, store: str, today: date, by_row: bool = False
) -> None:
    """Load import rows into a store."""
    loader = loading.load_rows if by_row else loading.load_batches
    batches.run_import(
        open_store(spark, store), read_import_rows(spark, feed), loader, today
    )


def _close(spark: SparkSession, feed: str, store: str, today: date) -> None:
    """Run the daily close: process the request backlog, mark overdue loans and write the closing reports."""
    close_result = daily.close_day(
        open_store(spark, store), read_requests(spark, feed), today
    )
    daily.read_day(close_result, daily.CLOSING_TOTALS, today).show()


def _stream(
    spark: SparkSession,
    name: str,
    feed: str,
    store: str,
    progress: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    payments: str | None = None,
) -> None:
    """Run a streaming query that updates a store as files arrive."""
    stream = Stream(spark, store, progress, interval, files_per_batch)
    tables = open_tables(spark, store)
    if name in _SINGLE_FEED_STREAMS:
        query = _SINGLE_FEED_STREAMS[name](stream, feed)
    elif name == "chart":
        query = charts.track_weekly_top_books(stream, feed, tables.books)
    elif payments:
        query = balances.track_balances(stream, feed, payments, tables.borrowings)
    else:
        raise SystemExit("the balances stream needs --payments")
    query.awaitTermination()


def _tidy(spark: SparkSession, store: str) -> None:
    """Compact a store's changed rows and small appends, and list the folders unused by its latest snapshot."""
    for folder in upkeep.find_unused_folders(
        upkeep.compact(Snapshot.latest(spark, store))
    ):
        print(folder)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendlake", description="Spark jobs for lending data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in (
        _run,
        _search,
        _extract,
        _install,
        _apply,
        _replay,
        _load,
        _close,
        _stream,
        _tidy,
    ):
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"), help=_summary(command).replace("%", "%%")
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            options = _ARGUMENTS.get(name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **options)
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", default=parameter.default, **options
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_parser().parse_args(argv))
    command = arguments.pop("command")
    if command is None:
        print(
            "\n".join(f"{name:28}{_summary(query)}" for name, query in QUERIES.items())
        )
        return
    logging.basicConfig()
    logger = logging.getLogger("lendlake")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or build_session(), **arguments)
    finally:
        logger.setLevel(previous_level)
