"""Command-line interface. Database and Redis settings are Spark session settings: pass them with `--conf`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from yieldmill.aggregates.staged import (
    create_pairs_df,
    compute_sum_count_mean,
    sum_slice_maxima,
)
from yieldmill.history.exports import publish_history
from yieldmill.ingest.changes import (
    merge_changes,
    initialize_values_table,
    get_values_table,
)
from yieldmill.ingest.incremental import extract_new_values
from yieldmill.ingest.load import load_values
from yieldmill.ingest.repair import MD5_TO_BIGINT_SQL, repair_extract
from yieldmill.ingest.report import export_report
from yieldmill.ingest.snapshot import copy_tables, profile_columns
from yieldmill.plans.files import validate_folder
from yieldmill.plans.lineage import materialize
from yieldmill.reports import REPORTS
from yieldmill.returns.period import (
    LookBack,
    fund_returns,
    period_return,
    returns_table,
)
from yieldmill.returns.publish import (
    DEFAULT_HASH_NAME,
    ReturnHash,
    format_drift_report,
    publish_from_database,
)
from yieldmill.returns.refresh import PublishedReturns
from yieldmill.returns.requests import LOOKUP_INPUTS
from yieldmill.session import build_session
from yieldmill.sinks.database import sync_table
from yieldmill.sinks.folder_store import FolderStore
from yieldmill.sinks.hashes import HashStore
from yieldmill.sinks.redis_store import RedisStore
from yieldmill.sinks.table import StoredTable
from yieldmill.sinks.text import format_as_tsv, write_lines
from yieldmill.sources.dbapi import Slice, bind_by_position
from yieldmill.sources.ranges import KeyRange, get_key_bounds, range_scan
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.sources.settings import (
    get_dbapi_database,
    read_sql,
    get_session_database,
)
from yieldmill.sources.tables import FundTables, read_table, read_tables
from yieldmill.streaming.adjusted import AdjustedHistory
from yieldmill.streaming.changes import ChangeStates
from yieldmill.streaming.feeds import read_feed
from yieldmill.streaming.intake import DailyIntake
from yieldmill.streaming.latest import LatestValues
from yieldmill.streaming.requests import RequestResponder
from yieldmill.streaming.returns import LiveReturns

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], StreamingQuery | None]


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_folder(text: str) -> str:
    try:
        return validate_folder(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


def _parse_pair(text: str) -> tuple[int, int]:
    key, value = text.split(",")
    return int(key), int(value)


OPTIONS = {
    "report": {
        "choices": REPORTS,
        "metavar": "REPORT",
        "help": f"one of: {', '.join(REPORTS)}",
    },
    "table": {
        "choices": SCHEMAS,
        "metavar": "TABLE",
        "help": f"one of: {', '.join(SCHEMAS)}",
    },
    "sql": {"help": "the query text"},
    "folder": {"type": _parse_folder, "help": "the output folder of another command"},
    "--input": {
        "type": _parse_folder,
        "required": True,
        "help": "folder with the input tables",
    },
    "--output": {
        "type": _parse_folder,
        "required": True,
        "help": "folder for the result",
    },
    "--store": {
        "required": True,
        "help": "'redis' for the session's server, or a folder to keep hashes in",
    },
    "--hash-name": {
        "default": DEFAULT_HASH_NAME,
        "help": "the hash that receives the returns",
    },
    "--months": {"type": int, "default": 1, "help": "length of the period (default 1)"},
    "--day-offset": {
        "type": int,
        "default": 0,
        "help": "days to move the start by (default 0)",
    },
    "--query": {
        "type": _parse_setting,
        "action": "append",
        "metavar": "TABLE=SQL",
        "help": "how to select a table that has other names in the database",
    },
    "--repair": {"action": "store_true", "help": "correct the fields that differ"},
    "--md5-number": {
        "default": MD5_TO_BIGINT_SQL,
        "metavar": "SQL",
        "help": "the first 15 digits of MD5({}) as a number",
    },
    "--schema": {
        "metavar": "DDL",
        "help": "the result's columns, e.g. 'id bigint', if the database reports no types",
    },
    "--split-by": {"help": "integer column by which to read in parallel"},
    "--where": {
        "required": True,
        "action": "append",
        "metavar": "CONDITION",
        "help": "one slice; repeat for more",
    },
    "--key": {"required": True, "help": "the integer column to cut into ranges"},
    "--bounds": {
        "type": int,
        "nargs": 2,
        "metavar": ("LOW", "HIGH"),
        "help": "keys to read, inclusive (default all)",
    },
    "--slice": {
        "type": json.loads,
        "required": True,
        "action": "append",
        "metavar": "JSON",
        "help": "one slice as an object of named parameters; repeat for more",
    },
    "--bind": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "the parameters for positional placeholders, in order",
    },
    "--run": {
        "type": json.loads,
        "action": "append",
        "dest": "runs",
        "metavar": "JSON",
        "help": "the list of parameters for one run; repeat for more",
    },
    "--to": {
        "required": True,
        "metavar": "TABLE",
        "help": "the existing table of the database that gets the rows",
    },
    "--keys": {
        "required": True,
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "the columns that identify a row",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "number of rows to print (default 20)",
    },
    "--pairs": {
        "type": _parse_pair,
        "nargs": "+",
        "metavar": "K,V",
        "help": "the list of pairs",
    },
    "--pairs-in": {
        "metavar": "FOLDER",
        "help": "folder with the table keyed_pairs, instead of a list",
    },
    "--slices": {"type": int, "default": 100, "help": "number of slices (default 100)"},
    "--start": {
        "type": int,
        "default": 4,
        "help": "least result of a slice (default 4)",
    },
    "--feeds": {
        "type": _parse_folder,
        "required": True,
        "help": "folder with one subfolder of delivered files per table",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files in one batch (default 1000)",
    },
    "--interval": {
        "help": "keep running, with a batch this often, e.g. '1 minute'; else stop when caught up"
    },
    "--conf": {
        "type": _parse_setting,
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "a session setting",
    },
}
PERIOD_OPTIONS = ("--months", "--day-offset")
PUBLISH_OPTIONS = ("--store", "--hash-name", *PERIOD_OPTIONS)
STREAM_OPTIONS = ("--feeds", "--output", "--files-per-batch", "--interval")

COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given `OPTIONS`. Its docstring is used as the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("returns", "--input", "--output", *PERIOD_OPTIONS)
def _compute_returns(spark: SparkSession, args: Arguments) -> None:
    """Compute every eligible fund's return and replace the output table."""
    period_return(spark, args.input, args.output, args.months, args.day_offset)


@command("publish", *PUBLISH_OPTIONS, "--query")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Compute the returns from the SQL database and publish them to a hash."""
    target = ReturnHash(_create_hash_store(spark, args), args.hash_name)
    publish_from_database(
        get_session_database(spark),
        target,
        _build_lookback(args),
        dict(args.query or ()),
    )


@command("refresh", "--input", "--output", *PUBLISH_OPTIONS)
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh stored and published returns from the change log, building them first if needed."""
    published = _create_published_returns(spark, args, args.output)
    tables = FundTables.from_folder(spark, args.input)
    if not published.table.exists():
        published.rebuild(tables)
    published.apply(tables, read_table(spark, args.input, "net_value_change"))


@command("reconcile", "--input", *PUBLISH_OPTIONS, "--repair")
def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Count the fields of the published hash that are missing, stale or orphaned, and optionally correct them."""
    target = ReturnHash(_create_hash_store(spark, args), args.hash_name)
    drift = materialize(
        target.drift(
            fund_returns(
                FundTables.from_folder(spark, args.input), _build_lookback(args)
            )
        )
    )
    _show_fault_counts(format_drift_report(drift))
    if args.repair:
        target.repair(drift)


@command("report", "report", "--input", "--output")
def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report and replace the output table."""
    StoredTable(spark, args.output).replace(REPORTS[args.report](spark, args.input))


@command("query", "sql", "--output", "--split-by", "--schema")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a query on the SQL database and replace the output table with its result."""
    StoredTable(spark, args.output).replace(
        read_sql(spark, args.sql, args.split_by, _parse_schema(args))
    )


@command("scan-where", "sql", "--where", "--output", "--schema")
def _scan_where(spark: SparkSession, args: Arguments) -> None:
    """Read a query result in parallel, partitioned by predicate, and replace the output table."""
    database, source = get_session_database(spark).prepare(args.sql)
    StoredTable(spark, args.output).replace(
        database.scan(source, args.where, _parse_schema(args), labelled=True)
    )


@command("scan-range", "sql", "--key", "--bounds", "--slices", "--output", "--schema")
def _scan_range(spark: SparkSession, args: Arguments) -> None:
    """Read a query result in parallel, partitioned into equal-width key ranges, and replace the output table."""
    database, source = get_session_database(spark).prepare(args.sql)
    bounds = (
        KeyRange(*args.bounds)
        if args.bounds
        else get_key_bounds(database, source, args.key)
    )
    StoredTable(spark, args.output).replace(
        range_scan(database, source, args.key, bounds, args.slices, _parse_schema(args))
    )


@command("scan-bound", "sql", "--slice", "--bind", "--output", "--schema")
def _scan_bound(spark: SparkSession, args: Arguments) -> None:
    """Run a parameterised query once per slice and replace the output table."""
    slices = [Slice(index, parameters) for index, parameters in enumerate(args.slice)]
    bind = bind_by_position(*args.bind) if args.bind else dict
    result_df = get_dbapi_database(spark).bound_scan(
        args.sql, slices, bind, _parse_schema(args)
    )
    StoredTable(spark, args.output).replace(result_df)


@command("export-report", "sql", "--run", "--output", "--schema")
def _export_report(spark: SparkSession, args: Arguments) -> None:
    """Run a query verbatim, once per parameter list, and save the results with their row numbers."""
    export_report(
        get_dbapi_database(spark),
        args.sql,
        args.output,
        args.runs or [()],
        _parse_schema(args),
    )


@command("look-up", "sql", "folder", "--bind", "--output", "--schema")
def _look_up(spark: SparkSession, args: Arguments) -> None:
    """Run a query once per row of a stored table, binding its columns, and save each row joined to its results."""
    input_df = StoredTable(spark, args.folder).read()
    joined_df = get_dbapi_database(spark).bound_join(
        args.sql, input_df, args.bind or input_df.columns, _parse_schema(args)
    )
    StoredTable(spark, args.output).replace(joined_df)


@command("write-back", "folder", "--to", "--keys")
def _write_back(spark: SparkSession, args: Arguments) -> None:
    """Sync a SQL database table to match a stored table in a single transaction."""
    sync_table(
        StoredTable(spark, args.folder).read(),
        args.keys,
        get_dbapi_database(spark, writable=True),
        args.to,
    )


@command("snapshot", "--output", "--query")
def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Copy the return job's tables from the SQL database, resuming an unfinished copy, and profile them."""
    snapshots = copy_tables(
        get_session_database(spark), args.output, queries=dict(args.query or ())
    )
    profile_columns(snapshots).show(
        sum(len(df.columns) for df in snapshots.values()), truncate=False
    )


@command("extract", "--output", "--query")
def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the unit values written since the last run into the output table."""
    extract_new_values(get_session_database(spark), args.output, dict(args.query or ()))


@command("repair-extract", "--output", "--query", "--md5-number")
def _repair_extract(spark: SparkSession, args: Arguments) -> None:
    """Repair extracted rows that were deleted or modified in the database without a new update timestamp."""
    _show_fault_counts(
        repair_extract(
            get_session_database(spark),
            args.output,
            dict(args.query or ()),
            args.md5_number,
        )
    )


@command("load", "--input", "--output")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Split the raw unit values into the clean and quarantine tables."""
    load_values(read_table(spark, args.input, "net_value"), args.output)


@command("merge", "--input", "--output")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the change log into the stored unit values, initialising the table first if needed."""
    table = get_values_table(spark, args.output)
    if not table.exists():
        initialize_values_table(table, read_table(spark, args.input, "net_value"))
    merge_changes(table, read_table(spark, args.input, "net_value_change"))


@command("export-text", "table", "--input", "--output")
def _export_text(spark: SparkSession, args: Arguments) -> None:
    """Save a table as tab-separated lines."""
    write_lines(format_as_tsv(read_table(spark, args.input, args.table)), args.output)


@command("export-history", "--input", "--store")
def _export_history(spark: SparkSession, args: Arguments) -> None:
    """Publish each code's daily values to a separate hash."""
    publish_history(
        read_table(spark, args.input, "net_value"), _create_hash_store(spark, args)
    )


@command("mean", "--pairs", "--pairs-in")
def _mean(spark: SparkSession, args: Arguments) -> None:
    """Print the mean value of a list of key-value pairs."""
    print(compute_sum_count_mean(_load_pairs(spark, args), "v").first()["mean"])


@command("slice-max-sum", "--pairs", "--pairs-in", "--slices", "--start", "--output")
def _slice_max_sum(spark: SparkSession, args: Arguments) -> None:
    """Save key-value pairs as text and store the sum of the per-slice maxima for each key."""
    output_table = StoredTable(spark, args.output)
    output_table.replace(
        sum_slice_maxima(
            _load_pairs(spark, args),
            f"{output_table.folder}/pairs",
            args.slices,
            args.start,
        )
    )


@command("stream-returns", *STREAM_OPTIONS, "--input", *PUBLISH_OPTIONS)
def _stream_returns(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Update fund returns and their hash as unit values arrive."""
    published = _create_published_returns(spark, args, f"{args.output}/returns")
    values = _read_feed(spark, args, "net_value")
    job = LiveReturns(
        args.output,
        FundTables.from_folder(spark, args.input, net_value=values),
        published,
    )
    return job.start(values, args.interval)


@command("stream-latest", *STREAM_OPTIONS, "--store")
def _stream_latest(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain each code's latest unit value in a hash."""
    return LatestValues(_create_hash_store(spark, args), args.output).start(
        _read_feed(spark, args, "net_value"), args.interval
    )


@command("stream-changes", *STREAM_OPTIONS)
def _stream_changes(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain the latest state of each changed value."""
    return ChangeStates(spark, args.output).start(
        _read_feed(spark, args, "net_value_change"), args.interval
    )


@command("stream-intake", *STREAM_OPTIONS)
def _stream_intake(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Count incoming values per provider and day."""
    return DailyIntake(spark, args.output).start(
        _read_feed(spark, args, "net_value"), args.interval
    )


@command("stream-requests", *STREAM_OPTIONS, "--input")
def _stream_requests(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Respond to return requests as they arrive."""
    job = RequestResponder(args.output, *read_tables(spark, args.input, *LOOKUP_INPUTS))
    return job.start(_read_feed(spark, args, "return_request"), args.interval)


@command("stream-adjusted", *STREAM_OPTIONS)
def _stream_adjusted(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Update the adjusted history as values and adjustment factors arrive."""
    feeds = (
        _read_feed(spark, args, table) for table in ("net_value", "adjusting_factor")
    )
    return AdjustedHistory(spark, args.output).start(*feeds, args.interval)


@command("show", "folder", "--rows")
def _show(spark: SparkSession, args: Arguments) -> None:
    """Print the first rows of a stored table."""
    StoredTable(spark, args.folder).read().show(args.rows, truncate=False)


@command("superseded", "folder")
def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders of a stored table that its latest version no longer references."""
    for folder in StoredTable(spark, args.folder).superseded():
        print(folder)


def _show_fault_counts(faults: DataFrame) -> None:
    example = F.min(struct(*faults.drop("fault").columns))
    counts = faults.groupBy("fault").agg(
        count("*").alias("count"), to_json(example).alias("example")
    )
    counts.orderBy("fault").show(truncate=False)


def _parse_schema(args: Arguments) -> StructType | None:
    return StructType.fromDDL(args.schema) if args.schema else None


def _build_lookback(args: Arguments) -> LookBack:
    return LookBack(args.months, args.day_offset)


def _create_hash_store(spark: SparkSession, args: Arguments) -> HashStore:
    return (
        RedisStore.from_session(spark)
        if args.store == "redis"
        else FolderStore(spark, args.store)
    )


def _create_published_returns(
    spark: SparkSession, args: Arguments, folder: str
) -> PublishedReturns:
    target = ReturnHash(_create_hash_store(spark, args), args.hash_name)
    return PublishedReturns(returns_table(spark, folder), target, _build_lookback(args))


def _load_pairs(spark: SparkSession, args: Arguments) -> DataFrame:
    if (args.pairs is None) == (args.pairs_in is None):
        raise ValueError("give either --pairs or --pairs-in")
    return (
        create_pairs_df(spark, args.pairs)
        if args.pairs
        else read_table(spark, args.pairs_in, "keyed_pairs")
    )


def _read_feed(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    return read_feed(spark, f"{args.feeds}/{table}", table, args.files_per_batch)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a one-line error message on invalid arguments, settings or schemas."""
    parser = argparse.ArgumentParser(prog="yieldmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--conf"):
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("yieldmill").setLevel(logging.INFO)
    try:
        streaming_query = args.run(build_session(settings=dict(args.conf or ())), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"yieldmill: {error}\n")
    if streaming_query:
        streaming_query.awaitTermination()
