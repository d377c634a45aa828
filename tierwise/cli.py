"""Build, check and inspect the retail tables. The exit code is 1 if an update or a check fails."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwise.errors import UpdateError
from tierwise.plans import landing
from tierwise.plans import refresh as jobs
from tierwise.plans.assertions import check_tables
from tierwise.plans.relocation import copy_tables
from tierwise.plans.update import UpdateStatus, update_log
from tierwise.queries.registry import QUERIES
from tierwise.retail import BUILT_TABLES
from tierwise.session import build_session
from tierwise.sources import schemas
from tierwise.sources.tables import ParquetSource
from tierwise.storage.namespace import Namespace, ScratchNamespace, drop_namespace

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        return 0 if options.run(build_session(options.master), options) else 1
    except (AnalysisException, UpdateError, ValueError) as error:
        print(f"tierwise: {str(error).splitlines()[0]}", file=sys.stderr)
        return 1


def setup(spark: SparkSession, options: Options) -> bool:
    """Create the namespace and load its two source tables. Safe to rerun."""
    jobs.load_sources(
        _open_namespace(spark, options), *_read_deliveries(spark, options)
    )
    return True


def deliver(spark: SparkSession, options: Options) -> bool:
    """Atomically append a delivery to the source tables. Idempotent when --id is set."""
    if not (options.orders or options.changes):
        raise ValueError("A delivery needs --orders, --changes or both.")
    return _report_status(
        jobs.deliver(
            _open_namespace(spark, options),
            *_read_deliveries(spark, options),
            options.id,
        )
    )


def land_files(spark: SparkSession, options: Options) -> bool:
    """Overwrite orders_raw from a folder of CSV files, quarantining malformed lines."""
    return _report_status(
        landing.ingest_order_files(_open_namespace(spark, options), options.path)
    )


def land_messages(spark: SparkSession, options: Options) -> bool:
    """Overwrite the change feed from a Parquet table of JSON messages, only if all of them are valid."""
    messages = _read_input(spark, options.path, schemas.CHANGE_MESSAGES)
    return _report_status(
        landing.ingest_change_messages(_open_namespace(spark, options), messages)
    )


def refresh(spark: SparkSession, options: Options) -> bool:
    """Refresh the tables and print the status as JSON."""
    namespace = _open_namespace(spark, options)
    sources = _resolve_sources(namespace, options)
    sources = replace(
        sources,
        changes=replace(sources.changes, files_per_portion=options.files_per_portion),
    )
    return _report_status(
        jobs.refresh(
            namespace,
            sources,
            options.tables,
            _load_definitions(spark, options),
            options.full,
        )
    )


def repair(spark: SparkSession, options: Options) -> bool:
    """Quarantine the source orders and change events that cause an update to fail."""
    namespace = _open_namespace(spark, options)
    definitions = _load_definitions(spark, options)
    jobs.quarantine_failing_orders(namespace, definitions)
    return _report_status(jobs.quarantine_failing_events(namespace, definitions))


def copy(spark: SparkSession, options: Options) -> bool:
    """Copy all tables to a new namespace and verify them, so that refreshes can resume there."""
    source = _open_namespace(spark, options)
    copy_tables(
        source,
        Namespace(spark, options.to, options.to_root or options.root),
        _load_definitions(spark, options),
    )
    return True


def drop(spark: SparkSession, options: Options) -> bool:
    """Drop the namespace with its tables and checkpoints, and print any folder that needs manual deletion."""
    if folder := drop_namespace(spark, options.namespace, options.root):
        print(folder)
    return True


def check(spark: SparkSession, options: Options) -> bool:
    """Validate the stored tables against their sources and print each check result as JSON."""
    namespace = _open_namespace(spark, options)
    results = check_tables(
        namespace,
        _resolve_sources(namespace, options),
        _load_definitions(spark, options),
    ).collect()
    for result in results:
        print(json.dumps(result.asDict()))
    return all(result.passed for result in results)


def show(spark: SparkSession, options: Options) -> bool:
    """Print the first rows of a stored table, sorted by all columns."""
    df = _open_namespace(spark, options).read(options.table)
    df.orderBy(df.columns).show(options.rows, truncate=False)
    return True


def log(spark: SparkSession, options: Options) -> bool:
    """Print the latest updates with their outcomes and rule counts."""
    updates = update_log(_open_namespace(spark, options)).orderBy(
        "finished_at", ascending=False
    )
    updates.show(options.rows, truncate=False, vertical=True)
    return True


def unused(spark: SparkSession, options: Options) -> bool:
    """Print the folders no longer referenced by any published table, for use by a retention job."""
    for folder in _open_namespace(spark, options).unused_folders():
        print(folder)
    return True


def query(spark: SparkSession, options: Options) -> bool:
    """Run a predefined query over a folder of Parquet inputs."""
    try:
        result = QUERIES[options.name](spark, options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows, truncate=False)
    finally:
        ScratchNamespace.drop_all(spark)
    return True


def _report_status(status: UpdateStatus) -> bool:
    print(json.dumps(status.as_dict()))
    return status.is_success


def _open_namespace(spark: SparkSession, options: Options) -> Namespace:
    allow_create = options.run in (setup, land_files, land_messages, refresh)
    return Namespace(
        spark, options.namespace, options.root, must_exist=not allow_create
    )


def _read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    source = ParquetSource(path, schema)
    source.checked(spark)
    return source.read(spark)


def _read_deliveries(spark: SparkSession, options: Options) -> list[DataFrame | None]:
    inputs = (
        (options.orders, schemas.ORDERS),
        (options.changes, schemas.CUSTOMER_CHANGES),
    )
    return [
        ParquetSource(path, schema).checked(spark) if path else None
        for path, schema in inputs
    ]


def _resolve_sources(namespace: Namespace, options: Options) -> jobs.Sources:
    default_sources = jobs.Sources.in_namespace(namespace)
    return jobs.Sources(
        (
            ParquetSource(options.orders, schemas.ORDERS)
            if options.orders
            else default_sources.orders
        ),
        (
            ParquetSource(options.changes, schemas.CUSTOMER_CHANGES)
            if options.changes
            else default_sources.changes
        ),
    )


def _load_definitions(spark: SparkSession, options: Options) -> jobs.Definitions:
    if options.rules:
        return jobs.Definitions.with_configured_rules(
            _read_input(spark, options.rules, schemas.QUALITY_RULES)
        )
    return jobs.DEFAULT_DEFINITIONS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierwise", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    namespace_commands = (
        setup,
        deliver,
        land_files,
        land_messages,
        refresh,
        repair,
        check,
        show,
        log,
        unused,
        copy,
        drop,
    )
    parsers: dict[Callable, argparse.ArgumentParser] = {}
    for command in (*namespace_commands, query):
        parsers[command] = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        parsers[command].set_defaults(run=command)

    for command in namespace_commands:
        parsers[command].add_argument(
            "namespace", help="the database that holds the tables"
        )
        parsers[command].add_argument("--root", help="the folder of all namespaces")
    for command in (setup, deliver, refresh, check):
        parsers[command].add_argument(
            "--orders", required=command is setup, help="Parquet path of orders"
        )
        parsers[command].add_argument(
            "--changes",
            required=command is setup,
            help="Parquet path of customer changes",
        )
    for command in (land_files, land_messages):
        parsers[command].add_argument("path", help="where the raw input lies")
    for command in (refresh, repair, check, copy):
        parsers[command].add_argument(
            "--rules",
            help="Parquet path of a rule table, in place of the standard rules",
        )
    for command in (show, log, query):
        parsers[command].add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )

    parsers[deliver].add_argument(
        "--id", help="names the delivery, so that a retry cannot load it twice"
    )
    parsers[copy].add_argument("to", help="the new namespace")
    parsers[copy].add_argument(
        "--to-root", help="its folder of all namespaces; default: the same"
    )
    parsers[refresh].add_argument(
        "--tables", nargs="+", default=BUILT_TABLES, help="refresh only these"
    )
    parsers[refresh].add_argument(
        "--files-per-portion", type=int, help="change files per merge; default: by size"
    )
    parsers[refresh].add_argument(
        "--full", action="store_true", help="rebuild the history from the start"
    )
    parsers[show].add_argument("table")
    parsers[query].add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of those below"
    )
    parsers[query].add_argument(
        "data_dir", help="the folder that holds <input>.parquet"
    )
    parsers[query].add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    parsers[query].formatter_class = argparse.RawDescriptionHelpFormatter
    parsers[query].epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}" for name, query_fn in QUERIES.items()
    )
    return parser
