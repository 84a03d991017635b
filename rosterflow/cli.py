"""Command-line interface."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import rosterflow
from rosterflow.catalog import PACKAGES, discover_queries
from rosterflow.jobs import journal, publishing
from rosterflow.jobs.database_model import create_empty_model, load_database_model
from rosterflow.jobs.database_payroll import load_payroll_into
from rosterflow.jobs.duplicates import merge_duplicate_employees
from rosterflow.jobs.payroll import LOAD_MODES
from rosterflow.jobs.staging import STAGING
from rosterflow.profile import DEFAULT_PROFILE, Profile
from rosterflow.session import build_session
from rosterflow.sources.database import URL_SETTING, Database
from rosterflow.sources.tables import SCHEMAS
from rosterflow.sources.warehouse import Warehouse
from rosterflow.streaming.deliveries import ingest_inbox
from rosterflow.streaming.rosters import build_inbox_writer
from rosterflow.streaming.sink import run_available_now

_MISSING_JDBC_URL_MESSAGE = f"Set {URL_SETTING} to the JDBC address of the database"


def main(argv: Sequence[str] | None = None) -> str | None:
    """Run a subcommand and return an error message for `sys.exit`, or None on success."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(rosterflow.__name__).setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.command(args)


def _load(args: argparse.Namespace) -> str | None:
    """Load a folder of workbooks into staging and the model."""
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse)
    branches = _read_branches(spark, args.branches)
    report = journal.load_and_record(
        warehouse, args.inbox, branches, args.profile, args.mode
    )
    print(json.dumps(report.counts))
    if not report.counts["lines"]:
        return f"No pay line found in {args.inbox}; the report command says why"
    return None


def _report(args: argparse.Namespace) -> str | None:
    """Show what each file contributed to a recorded load, or why it failed."""
    snapshot = Warehouse(build_session(), args.warehouse).snapshot()
    last_run_number = journal.get_last_run_number(snapshot)
    run_number = last_run_number if args.run is None else args.run
    if not 1 <= run_number <= last_run_number:
        return f"There is no such run; {args.warehouse} has recorded {last_run_number}"
    _show_or_write(journal.get_run_entries(snapshot, run_number), args)
    return None


def _merge(args: argparse.Namespace) -> None:
    """Merge the employees whose names differ only in case, accents or spacing."""
    merge_duplicate_employees(Warehouse(build_session(), args.warehouse))


def _watch(args: argparse.Namespace) -> None:
    """Append the pay lines of each workbook to the roster table as it arrives."""
    writer = build_inbox_writer(
        Warehouse(build_session(), args.warehouse), args.inbox, args.profile
    )
    if args.every is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def _sweep(args: argparse.Namespace) -> None:
    """Append the pay lines of new and corrected workbooks to the roster table, from any inbox."""
    warehouse = Warehouse(build_session(), args.warehouse)
    print(json.dumps(ingest_inbox(warehouse, args.inbox, args.profile)))


def _publish(args: argparse.Namespace) -> str | None:
    """Copy staging and the model to the database named in the Spark settings."""
    spark = build_session()
    database = Database.from_session(spark)
    if database is None:
        return _MISSING_JDBC_URL_MESSAGE
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    staging_table = f"{args.prefix}{publishing.DATABASE_STAGING}"
    publishing.publish_staging(database, snapshot.read(STAGING), staging_table)
    if args.insert_only:
        load_database_model(database, snapshot.read(STAGING), args.prefix, args.profile)
    else:
        publishing.publish_model(database, snapshot, args.prefix)
    return None


def _init_database(args: argparse.Namespace) -> str | None:
    """Create the branch list and an empty model in the database named in the Spark settings."""
    spark = build_session()
    database = Database.from_session(spark)
    if database is None:
        return _MISSING_JDBC_URL_MESSAGE
    create_empty_model(database, _read_branches(spark, args.branches), args.prefix)
    return None


def _load_database(args: argparse.Namespace) -> str | None:
    """Load a folder of workbooks directly into the configured database and list failed files."""
    spark = build_session()
    database = Database.from_session(spark)
    if database is None:
        return _MISSING_JDBC_URL_MESSAGE
    report = load_payroll_into(spark, database, args.inbox, args.prefix, args.profile)
    _show_or_write(
        report.files.dropna(subset="error").select("source_file", "error"), args
    )
    print(json.dumps({**report.counts, "rows_added": report.rows_added}))
    return None if report.counts["lines"] else f"No pay line found in {args.inbox}"


def _export(args: argparse.Namespace) -> None:
    """Copy staging and the model to a new folder of Parquet tables."""
    spark = build_session()
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    publishing.export_tables(
        snapshot, _read_branches(spark, args.branches), args.folder
    )


def _query(args: argparse.Namespace) -> str | None:
    """Run a named query on a folder of Parquet tables."""
    query = discover_queries().get(args.name)
    if query is None:
        return f"There is no query {args.name}; see the list command"
    _show_or_write(query(build_session(), args.folder), args)
    return None


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    lines = []
    for package in PACKAGES:
        queries = discover_queries(package).items()
        lines += [
            f"{package}:",
            *(f"  {name:<34}{query.__doc__}" for name, query in queries),
        ]
    print("\n".join(lines))


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None:
        df.show(args.rows, truncate=False)
    else:
        df.write.parquet(args.output)


def _read_branches(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS["branches"])
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def _profile(path: str) -> Profile:
    return Profile.from_json(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterflow", description=rosterflow.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = {
        "inbox": {"help": "folder of XLSX workbooks"},
        "branches": {"help": "Parquet table or CSV file with the columns id and name"},
        "warehouse": {"help": "root folder of the output tables"},
        "name": {"help": "name of the query"},
        "folder": {"help": "folder with one <table>.parquet per table"},
        "--mode": {
            "choices": LOAD_MODES,
            "default": "append",
            "help": "how to treat stored rows",
        },
        "--profile": {
            "type": _profile,
            "default": DEFAULT_PROFILE,
            "help": "JSON settings file",
        },
        "--every": {"help": "keep watching at this interval, such as '5 minutes'"},
        "--prefix": {
            "default": "",
            "help": "text before each table name, such as 'payroll.'",
        },
        "--insert-only": {
            "action": "store_true",
            "help": "add to the model that is there",
        },
        "--run": {"type": int, "help": "number of the load, by default the latest"},
        "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
        "--output": {
            "help": "write all rows here as Parquet instead of showing the first"
        },
    }

    def add_command(name: str, handler: Callable, *arg_names: str) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])

    add_command("load", _load, "inbox", "branches", "warehouse", "--mode", "--profile")
    add_command("report", _report, "warehouse", "--run", "--rows", "--output")
    add_command("merge-employees", _merge, "warehouse")
    add_command("watch", _watch, "inbox", "warehouse", "--every", "--profile")
    add_command("sweep", _sweep, "inbox", "warehouse", "--profile")
    add_command(
        "publish", _publish, "warehouse", "--prefix", "--insert-only", "--profile"
    )
    add_command("init-database", _init_database, "branches", "--prefix")
    add_command(
        "load-database",
        _load_database,
        "inbox",
        "--prefix",
        "--profile",
        "--rows",
        "--output",
    )
    add_command("export", _export, "warehouse", "branches", "folder")
    add_command("query", _query, "name", "folder", "--rows", "--output")
    add_command("list", _list)
    return parser
