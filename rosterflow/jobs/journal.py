"""A persistent audit log of load runs: what each file contributed, or why it was not loaded."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.periods import file_period
from rosterflow.jobs.model import read_model
from rosterflow.jobs.payroll import LoadReport, load_payroll
from rosterflow.jobs.staging import STAGING
from rosterflow.plans.model import DETAIL, MODEL_TABLES, employee_ids, payroll_ids
from rosterflow.plans.staging import counted_lines
from rosterflow.profile import DEFAULT_PROFILE, Profile
from rosterflow.session import run_concurrently
from rosterflow.sources.tables import empty_table
from rosterflow.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

LOAD_RUNS = "load_runs"
LOAD_JOURNAL = "load_journal"


def load_and_record(
    warehouse: Warehouse,
    folder: str,
    branches: DataFrame,
    profile: Profile = DEFAULT_PROFILE,
    mode: str = "append",
) -> LoadReport:
    """Run `load_payroll`, then append its counts to `LOAD_RUNS` and its files to `LOAD_JOURNAL`.

    A run is recorded even if it loads nothing. Both tables are append-only.
    """
    report = load_payroll(warehouse, folder, branches, profile, mode)
    with warehouse.transaction() as transaction:
        run_number = get_last_run_number(transaction) + 1
        new_payments = empty_table(
            warehouse.spark, "source_file string, salary decimal(18,2)"
        )
        if report.payments is not None:
            new_payments = _with_source_files(report.payments, transaction)
        entries = _build_journal_entries(report, new_payments, profile).select(
            F.lit(run_number).alias("load_run"), "*"
        )
        run_record = warehouse.spark.range(1, numPartitions=1).select(
            F.lit(run_number).alias("load_run"),
            F.current_timestamp().alias("finished_at"),
            F.lit(mode).alias("mode"),
            *(
                F.lit(count).cast("long").alias(name)
                for name, count in report.counts.items()
            ),
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.append(LOAD_JOURNAL, entries),
            lambda: transaction.append(LOAD_RUNS, run_record),
        )
    log.info("Recorded run %d", run_number)
    return report


def get_last_run_number(snapshot: Snapshot) -> int:
    """Return the latest recorded run number, or 0 if there is none. Runs are numbered from 1."""
    return (
        snapshot.read(LOAD_RUNS, "load_run int").agg(F.max("load_run")).first()[0] or 0
    )


def get_run_entries(snapshot: Snapshot, run_number: int) -> DataFrame:
    """Return the journal entries for one run, listing files that loaded no lines first."""
    entries = snapshot.read(LOAD_JOURNAL).filter(F.col("load_run") == run_number)
    return entries.orderBy(F.col("status") == "loaded", F.desc("status"), "source_file")


def _with_source_files(payments: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Join each payment to the staging line it came from to add its `source_file`."""
    model = read_model(snapshot, ["employee", "payroll"])
    join_key = list(MODEL_TABLES[DETAIL].key)
    lines = counted_lines(snapshot.read(STAGING), "source_file").join(
        employee_ids(model), "name"
    )
    return lines.join(payroll_ids(model), "fecha").join(payments, join_key)


def _build_journal_entries(
    report: LoadReport, payments: DataFrame, profile: Profile
) -> DataFrame:
    files = report.files.filter(F.col("status") != "ignored")
    return (
        files.unionByName(
            payments.select("source_file", "salary"), allowMissingColumns=True
        )
        .groupBy("source_file")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("status", "kept_lines", "error")
            ),
            file_period(F.col("source_file"), profile).alias("period"),
            F.count("salary").alias("payments_added"),
            total(F.col("salary")).alias("amount_added"),
            F.lit(report.counts["lines"] > 0).alias("run_loaded"),
        )
    )
