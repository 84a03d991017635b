"""Streaming jobs for incoming workbooks and roster lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.functions.numbers import to_amount, total
from rosterflow.functions.periods import file_period
from rosterflow.jobs.intake import ROSTER
from rosterflow.operators.joins import lookup_join
from rosterflow.plans.backfill import (
    GENDER,
    LOOKUP_KEY,
    backfill,
    build_master,
    with_lookup_key,
)
from rosterflow.plans.screening import kept_lines
from rosterflow.profile import DEFAULT_PROFILE, Profile
from rosterflow.sources import inbox
from rosterflow.sources.files import Folder
from rosterflow.sources.listing import Listing, list_folder
from rosterflow.sources.scratch import materialize, scratch_scope
from rosterflow.sources.tables import LINEAGE_COLUMNS
from rosterflow.sources.warehouse import Transaction, Warehouse
from rosterflow.streaming.changes import (
    VERSION,
    ChangeLog,
    append_to_change_log,
    filter_by_keys,
)
from rosterflow.streaming.deliveries import (
    is_storage_error,
    read_quarantined_files,
    ingest_pending_files,
)
from rosterflow.streaming.sink import build_transactional_writer

GENDER_MASTER = "gender_master"
LINE_GENDERS = ChangeLog(
    "line_genders",
    "source_file string, source_row bigint, given_names string, surnames string, "
    "genero string, origin string",
    LINEAGE_COLUMNS,
)


def build_inbox_writer(
    warehouse: Warehouse,
    folder: str,
    profile: Profile = DEFAULT_PROFILE,
    files_per_batch: int = 100_000,
) -> DataStreamWriter:
    """Append each new workbook's pay lines to `ROSTER`, or its error to `QUARANTINED_FILES`.

    Each batch also retries files that failed with a storage error. The first batch after startup
    checks for modified quarantined files and for zero-byte files, which the stream never emits.
    """
    spark, is_first_batch = warehouse.spark, True

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        nonlocal is_first_batch
        with scratch_scope():
            extra_files = read_quarantined_files(transaction)
            if is_first_batch:
                empty_files = inbox.zero_byte_files(
                    list_folder(spark, folder, profile.file_pattern)
                )
                extra_files, is_first_batch = (
                    extra_files.unionByName(empty_files),
                    False,
                )
            else:
                extra_files = extra_files.filter(is_storage_error(F.col("error")))
            entries = batch_df.union(
                extra_files.select("source_file", F.lit(True))
            ).distinct()
            listing = Listing(
                Folder(spark, folder).for_tasks(), materialize(entries, "entries")
            )
            ingest_pending_files(transaction, listing, profile)

    file_stream = inbox.watch_files(
        spark, folder, profile.file_pattern, files_per_batch
    )
    return build_transactional_writer(file_stream, warehouse, ROSTER, write_batch)


def aggregate_file_totals(
    roster: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the period, line count and total salary of each file in the `ROSTER` table."""
    file_totals = roster.groupBy("source_file").agg(
        F.count("*").alias("line_count"),
        total(to_amount(F.col("sueldo_nominal"))).alias("total_salary"),
    )
    period = file_period(F.col("source_file"), profile).alias("period")
    return file_totals.select("source_file", period, "line_count", "total_salary")


def track_genders(
    warehouse: Warehouse, roster: DataFrame, profile: Profile = DEFAULT_PROFILE
) -> DataStreamWriter:
    """Maintain the backfilled gender of every pay line in `LINE_GENDERS`.

    New and redelivered lines are written immediately using the current `GENDER_MASTER`. When a
    more recent trusted entry arrives, the person's earlier lines that it affects are rewritten.
    Earlier lines are read only in those batches.
    """

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with scratch_scope():
            lines = materialize(with_lookup_key(batch_df), "lines")
            incoming = build_master(lines, [GENDER], profile)
            existing = transaction.read(GENDER_MASTER, incoming.schema)
            existing = filter_by_keys(existing, lines, LOOKUP_KEY).withColumn(
                "before", F.col(GENDER)
            )
            incoming = append_to_change_log(
                transaction, GENDER_MASTER, incoming, _get_latest_entries
            )
            combined = existing.unionByName(incoming, allowMissingColumns=True)
            master = materialize(_get_latest_entries(combined), "master")
            backfilled = backfill(lines, master, profile).select(
                *LINEAGE_COLUMNS,
                *LOOKUP_KEY,
                "genero",
                F.col("genero_origin").alias("origin"),
            )
            LINE_GENDERS.append(
                transaction,
                backfilled.unionByName(_get_corrected_lines(transaction, master)),
            )

    line_stream = kept_lines(roster, profile).select(
        *LINEAGE_COLUMNS, "nombres", "apellidos", "genero"
    )
    return build_transactional_writer(
        line_stream, warehouse, LINE_GENDERS.table, write_batch
    )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    fields = entries.drop(*LOOKUP_KEY).columns
    return entries.groupBy(*LOOKUP_KEY).agg(
        *(F.max(field).alias(field) for field in fields)
    )


def _get_corrected_lines(transaction: Transaction, master: DataFrame) -> DataFrame:
    """Return corrections for stored lines that depend on a master value changed from `before`."""
    gender = F.col(GENDER)["value"]
    changed = master.filter(~gender.eqNullSafe(F.col("before.value")))
    updates = materialize(changed.select(*LOOKUP_KEY, gender.alias("genero")), "news")
    existing_lines = LINE_GENDERS.changes(transaction).filter(
        F.lit(not updates.isEmpty())
    )
    dependent_lines = existing_lines.filter(F.col("origin") != "own").drop(
        "genero", "origin", VERSION
    )
    corrected = lookup_join(dependent_lines, updates, LOOKUP_KEY, "inner").distinct()
    return corrected.withColumn("origin", F.lit("master"))
