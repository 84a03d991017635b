"""Incrementally ingest each inbox workbook exactly once, retrying failed files.

Files are identified by name. A file's lines and its `DELIVERIES` entry are committed atomically, so
it is never ingested twice, whether found by a stream or a batch scan. A quarantined file is retried
after a storage error, or if it has since changed (for example, because it was still being copied).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.jobs.intake import DELIVERY_LOG, QUARANTINED_FILES, ROSTER, take_in
from rosterflow.profile import DEFAULT_PROFILE, Profile
from rosterflow.session import run_concurrently
from rosterflow.sources.listing import Listing, list_folder
from rosterflow.sources.scratch import materialize, scratch_scope
from rosterflow.sources.storage import ReadFailure
from rosterflow.sources.tables import ARRIVAL_COLUMN
from rosterflow.sources.warehouse import Snapshot, Transaction, Warehouse
from rosterflow.streaming.changes import VERSION, ChangeLog

# Each workbook's size and modification time at its last ingestion attempt, and the error if any.
DELIVERIES = ChangeLog(
    DELIVERY_LOG,
    f"source_file string, size_bytes bigint, {ARRIVAL_COLUMN} timestamp, error string",
    ("source_file",),
)


def ingest_inbox(
    warehouse: Warehouse, folder: str | Listing, profile: Profile = DEFAULT_PROFILE
) -> dict[str, int]:
    """Ingest a folder's pending files in one commit. Returns the `ingest_pending_files` counts.

    Unlike a file stream, this paginates the listing and retains no names on the driver, so it scales
    to an inbox of any size. If no files are pending, nothing is opened or committed.
    """
    with scratch_scope(), warehouse.transaction() as transaction:
        if isinstance(folder, str):
            folder = list_folder(warehouse.spark, folder, profile.file_pattern)
        return ingest_pending_files(transaction, folder, profile)


def ingest_pending_files(
    transaction: Transaction, listing: Listing, profile: Profile = DEFAULT_PROFILE
) -> dict[str, int]:
    """Append pay lines from the listing's new and retryable workbooks to `ROSTER`.

    Failed files are added to `QUARANTINED_FILES` and recovered files are removed from it. Returns
    the number of files ingested (`taken`) and `quarantined`, and how many of those were `retried`.
    """
    _backfill_delivery_log(transaction)
    pending_files = materialize(_get_pending_files(transaction, listing), "due")
    pending_count, retried_count = pending_files.agg(
        F.count("*"), F.count_if("retried")
    ).first()
    if not pending_count:
        return {"taken": 0, "quarantined": 0, "retried": 0}

    intake = take_in(
        transaction.spark,
        replace(listing, entries=pending_files, size=pending_count),
        profile,
    )
    file_statuses = intake.files.select("source_file", "error")
    failed_files = file_statuses.dropna(subset="error")
    log_entries = pending_files.select(
        "source_file", "size_bytes", ARRIVAL_COLUMN
    ).join(file_statuses, "source_file")
    if retried_count:
        still_quarantined = read_quarantined_files(transaction).join(
            pending_files, "source_file", "left_anti"
        )
        transaction.replace(QUARANTINED_FILES, still_quarantined)
    *_, failed_count = run_concurrently(
        transaction.spark,
        lambda: transaction.append(ROSTER, intake.roster.drop(ARRIVAL_COLUMN)),
        lambda: DELIVERIES.append(transaction, log_entries),
        lambda: transaction.append(QUARANTINED_FILES, failed_files).count(),
    )
    return {
        "taken": pending_count - failed_count,
        "quarantined": failed_count,
        "retried": retried_count,
    }


def read_quarantined_files(snapshot: Snapshot) -> DataFrame:
    """Return the `source_file` and `error` of each workbook that failed ingestion."""
    return snapshot.read(QUARANTINED_FILES, "source_file string, error string")


def is_storage_error(error: Column) -> Column:
    """Check whether the error is a storage read failure, which does not imply invalid content."""
    return error.startswith(f"{ReadFailure.__name__}:")


def _get_pending_files(snapshot: Snapshot, listing: Listing) -> DataFrame:
    """Return new and retryable files with their metadata, skipping lookups for ingested files."""
    entries = listing.entries.filter("wanted")
    log = DELIVERIES.changes(snapshot).join(entries, "source_file", "left_semi")
    not_ingested = entries.join(
        log.filter(F.col("error").isNull()), "source_file", "left_anti"
    )
    candidates = replace(listing, entries=not_ingested).described().filter("wanted")

    file_metadata = F.struct("size_bytes", ARRIVAL_COLUMN)
    is_retry = F.col("error").isNotNull()
    failures = DELIVERIES.latest(log.dropna(subset="error"))
    failures = failures.select("source_file", "error", file_metadata.alias("before"))
    is_retryable = is_storage_error(F.col("error")) | (file_metadata != F.col("before"))
    return (
        candidates.join(failures, "source_file", "left")
        .filter(~is_retry | (is_retryable & F.col(ARRIVAL_COLUMN).isNotNull()))
        .select(*candidates.columns, is_retry.alias("retried"))
    )


def _backfill_delivery_log(transaction: Transaction) -> None:
    """Initialize the delivery log from roster or quarantine tables written by another job."""
    tables = set(transaction.tables)
    if DELIVERY_LOG in tables or tables.isdisjoint({ROSTER, QUARANTINED_FILES}):
        return
    log_entries = DELIVERIES.changes(transaction).drop(VERSION)
    ingested_files = (
        transaction.read(ROSTER, "source_file string").select("source_file").distinct()
    )
    failed_files = read_quarantined_files(transaction).join(
        ingested_files, "source_file", "left_anti"
    )
    for files in (ingested_files, failed_files):
        log_entries = log_entries.unionByName(files, allowMissingColumns=True)
    DELIVERIES.append(transaction, log_entries)
