"""Maintain person records and post history from staging lines that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.functions.people import full_name
from rosterflow.operators.joins import fits_broadcast
from rosterflow.operators.snapshots import latest
from rosterflow.plans import careers
from rosterflow.plans.dimensions import enrich_lines
from rosterflow.plans.staging import LINE_ORDER
from rosterflow.sources.scratch import scratch_scope
from rosterflow.sources.warehouse import Snapshot, Transaction, Warehouse
from rosterflow.streaming.changes import ChangeLog, append_to_change_log
from rosterflow.streaming.sink import build_transactional_writer

PERSON_RECORDS = ChangeLog(
    "person_records",
    "name string, first_period date, last_period date, sucursal string, posicion string, "
    "salary decimal(18,2), category string, gender string, hire_date date",
    ("name",),
)
POST_MONTHS = "post_months"
POST_HISTORY = ChangeLog(
    "post_history",
    "name string, intervals array<struct<start_date date, branch_id bigint, division string, "
    "department string, title string, end_date date, salary decimal(18,2)>>",
    ("name",),
)


def person_records(staging: DataFrame) -> DataFrame:
    """Build one record per name, choosing values by period and lineage, never by arrival time."""
    line = F.struct("sucursal", "posicion", F.col("sueldo_nominal").alias("salary"))
    records = staging.groupBy(full_name()).agg(
        F.min("fecha").alias("first_period"),
        F.max("fecha").alias("last_period"),
        latest(line, LINE_ORDER).alias("line"),
        careers.latest_non_blank("estatus").alias("category"),
        *careers.personal_details(),
    )
    return records.select(
        "name",
        "first_period",
        "last_period",
        "line.*",
        "category",
        "gender",
        "hire_date",
    )


def track_people(warehouse: Warehouse, staging: DataFrame) -> DataStreamWriter:
    """Maintain `PERSON_RECORDS` using Spark's state store, so batches read no tables."""
    records = person_records(staging)
    return build_transactional_writer(
        records, warehouse, PERSON_RECORDS.table, PERSON_RECORDS.append, "update"
    )


def track_post_history(
    warehouse: Warehouse, staging: DataFrame, branches: DataFrame
) -> DataStreamWriter:
    """Maintain `POST_HISTORY` for every person with a line that resolves to a post.

    A late-arriving month can split, shift or merge intervals, so they are not updated in place.
    Monthly partial aggregates are appended to `POST_MONTHS`, from which the full history of each
    person in the batch is recomputed.
    """

    def write_batch(transaction: Transaction, batch: DataFrame) -> None:
        post_months = careers.partial_post_months(
            enrich_lines(batch, branches).dropna(subset="post")
        )
        appended_months = append_to_change_log(
            transaction, POST_MONTHS, post_months, careers.merge_post_months
        )
        intervals = F.collect_list(F.struct(*careers.HISTORY_COLUMNS[1:])).alias(
            "intervals"
        )
        with scratch_scope():
            runs = _compute_batch_post_runs(
                transaction.read(POST_MONTHS), appended_months
            )
            POST_HISTORY.append(transaction, runs.groupBy("name").agg(intervals))

    return build_transactional_writer(
        staging, warehouse, POST_HISTORY.table, write_batch
    )


def _compute_batch_post_runs(log: DataFrame, appended_months: DataFrame) -> DataFrame:
    """Compute `post_runs` for the people in a batch, shuffling their monthly aggregates only once.

    A small set of names is broadcast to filter the log scan. A large set is joined in that shuffle.
    """
    names = appended_months.select("name").distinct()
    if fits_broadcast(names):
        return careers.post_runs(
            careers.merge_post_months_by_person(log.join(names, "name", "semi"))
        )

    def compute_runs(post_months: DataFrame) -> DataFrame:
        return careers.post_runs(
            careers.merge_post_months_by_person(post_months).join(names, "name", "semi")
        )

    return careers.apply_with_encoded_posts(log, compute_runs)


def read_post_history(snapshot: Snapshot) -> DataFrame:
    """Return the current `POST_HISTORY`, exploded to one row per interval."""
    return POST_HISTORY.read(snapshot).select("name", F.inline("intervals"))
