"""Merge-on-read tables that a stream maintains by appending each batch's changes to a log.

Write volume scales with the number of keys in the batch, regardless of table size. Readers reduce
the log to its current rows, and the stream periodically compacts the log to those rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import lookup_join
from rosterflow.operators.snapshots import get_latest_rows
from rosterflow.sources.warehouse import Snapshot, Transaction

# The number of batches between log compactions.
COMPACTION_SETTING = "spark.rosterflow.stream.compactEvery"

_BATCHES_PER_COMPACTION = 200

# The column holding the version of the commit that wrote each row.
VERSION = "version"


def append_to_change_log(
    transaction: Transaction,
    table: str,
    df: DataFrame,
    compact: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Append to a log and return the written rows. `compact` must preserve its logical contents."""
    compaction_interval = int(
        transaction.spark.conf.get(COMPACTION_SETTING, str(_BATCHES_PER_COMPACTION))
    )
    counter_key = f"appends.{table}"
    if transaction.settings.setdefault(counter_key, 0) >= max(compaction_interval, 1):
        transaction.replace(table, compact(transaction.read(table, df.schema)))
        transaction.settings[counter_key] = 0
    transaction.settings[counter_key] += 1
    return transaction.append(table, df)


def filter_by_keys(
    log: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the log rows whose key is in `keys_df`. A small batch needs only a scan of the log."""
    return lookup_join(
        log, keys_df.select(*key_columns).distinct(), key_columns, "left_semi"
    )


@dataclass(frozen=True)
class ChangeLog:
    """A table with upsert semantics: each row supersedes all earlier rows with the same `key`."""

    table: str
    schema: str
    key: tuple[str, ...]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current row for each key."""
        return self.latest(self.changes(snapshot)).drop(VERSION)

    def changes(self, snapshot: Snapshot) -> DataFrame:
        """Return all rows kept by or appended since the last compaction, with their `VERSION`."""
        return snapshot.read(self.table, f"{self.schema}, {VERSION} bigint")

    def latest(self, changes: DataFrame) -> DataFrame:
        """Deduplicate `changes`, keeping the latest version of each key."""
        value_columns = changes.drop(*self.key).columns
        return get_latest_rows(changes, self.key, [VERSION], value_columns).select(
            *changes.columns
        )

    def append(self, transaction: Transaction, df: DataFrame) -> None:
        """Upsert rows by appending them with the next commit version."""
        versioned_df = df.withColumn(
            VERSION, F.lit(transaction.version + 1).cast("long")
        )
        append_to_change_log(transaction, self.table, versioned_df, self.latest)
