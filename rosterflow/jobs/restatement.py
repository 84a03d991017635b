"""The monthly pay table, with upserts for late-arriving and corrected files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.dates import month_number
from rosterflow.functions.people import full_name
from rosterflow.functions.periods import GRACE_PERIOD_DAYS, delay_days
from rosterflow.functions.text import first_matching_label
from rosterflow.operators.keys import superseded
from rosterflow.sources.tables import LINEAGE_COLUMNS
from rosterflow.sources.warehouse import Warehouse

MONTHLY_PAY = "monthly_pay"
RESTATEMENTS = "pay_restatements"

_PAY_KEY = ["name", "fecha"]


def is_late() -> Column:
    """Check if a staging line arrived after its month's grace period."""
    return delay_days(F.col("received_at"), F.col("fecha")) > GRACE_PERIOD_DAYS


def monthly_pay(staging: DataFrame) -> DataFrame:
    """Return the latest received `salary` per person and period, with its lineage in `source`."""
    line = F.struct(
        F.struct("received_at", *LINEAGE_COLUMNS).alias("source"),
        F.col("sueldo_nominal").alias("salary"),
    )
    latest = staging.groupBy(full_name(), "fecha").agg(F.max(line).alias("line"))
    return latest.select(*_PAY_KEY, "line.*")


def _month() -> Column:
    return month_number(F.col("fecha"))


def write_monthly_pay(warehouse: Warehouse, staging: DataFrame) -> None:
    """Replace `MONTHLY_PAY` with the pay from the given lines, partitioned by month."""
    with warehouse.transaction() as transaction:
        transaction.forget(MONTHLY_PAY)
        transaction.write_buckets(MONTHLY_PAY, monthly_pay(staging), _month())


def upsert_monthly_pay(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Upsert lines into `MONTHLY_PAY`. A stored salary is only replaced by one received later.

    Only the affected month partitions are read and written. The changed rows are logged in
    `RESTATEMENTS` with their `old_salary`, and returned.
    """
    incoming = monthly_pay(staging)
    months = [month for (month,) in staging.select(_month()).distinct().collect()]
    with warehouse.transaction() as transaction:
        stored = transaction.read(
            MONTHLY_PAY, incoming.schema, months
        ).withColumnsRenamed({"source": "old_source", "salary": "old_salary"})
        is_newer = F.col("old_source").isNull() | (
            F.col("source") > F.col("old_source")
        )
        restated = (
            incoming.join(stored, _PAY_KEY, "left").filter(is_newer).drop("old_source")
        )
        changes = transaction.append(RESTATEMENTS, restated)
        before = transaction.read(MONTHLY_PAY, incoming.schema, months)
        merged = superseded(before, changes.drop("old_salary"), _PAY_KEY)
        transaction.write_buckets(MONTHLY_PAY, merged, _month(), replacing=months)
    return changes


def pay_changes(pay: DataFrame, restated: DataFrame) -> DataFrame:
    """Return each pay row with its `old_salary` and `action` for one `upsert_monthly_pay` run."""
    upserted = restated.select(*_PAY_KEY, F.struct("old_salary").alias("merge"))
    salary = F.col("salary")
    old_salary = F.col("old_salary")
    salary_before_upsert = F.when(F.col("merge").isNull(), salary).otherwise(
        F.col("merge.old_salary")
    )
    action = first_matching_label(
        [("inserted", old_salary.isNull()), ("updated", old_salary != salary)],
        "unchanged",
    )
    return (
        pay.join(upserted, _PAY_KEY, "left")
        .select(*_PAY_KEY, "salary", salary_before_upsert.alias("old_salary"))
        .withColumn("action", action)
    )
