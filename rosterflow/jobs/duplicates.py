"""Deduplication of model employees whose names differ only in whitespace, case or accents."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.text import fold_name
from rosterflow.jobs.model import read_model, replace_table
from rosterflow.operators.joins import lookup_join
from rosterflow.operators.keys import superseded
from rosterflow.plans.model import DETAIL, HISTORY, HISTORY_LINK, MODEL_TABLES, Model
from rosterflow.session import run_concurrently
from rosterflow.sources.scratch import materialize, scratch_scope
from rosterflow.sources.warehouse import Snapshot, Warehouse

MERGED_IDS = "merged_employee_ids"
SUPERSEDED_PAYMENTS = "set_aside_payments"
SUPERSEDED_HISTORY = "set_aside_history"


def merge_duplicate_employees(warehouse: Warehouse) -> None:
    """Merge employees with the same normalized name, in a single commit.

    Duplicates are ranked by payment count descending, then by name. The first survives and inherits
    the others' payments and history intervals. If several have rows for the same payroll or start
    date, the best-ranked employee's rows are kept and the rest move unchanged to
    `SUPERSEDED_PAYMENTS` and `SUPERSEDED_HISTORY`. `MERGED_IDS` maps each `removed_id` to its
    `surviving_id`. The merge is idempotent.
    """
    with scratch_scope(), warehouse.transaction() as transaction:
        model = read_model(transaction)
        duplicates = materialize(_rank_duplicates(model), "members")
        if duplicates.isEmpty():
            return
        ranks = duplicates.select(
            F.col("id").alias("employee_id"), "surviving_id", "rank"
        )
        history, payments = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                _resolve_conflicts(model[HISTORY], ranks, "start_date"), "history"
            ),
            lambda: materialize(
                _resolve_conflicts(model[DETAIL], ranks, "payroll_id"), "payments"
            ),
        )
        removed = duplicates.filter(F.col("id") != F.col("surviving_id"))
        remaining = model["employee"].join(removed, "id", "left_anti")
        to_replace = {
            "employee": superseded(
                remaining,
                _build_survivor_records(duplicates, remaining.columns),
                ["id"],
            ),
            HISTORY: _reassign_to_survivors(model[HISTORY], history, ranks),
            DETAIL: _relink_payments(
                _reassign_to_survivors(model[DETAIL], payments, ranks), history
            ),
        }
        to_append = {
            MERGED_IDS: removed.select(F.col("id").alias("removed_id"), "surviving_id"),
            SUPERSEDED_HISTORY: history.filter("NOT stays").select(
                *model[HISTORY].columns
            ),
            SUPERSEDED_PAYMENTS: payments.filter("NOT stays").select(
                *model[DETAIL].columns
            ),
        }
        run_concurrently(
            warehouse.spark,
            *(
                partial(replace_table, transaction, *item)
                for item in to_replace.items()
            ),
            *(
                partial(transaction.append, table, df)
                for table, df in to_append.items()
            ),
        )
        transaction.replace(
            MERGED_IDS, _resolve_merge_chains(transaction.read(MERGED_IDS))
        )


def summarize_merged_employees(snapshot: Snapshot) -> DataFrame:
    """Return each employee's merged record count (`members`) and retained and superseded pay."""
    model = read_model(snapshot)
    id_mapping = snapshot.read(MERGED_IDS, "removed_id bigint, surviving_id bigint")
    id_mapping = id_mapping.toDF("employee_id", "id")
    superseded_payments = snapshot.read(
        SUPERSEDED_PAYMENTS, MODEL_TABLES[DETAIL].schema
    )
    superseded_totals = superseded_payments.groupBy("employee_id").agg(
        F.sum("salary").alias("set_aside")
    )
    payments = model[DETAIL].select(F.col("employee_id").alias("id"), "salary")
    metrics = (
        id_mapping.join(superseded_totals, "employee_id", "left")
        .unionByName(payments, allowMissingColumns=True)
        .unionByName(model["employee"].select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            (F.count("employee_id") + 1).alias("members"),
            F.count("salary").alias("payments"),
            total(F.col("salary")).alias("total_salary"),
            total(F.col("set_aside")).alias("set_aside_salary"),
        )
    )
    employee_columns = [
        "name",
        "members",
        "gender",
        "hire_date",
        F.col("status").alias("active"),
    ]
    employees = model["employee"].join(metrics, "id")
    return employees.select(
        *employee_columns, "payments", "total_salary", "set_aside_salary"
    )


def _rank_duplicates(model: Model) -> DataFrame:
    """Return employees sharing a normalized name, with their `rank` and group's `surviving_id`."""
    payment_counts = model[DETAIL].groupBy(F.col("employee_id").alias("id")).count()
    rank = F.struct(
        (-F.coalesce("count", F.lit(0))).alias("fewer_payments"), "name", "id"
    )
    new_columns = {"folded": fold_name(F.col("name")), "rank": rank}
    ranked = materialize(
        model["employee"].join(payment_counts, "id", "left").withColumns(new_columns),
        "ranked",
    )
    groups = (
        ranked.groupBy("folded")
        .agg(F.min("rank")["id"].alias("surviving_id"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return lookup_join(ranked, groups, ["folded"], "inner", ["id"])


def _build_survivor_records(duplicates: DataFrame, columns: Sequence[str]) -> DataFrame:
    known_gender_rank = F.when(F.col("gender").isin("M", "F"), F.col("rank"))
    aggregates = {column: F.min_by(column, "rank") for column in columns}
    aggregates |= {
        "gender": F.coalesce(
            F.min_by("gender", known_gender_rank), aggregates["gender"]
        ),
        "hire_date": F.min("hire_date"),
        "status": F.bool_or("status"),
    }
    merged = duplicates.groupBy("folded").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return merged.select(*columns)


def _resolve_conflicts(df: DataFrame, ranks: DataFrame, key_column: str) -> DataFrame:
    """Return the duplicates' rows, with `stays` true for the best-ranked employee on each key."""
    ranked_rows = lookup_join(df, ranks, ["employee_id"], "inner")
    conflict_key = ["surviving_id", key_column]
    winners = ranked_rows.groupBy(*conflict_key).agg(
        F.min("rank")["id"].alias("winner")
    )
    return lookup_join(ranked_rows, winners, conflict_key).withColumn(
        "stays", F.col("employee_id") == F.col("winner")
    )


def _reassign_to_survivors(
    df: DataFrame, resolved: DataFrame, ranks: DataFrame
) -> DataFrame:
    reassigned = resolved.filter("stays").withColumn(
        "employee_id", F.col("surviving_id")
    )
    unaffected = lookup_join(df, ranks, ["employee_id"], "left_anti")
    return reassigned.select(*df.columns).unionByName(unaffected)


def _relink_payments(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Relink payments from a superseded interval to the retained one with the same start date."""
    interval_key = ["surviving_id", "start_date"]
    retained = (
        history.filter("stays").groupBy(*interval_key).agg(F.max("id").alias("heir"))
    )
    id_mapping = lookup_join(
        history.filter("NOT stays"), retained, interval_key
    ).select("id", "heir")
    id_mapping = materialize(id_mapping.toDF(HISTORY_LINK, "heir"), "heirs")
    joined = lookup_join(payments, id_mapping, [HISTORY_LINK])
    history_id = F.coalesce("heir", HISTORY_LINK)
    return joined.withColumn(HISTORY_LINK, history_id).select(*payments.columns)


def _resolve_merge_chains(id_mapping: DataFrame) -> DataFrame:
    """Remap ids whose previous survivor has since been merged into another employee."""
    joined = lookup_join(
        id_mapping, id_mapping.toDF("surviving_id", "onward"), ["surviving_id"]
    )
    return joined.select(
        "removed_id", F.coalesce("onward", "surviving_id").alias("surviving_id")
    )
