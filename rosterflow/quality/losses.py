"""Checks for records that the model load silently drops. Both take the output of `enrich_lines`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.numbers import total
from rosterflow.functions.text import first_matching_label, has_text
from rosterflow.operators.snapshots import latest
from rosterflow.plans.careers import career_months, latest_non_blank
from rosterflow.plans.staging import LINE_ORDER, deduplicate_lines


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        total(F.col("sueldo_nominal")).alias("total_salary"),
    ]


def employees_left_out(lines: DataFrame) -> DataFrame:
    """Return the employees whose latest line excludes them from the model, with the `reason`.

    An employee missing only a category is `recoverable` if an earlier line has one.
    """
    missing_field = first_matching_label(
        [
            ("branch", F.col("branch_id").isNull()),
            ("division", ~has_text(F.col("direccion"))),
            ("department", ~has_text(F.col("departamento"))),
            ("title", F.col("posicion").isNull()),
            ("category", F.col("estatus").isNull()),
        ]
    )
    reason = latest("defect", LINE_ORDER)
    category = latest_non_blank("estatus")
    return (
        deduplicate_lines(
            lines,
            "name",
            "fecha",
            missing_field.alias("defect"),
            "estatus",
            "sueldo_nominal",
        )
        .groupBy("name")
        .agg(
            F.max("fecha").alias("last_period"),
            reason.alias("reason"),
            category.alias("known_category"),
            ((reason == "category") & category.isNotNull()).alias("recoverable"),
            *_volume_aggregates(),
        )
        .filter(F.col("reason").isNotNull())
    )


def fact_reconciliation(lines: DataFrame) -> DataFrame:
    """Return the line count and total salary per period and load `outcome`.

    The outcomes are `no_employee`, `no_interval`, `superseded` (by a later line) and `loaded`.
    """
    deduplicated = deduplicate_lines(
        lines, "name", "fecha", "post", "complete", "sueldo_nominal"
    )
    drop_reason = first_matching_label(
        [("no_employee", ~F.col("admitted")), ("no_interval", F.col("post").isNull())]
    )

    def build_outcome(
        default_outcome: str, line_count: Column, amount: Column
    ) -> Column:
        return F.struct(
            F.coalesce(drop_reason, F.lit(default_outcome)).alias("outcome"),
            line_count.alias("lines"),
            amount.alias("amount"),
        )

    latest_line = build_outcome("loaded", F.lit(1), F.col("salary"))
    earlier_lines = build_outcome(
        "superseded", F.col("line_count") - 1, F.col("total_salary") - F.col("salary")
    )
    return (
        career_months(deduplicated, *_volume_aggregates())
        .select("fecha", F.inline(F.array(latest_line, earlier_lines)))
        .filter(F.col("lines") > 0)
        .groupBy("fecha", "outcome")
        .agg(
            F.sum("lines").alias("line_count"),
            total(F.col("amount")).alias("total_salary"),
        )
    )
