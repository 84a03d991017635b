"""Tests for the effects of loads and merges on warehouse tables, beyond their reported metrics."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rosterflow.definitions import build_standalone_sql
from rosterflow.jobs import queries, register, restatement, staging
from rosterflow.plans import careers
from rosterflow.plans.dimensions import enrich_lines
from rosterflow.plans.inputs import read_enriched_lines, read_staging
from rosterflow.plans.model import DETAIL, HISTORY
from rosterflow.profile import DEFAULT_PROFILE
from rosterflow.quality.integrity import find_violations
from rosterflow.sources.scratch import create_scratch_warehouse
from rosterflow.sources.tables import read_table
from tests.support import (
    BRANCHES,
    assert_rows,
    frame,
    line,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def inputs(spark, odd):
    return read_staging(spark, odd), read_table(spark, odd, "branches")


def collect_tables(warehouse):
    snapshot = warehouse.snapshot()
    return {
        table: sorted(snapshot.read(table).collect(), key=str)
        for table in snapshot.tables
    }


def assert_details_reference_effective_interval(tables):
    payroll_dates = {payroll.id: payroll.payroll_date for payroll in tables["payroll"]}
    assert tables[DETAIL]
    for detail in tables[DETAIL]:
        payroll_date = payroll_dates[detail.payroll_id]
        effective_intervals = [
            (row.start_date, row.id)
            for row in tables[HISTORY]
            if row.employee_id == detail.employee_id
            and row.start_date <= payroll_date <= (row.end_date or payroll_date)
        ]
        assert (
            detail.employee_position_history_id
            == max(effective_intervals, default=(None, None))[1]
        )


def test_append_employees_assigns_unused_ids_and_preserves_existing_rows(spark, odd):
    expected_sql = f"""
        SELECT name, gender, status, hire_date, false, id FROM stored_employees
        UNION ALL
        SELECT name, gender, active, hire_date, true, NULL FROM ({build_standalone_sql("dim_employee")})
        ANTI JOIN stored_employees USING (name)
    """
    employees_df = queries.append_employees(spark, odd)
    assert employees_df.select("id").dropna().distinct().count() == employees_df.count()
    without_new_ids_df = employees_df.withColumn(
        "id", F.when(~F.col("added"), F.col("id"))
    )
    assert_rows(without_new_ids_df, collect_sorted_rows(run_sql(odd, expected_sql)))


@pytest.mark.parametrize("job", [register.append_employees, register.upsert_employees])
def test_register_jobs_are_idempotent(spark, odd, job):
    warehouse = create_scratch_warehouse(spark)
    register.initialize_register(warehouse, read_table(spark, odd, "stored_employees"))
    job(warehouse, read_enriched_lines(spark, odd))
    first_run_tables = collect_tables(warehouse)
    job(warehouse, read_enriched_lines(spark, odd))
    assert collect_tables(warehouse) == first_run_tables


def test_monthly_pay_upserts_are_order_independent(spark, odd):
    warehouse = create_scratch_warehouse(spark)
    lines_df = read_staging(spark, odd)
    for batch_df in (
        lines_df.filter(restatement.is_late()),
        lines_df.filter(~restatement.is_late()),
    ):
        restatement.upsert_monthly_pay(warehouse, batch_df)
    assert restatement.upsert_monthly_pay(warehouse, lines_df).isEmpty()
    assert_rows(
        warehouse.read(restatement.MONTHLY_PAY),
        collect_sorted_rows(restatement.monthly_pay(lines_df)),
    )


def test_invalid_lines_are_quarantined_and_never_overwrite_staging(spark, odd):
    warehouse = create_scratch_warehouse(spark)
    roster_df = read_table(spark, odd, "roster_lines")
    staged_count = staging.build_staging(warehouse, roster_df).count()
    staging.quarantine_lines(warehouse, roster_df)
    rejected_df = warehouse.read(staging.REJECTED_LINES).drop("verdict")
    assert set(collect_sorted_rows(rejected_df)) <= set(collect_sorted_rows(roster_df))
    assert rejected_df.count() + staged_count == roster_df.count()
    assert staging.build_staging(warehouse, rejected_df).isEmpty()
    assert warehouse.read(staging.STAGING).count() == staged_count


def test_employees_fall_back_to_earlier_category_only_when_enabled(spark):
    rows = [
        line("ANA PEREZ", month, estatus=category)
        for month, category in enumerate(["FIJO", "", None], 1)
    ]
    lines_df = enrich_lines(
        frame(spark, "staging_lines", rows), frame(spark, "branches", BRANCHES)
    )
    assert careers.employees(lines_df).isEmpty()
    fallback_profile = replace(DEFAULT_PROFILE, fall_back_on_category=True)
    assert collect_sorted_rows(
        careers.employees(lines_df, fallback_profile), "category"
    ) == [("FIJO",)]
