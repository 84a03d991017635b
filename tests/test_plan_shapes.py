"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rosterflow.catalog import discover_queries

QUERIES = discover_queries()

# Jobs and streams reuse the same transformations, so a representative subset is enough.
INSPECTED_QUERY_NAMES = [
    *discover_queries("plans", "quality", "reports", "identity", "learning"),
]


def get_formatted_plan(df):
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_query_plan(spark, folder, query_name):
    return get_formatted_plan(QUERIES[query_name](spark, folder))


@pytest.mark.parametrize("name", INSPECTED_QUERY_NAMES)
def test_plans_have_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, odd, monkeypatch, name
):
    def record_plan_and_write(writer, *args):
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args)

    original_write = DataFrameWriter.parquet
    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    for plan in [get_query_plan(spark, odd, name), *plans]:
        assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("dim_employee", 1),
        ("fact_payroll_detail", 2),
        ("annual_earnings", 2),
        ("roster_as_of", 2),
        ("salary_history", 2),
        ("position_history", 3),
    ],
)
def test_per_person_transformations_share_shuffles(spark, odd, name, shuffles):
    assert (
        get_query_plan(spark, odd, name).count("Arguments: hashpartitioning")
        == shuffles
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd):
    assert "ReadSchema: struct<fecha:date>" in get_query_plan(spark, odd, "dim_payroll")
    assert "genero" not in get_query_plan(spark, odd, "fact_payroll_detail")
    assert "GreaterThan(sueldo_nominal" in get_query_plan(
        spark, odd, "approx_salary_quantiles"
    )
