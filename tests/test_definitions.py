"""Check that every query with a SQL definition returns the same result as that SQL."""

from datetime import date

import pytest

from rosterflow.catalog import discover_queries
from rosterflow.definitions import get_statement_names, build_standalone_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_table, run_sql, write_tables

QUERIES = discover_queries()
DEFINED_QUERY_NAMES = sorted(QUERIES.keys() & get_statement_names())


@pytest.mark.parametrize("name", DEFINED_QUERY_NAMES)
def test_matches_sql_on_sample_data(spark, sample, name):
    expected = run_sql(sample, build_standalone_sql(name))
    assert expected.num_rows
    assert_same_table(QUERIES[name](spark, sample), expected)


@pytest.mark.parametrize("name", DEFINED_QUERY_NAMES)
def test_matches_sql_on_edge_cases(spark, odd, name):
    expected = run_sql(odd, build_standalone_sql(name))
    assert expected.num_rows
    assert_same_table(QUERIES[name](spark, odd), expected)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "build_staging",
        "duplicate_payments",
        "position_history_by_branch_name",
        "resent_files",
        "resolve_dimension_keys",
        "stored_interval_lookup",
        "stored_model_integrity",
    ],
)
def test_matches_sql_without_broadcast_joins(spark, odd, name):
    assert_same_table(
        QUERIES[name](spark, odd), run_sql(odd, build_standalone_sql(name))
    )


def test_headcount_handles_far_future_start_date(spark, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    name = "stored_monthly_headcount"
    tables["stored_history"][0] |= {"employee_id": 0, "start_date": date(2204, 1, 31)}
    folder = write_tables(tmp_path, **tables)
    assert_same_table(
        QUERIES[name](spark, folder), run_sql(folder, build_standalone_sql(name))
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_handles_empty_tables(spark, empty, name):
    result_df = QUERIES[name](spark, empty)
    if name in DEFINED_QUERY_NAMES:
        assert_same_table(result_df, run_sql(empty, build_standalone_sql(name)))
    else:
        assert not any(
            value for row in result_df.drop("table_name").collect() for value in row
        )
