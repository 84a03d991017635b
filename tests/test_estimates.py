"""Test sketch-based estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from rosterflow.quality.queries import audit_sample
from rosterflow.reports.queries import approx_headcount, approx_salary_quantiles
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_headcounts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT g.fecha, g.direccion,
            count(DISTINCT nombres || ' ' || apellidos) FILTER (l.fecha = g.fecha),
            count(DISTINCT nombres || ' ' || apellidos)
        FROM (SELECT DISTINCT fecha, direccion FROM staging_lines) g
        JOIN staging_lines l ON l.direccion IS NOT DISTINCT FROM g.direccion AND l.fecha <= g.fecha
        GROUP BY ALL
    """
    estimates = collect_sorted_rows(approx_headcount(spark, folder))
    for estimate, expected in zip(
        estimates, collect_sorted_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_one_percent(spark, folder):
    salaries_sql = """
        SELECT fecha, sucursal, list(sueldo_nominal ORDER BY sueldo_nominal)
        FROM staging_lines WHERE sueldo_nominal > 0 GROUP BY ALL
    """
    groups = {
        (period, branch): salaries
        for period, branch, salaries in collect_sorted_rows(
            run_sql(folder, salaries_sql)
        )
    }
    estimates = collect_sorted_rows(approx_salary_quantiles(spark, folder))
    assert len(estimates) == 6 * len(groups)
    for period, branch, percentile, group_size, salary in estimates:
        salaries = groups[period, branch]
        assert group_size == len(salaries) and salary in salaries
        assert bisect_left(salaries, salary) <= (percentile + 1) / 100 * group_size + 1
        assert bisect_right(salaries, salary) >= (percentile - 1) / 100 * group_size - 1


def test_audit_sample_has_exact_stratum_sizes_and_matches_salary_distribution(
    spark, folder
):
    select_clause = (
        "SELECT DISTINCT source_file, source_row, fecha, sucursal, sueldo_nominal"
    )
    lines = collect_sorted_rows(run_sql(folder, f"{select_clause} FROM staging_lines"))
    stratum_sizes = Counter(row[2:4] for row in lines)
    sampled = collect_sorted_rows(audit_sample(spark, folder))
    assert len({row[:5] for row in sampled} & set(lines)) == len(sampled)
    assert Counter(row[2:4] for row in sampled) == {
        s: math.ceil(n / 50) for s, n in stratum_sizes.items()
    }
    assert all(row[5] == stratum_sizes[row[2:4]] for row in sampled)

    population_salaries = np.array([row[4] for row in lines], dtype=float)
    salaries, weights = (
        np.array([row[n] for row in sampled], dtype=float) for n in (4, 6)
    )
    assert weights.sum() == pytest.approx(len(lines))
    for amount in np.unique(salaries):
        sample_cdf = weights[salaries <= amount].sum() / len(lines)
        assert abs(
            sample_cdf - (population_salaries <= amount).mean()
        ) <= 3 / math.sqrt(len(sampled))
