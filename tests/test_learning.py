"""Tests for the ML models on held-out data, edge cases and minimal training data."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.definitions import build_standalone_sql
from rosterflow.learning import (
    attrition,
    header_mapping,
    imputation,
    pay_grades,
    queries,
)
from rosterflow.plans.dimensions import enrich_lines
from rosterflow.plans.inputs import read_staging
from rosterflow.sources.tables import write_table
from tests.support import (
    BRANCHES,
    assert_rows,
    frame,
    line,
    month_end,
    collect_sorted_rows,
    run_sql,
)

EARLIER_LINES_SQL = (
    f"FROM ({build_standalone_sql('counted_lines')}) QUALIFY fecha < max(fecha) OVER ()"
)


def override_latest_period(staging_df, **overrides):
    """Override column values in the latest period of the `odd` fixture's staging lines."""
    is_latest = F.col("fecha") == month_end(14)
    return staging_df.withColumns(
        {
            name: F.when(is_latest, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_salary_model_halves_median_baseline_mae(spark, sample):
    train_salaries = (
        run_sql(sample, EARLIER_LINES_SQL).to_pandas().sueldo_nominal.astype(float)
    )
    predictions_pdf = (
        queries.predict_salary(spark, sample).where("salary > 0").toPandas()
    )
    actual_salaries = predictions_pdf.salary.astype(float)
    baseline_mae = (
        (actual_salaries - train_salaries[train_salaries > 0].median()).abs().mean()
    )
    assert (
        actual_salaries - predictions_pdf.predicted
    ).abs().mean() <= baseline_mae / 2


def test_category_model_beats_majority_class_baseline(spark, sample):
    majority_class = run_sql(sample, EARLIER_LINES_SQL).to_pandas().estatus.mode()[0]
    labelled_pdf = (
        queries.predict_category(spark, sample).toPandas().dropna(subset="category")
    )
    accuracy = (labelled_pdf.predicted == labelled_pdf.category).mean()
    assert accuracy >= (labelled_pdf.category == majority_class).mean() + 0.1


def test_category_model_handles_high_cardinality_labels(spark):
    rows = [
        line(
            f"P{person} X",
            month,
            posicion=f"PUESTO {person % 40}",
            estatus=f"C{person % 40}",
        )
        for person in range(200)
        for month in (1, 2)
    ]
    rows.append(
        line("NEW X", 2, 7, posicion="?", sucursal="?", direccion="?", estatus="C0")
    )
    predictions = imputation.predict_category(
        frame(spark, "staging_lines", rows)
    ).collect()
    assert len(predictions) == 201 and all(
        row.predicted == row.category for row in predictions
    )


def test_attrition_model_meets_auc_and_calibration_thresholds(spark, sample):
    scored_pdf = queries.predict_leavers(spark, sample).toPandas()
    risk = scored_pdf.risk.to_numpy()
    pairwise_diffs = np.subtract.outer(
        risk[scored_pdf.departed], risk[~scored_pdf.departed]
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.65
    assert 0.5 <= scored_pdf.risk.mean() / scored_pdf.departed.mean() <= 2


def test_attrition_forecast_matches_backtest(spark, odd, tmp_path):
    staging_df = read_staging(spark, odd)
    write_table(
        staging_df.where(F.col("fecha") < month_end(14)), str(tmp_path), "staging_lines"
    )
    backtest_scores = collect_sorted_rows(
        attrition.predict_leavers(staging_df), "name", "risk"
    )
    assert_rows(queries.leaver_outlook(spark, str(tmp_path)), backtest_scores)


@pytest.mark.parametrize(
    ("predict", "column", "answers"),
    [
        (imputation.predict_salary, "predicted", {"sueldo_nominal": 1}),
        (imputation.predict_category, "predicted", {"estatus": "OTRA"}),
        (attrition.predict_leavers, "risk", {"nombres": "OTRA", "genero": "F"}),
    ],
)
def test_predictions_are_complete_and_have_no_target_leakage(
    spark, odd, predict, column, answers
):
    staging_df = read_staging(spark, odd)
    predictions = collect_sorted_rows(predict(staging_df), "name", column)
    assert predictions and all(value for _, value in predictions)
    assert_rows(
        predict(override_latest_period(staging_df, **answers)).select("name", column),
        predictions,
    )


def test_single_period_yields_no_predictions(spark):
    staging_df = frame(spark, "staging_lines", [line("ANA PEREZ", 1)])
    assert_rows(imputation.predict_salary(staging_df), [("ANA PEREZ", 20000, None)])
    assert_rows(imputation.predict_category(staging_df), [("ANA PEREZ", "FIJO", None)])
    assert attrition.predict_leavers(staging_df).isEmpty()


def test_constant_training_labels_yield_constant_predictions(spark):
    new_hire = line("EVA DIAZ", 3, 0, posicion=None, estatus=" ")
    staging_df = frame(
        spark, "staging_lines", [line("ANA PEREZ", 1), line("ANA PEREZ", 2), new_hire]
    )
    [(_, _, salary)] = collect_sorted_rows(imputation.predict_salary(staging_df))
    assert salary == pytest.approx(20000)
    assert_rows(imputation.predict_category(staging_df), [("EVA DIAZ", None, "FIJO")])
    assert_rows(attrition.predict_leavers(staging_df), [("ANA PEREZ", True, 0.0)])


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_posts_are_assigned_to_nearest_of_five_low_variance_grades(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    mean_log_salary_sql = f"""
        SELECT branch_id, division, department, title, avg(ln(sueldo_nominal))
        FROM ({build_standalone_sql("located_lines")}) WHERE placed AND sueldo_nominal > 0 GROUP BY ALL
    """
    grades_df = queries.learn_pay_grades(spark, folder)
    assert_rows(
        grades_df.drop("grade", "centre"),
        collect_sorted_rows(run_sql(folder, mean_log_salary_sql)),
    )
    posts_pdf = grades_df.toPandas()
    centroids = posts_pdf.groupby("grade").log_salary.mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5] and centroids.is_monotonic_increasing
    )
    assert np.allclose(posts_pdf.centre, centroids[posts_pdf.grade])
    distances = (posts_pdf.log_salary - posts_pdf.centre).abs()
    min_distances = np.abs(
        np.subtract.outer(posts_pdf.log_salary.to_numpy(), centroids.to_numpy())
    ).min(axis=1)
    assert (distances <= min_distances + 0.01).all()
    assert (distances**2).mean() <= 0.15 * posts_pdf.log_salary.var(ddof=0)


@pytest.mark.parametrize(
    ("salaries", "grades"),
    [
        ([100, 100, 900], 2),
        (["20000.01", "20000.02", "20000.03", "20000.04", 20001, 20002], 5),
    ],
)
def test_grade_count_is_limited_by_distinct_salaries(spark, salaries, grades):
    rows = [
        line("A B", 1, salary, posicion=str(n)) for n, salary in enumerate(salaries)
    ]
    lines_df = enrich_lines(
        frame(spark, "staging_lines", rows), frame(spark, "branches", BRANCHES)
    )
    assert set(collect_sorted_rows(pay_grades.fit_pay_grades(lines_df), "grade")) == {
        (n + 1,) for n in range(grades)
    }


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(-50, 50), st.integers(1, 9), min_size=3, max_size=9))
def test_optimal_breaks_minimize_squared_error(bins):
    values, counts = np.array(sorted(bins.items())).T

    def compute_sse(breaks):
        segments = zip(np.split(values, breaks), np.split(counts, breaks))
        return sum(np.repeat(*segment).var() * segment[1].sum() for segment in segments)

    min_sse = min(map(compute_sse, combinations(range(1, len(values)), 2)))
    assert compute_sse(
        pay_grades.find_optimal_breaks(counts, counts * values, 3)[1:]
    ) == pytest.approx(min_sse)


def test_header_suggestions_exclude_own_file_from_training(spark):
    sheets = {
        "known": [["Nombres", "Sueldo Nominal"], *[["ANA", "20000.00"]] * 10],
        "unknown": [["Devengado", "Persona"], *[["31000.50", "ANA"]] * 10],
    }
    rows = [
        {"source_file": name, "source_row": row_index, "cells": cells}
        for name, sheet in sheets.items()
        for row_index, cells in enumerate(sheet)
    ]
    suggestions_df = header_mapping.suggest_fields(frame(spark, "sheet_rows", rows))
    assert dict(collect_sorted_rows(suggestions_df, "header", "suggested")) == {
        "Nombres": None,
        "Sueldo Nominal": None,
        "Devengado": "sueldo_nominal",
        "Persona": "nombres",
    }
