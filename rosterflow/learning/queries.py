"""Entry points that run the models on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.learning import (
    attrition,
    forecasts,
    header_mapping,
    imputation,
    pay_grades,
)
from rosterflow.plans.inputs import read_enriched_lines, read_staging
from rosterflow.sources.tables import read_table


def predict_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each current person's salary from their post, category and tenure."""
    return imputation.predict_salary(read_staging(spark, folder))


def predict_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each current person's employment category."""
    return imputation.predict_category(read_staging(spark, folder))


def predict_leavers(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each person's risk of absence from the latest payroll, as of the previous period."""
    return attrition.predict_leavers(read_staging(spark, folder))


def leaver_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the risk that each person on the latest payroll is absent from the next one."""
    return attrition.predict_leavers(read_staging(spark, folder), periods_ago=0).drop(
        "departed"
    )


def learn_pay_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster posts into five pay grades by mean log salary."""
    return pay_grades.fit_pay_grades(read_enriched_lines(spark, folder))


def forecast_branch_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each branch's payroll cost for the next three months."""
    return forecasts.branch_cost_forecast(read_enriched_lines(spark, folder))


def headcount_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project each job title's headcount for the next twelve periods."""
    return forecasts.project_headcount(read_staging(spark, folder))


def suggest_header_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a roster field for each sheet column based on its cell values."""
    return header_mapping.suggest_fields(read_table(spark, folder, "sheet_rows"))
