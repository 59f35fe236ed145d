"""Learn range checks, imputed values and industry codes from historical fieldwork data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.functions.quoting import literal, typed
from fieldcheck.functions.text import fold, is_not_blank
from fieldcheck.operators import ranges
from fieldcheck.operators.coding import suggest_codes
from fieldcheck.operators.imputation import fit_additive_model
from fieldcheck.operators.monitoring import submission_time_expr
from fieldcheck.runtime.control import create_control_df
from fieldcheck.sources import schemas
from fieldcheck.sources.tables import read_table, read_tables
from fieldcheck.storage.warehouse import Warehouse

BASELINE_END = datetime(2025, 7, 1)
TRAINING_END = datetime(2025, 10, 1)

RANGE_CHECK_COLUMNS = {
    "households": (
        "household_income_last_month",
        "num_household_members",
        "num_children_6_17",
    ),
    "individuals": ("age",),
}
PLAUSIBLE_INCOME_RANGE = (0, 4500)
INCOME_PREDICTORS = (
    "num_household_members",
    "head_gender",
    "head_education_level",
    "main_cooking_fuel",
    "water_source",
)


def learn_range_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn ranges from the baseline period, check later answers and store the ranges as suites."""
    datasets = read_tables(spark, data_dir, *RANGE_CHECK_COLUMNS)
    report = ranges.learn_ranges(datasets, RANGE_CHECK_COLUMNS, BASELINE_END)
    expectations_df = create_control_df(
        spark, ranges.ranges_to_expectations(report), schemas.ddl(schemas.EXPECTATIONS)
    )
    Warehouse(spark, output_dir).write(expectations_df, "learned_expectations")
    return create_control_df(spark, report, ranges.REPORT_SCHEMA)


def impute_household_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and out-of-range incomes from the household's other answers."""
    households_df = read_table(spark, data_dir, "households")
    min_income, max_income = PLAUSIBLE_INCOME_RANGE
    income_col = "household_income_last_month"
    df = households_df.selectExpr(
        "*",
        f"IF({income_col} BETWEEN {min_income} AND {max_income}, {income_col}, NULL) AS reported_income",
        f"reported_income IS NOT NULL AND {_in_training_period(households_df)} AS is_training",
    )
    model = fit_additive_model(
        df.filter("is_training"), INCOME_PREDICTORS, "reported_income"
    )
    if model:
        df = model.predict(df, "predicted_income", min_income, max_income)
    else:
        df = df.selectExpr("*", f"{typed(None, 'double')} AS predicted_income")
    return df.selectExpr(
        "instanceid",
        "reported_income",
        "is_training",
        "predicted_income",
        "coalesce(reported_income, predicted_income) AS income_filled",
    )


def code_industry_from_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an industry code for each respondent from their free-text occupation."""
    individuals_df = read_table(spark, data_dir, "individuals")
    occupations_df = individuals_df.filter(is_not_blank("occupation")).selectExpr(
        "respondent_id",
        f"{fold('occupation')} AS occupation_text",
        f"{fold('industry')} AS coded_industry",
        f"coded_industry IS NOT NULL AND {_in_training_period(individuals_df)} AS is_training",
    )
    label_expr = "IF(is_training, coded_industry, NULL)"
    return suggest_codes(
        occupations_df, "occupation_text", label_expr, "predicted_industry"
    )


def _in_training_period(df: DataFrame) -> str:
    return f"coalesce({submission_time_expr(df)} < {literal(TRAINING_END)}, FALSE)"
