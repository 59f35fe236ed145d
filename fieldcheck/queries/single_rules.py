"""Common cleaning queries that each apply one kind of rule in a single pass and show its effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators.cleaning import apply_once
from fieldcheck.operators.rules import Rule
from fieldcheck.sources.tables import read_table


def clean_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp ages to 0-120, and parse weekly hours as numbers capped at 112."""
    df = read_table(spark, data_dir, "individuals").selectExpr(
        "respondent_id",
        "age",
        "hours_worked",
        "age AS age_clean",
        "hours_worked AS hours_clean",
    )
    rules = [
        Rule("age_clean", "clamp", "min=0;max=120"),
        Rule("hours_clean", "clamp", "max=112"),
    ]
    return apply_once(df, rules).cleaned()


def clean_replace_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative refusal codes with 1 for household size and 0 for child counts and income."""
    rules = [
        Rule("num_household_members", "replace_negative", "replacement=1"),
        Rule("num_children_under_5", "replace_negative"),
        Rule("num_children_6_17", "replace_negative"),
        Rule("household_income_last_month", "replace_negative"),
    ]
    households_df = read_table(spark, data_dir, "households")
    df = households_df.select("instanceid", *(rule.variable for rule in rules))
    return apply_once(df, rules).cleaned_with_count()


def clean_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the household head's gender codes to labels. Mappings are not chained."""
    df = read_table(spark, data_dir, "households").selectExpr(
        "instanceid", "head_gender", "head_gender AS head_gender_clean"
    )
    rule = Rule(
        "head_gender_clean", "recode", """"M":"Male";"F":"Female";'1':'M';2:F"""
    )
    return _with_changed_flag(
        apply_once(df, [rule]).cleaned(), "head_gender", "head_gender_clean"
    )


def clean_trim_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from household text answers."""
    text_columns = ("head_gender", "water_source", "observations")
    df = read_table(spark, data_dir, "households").select("instanceid", *text_columns)
    return apply_once(
        df, [Rule(name, "trim_whitespace") for name in text_columns]
    ).cleaned_with_count()


def clean_letter_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert names to title case, genders to lower case and industries to upper case."""
    df = read_table(spark, data_dir, "individuals").selectExpr(
        "respondent_id",
        "full_name",
        "full_name AS name_proper",
        "gender AS gender_lower",
        "industry AS industry_upper",
    )
    rules = [
        Rule("name_proper", "proper"),
        Rule("gender_lower", "lower"),
        Rule("industry_upper", "upper"),
    ]
    return apply_once(df, rules).cleaned()


def clean_pad_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-pad area codes to restore the leading zeros dropped by spreadsheets."""
    df = read_table(spark, data_dir, "individuals").selectExpr(
        "respondent_id", "area_code", "area_code AS area_code_clean"
    )
    return apply_once(df, [Rule("area_code_clean", "pad_zeros")]).cleaned()


def clean_parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse interview dates in year-first and day-first formats. A value matches at most one."""
    df = read_table(spark, data_dir, "individuals").selectExpr(
        "respondent_id",
        "interview_date",
        "interview_date AS date_default",
        "interview_date AS date_day_first",
    )
    rules = [
        Rule("date_default", "parse_date"),
        Rule("date_day_first", "parse_date", "format=%d/%m/%Y"),
    ]
    return apply_once(df, rules).cleaned()


def clean_replace_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text cooking fuel answers to categories by pattern matching."""
    df = read_table(spark, data_dir, "households").selectExpr(
        "instanceid", "main_cooking_fuel", "main_cooking_fuel AS fuel_clean"
    )
    rules = [
        Rule("fuel_clean", "regex_replace", "exact=N/A", "unknown"),
        Rule("fuel_clean", "regex_replace", "startswith=wood", "wood"),
        Rule("fuel_clean", "regex_replace", "contains=coal", "charcoal"),
        Rule("fuel_clean", "regex_replace", "endswith=stove", "gas"),
    ]
    return _with_changed_flag(
        apply_once(df, rules).cleaned(), "main_cooking_fuel", "fuel_clean"
    )


def clean_replace_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-digits from phone numbers, reorder day-first dates and prefix "credit" with ``$``."""
    df = read_table(spark, data_dir, "individuals").selectExpr(
        "respondent_id",
        "phone AS phone_clean",
        "interview_date AS date_clean",
        "occupation AS occupation_clean",
    )
    day_first_pattern = "regex=^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
    rules = [
        Rule("phone_clean", "regex_replace", "regex=[^0-9]", ""),
        Rule("date_clean", "regex_replace", day_first_pattern, r"\3-\2-\1"),
        Rule("occupation_clean", "regex_replace", "regex=credit", "$credit"),
    ]
    return apply_once(df, rules).cleaned()


def clean_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls and set values conditionally. A rule that references a missing column is a no-op."""
    rules = [
        Rule("head_gender", "manual", new_value="unknown"),
        Rule(
            "num_children_6_17",
            "manual",
            "num_household_members=1;num_children_6_17=11",
            "0",
        ),
        Rule(
            "water_source",
            "manual",
            "submittername=central_office;head_gender=unknown",
            "piped",
        ),
        Rule("water_source", "manual", "village=12", "well"),
    ]
    cleaned_df = apply_once(
        read_table(spark, data_dir, "households"), rules
    ).cleaned_with_count()
    return cleaned_df.select(
        "instanceid",
        "head_gender",
        "num_children_6_17",
        "water_source",
        "cells_changed",
    )


def _with_changed_flag(
    rows: DataFrame, before_column: str, after_column: str
) -> DataFrame:
    return rows.selectExpr("*", f"NOT ({before_column} <=> {after_column}) AS changed")
