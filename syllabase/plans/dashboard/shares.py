"""Headline share metrics per intake year."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, try_divide

from syllabase.functions.rules import (
    APPROVED,
    DASHBOARD_YEARS,
    REQUIRED_CREDITS,
    STATE_NAMES,
    has_wrong_credits,
    is_verified,
)
from syllabase.operators.joins import lookup_join
from syllabase.operators.keyed import union_by_name
from syllabase.plans.dashboard.inputs import open_inputs


def count_by_year(
    df: DataFrame, years: Sequence[int], **conditions: Column
) -> DataFrame:
    """Count the rows matching each named condition per year, with zeros for years without rows."""
    flags = df.filter(col("year").isin(*years)).select(
        "year", *[condition.alias(name) for name, condition in conditions.items()]
    )
    year = explode(lit(list(years))).alias("year")
    all_years = df.sparkSession.range(0, 1, numPartitions=1).select(year)
    counts = [count_if(name).alias(name) for name in conditions]
    return union_by_name([flags, all_years]).groupBy("year").agg(*counts)


def verified_plan_share(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    years: Sequence[int] = DASHBOARD_YEARS,
) -> DataFrame:
    """Return the share of approved plans per intake, or null for an intake without plans."""
    plans = open_inputs(spark, source, warehouse).plans()
    counts = count_by_year(
        plans, years, plan_rows=lit(True), verified_rows=is_verified()
    )
    return counts.withColumn("ratio", try_divide("verified_rows", "plan_rows"))


def wrong_workload_share(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    years: Sequence[int] = DASHBOARD_YEARS,
    required_credits: Mapping[str, int] = REQUIRED_CREDITS,
) -> DataFrame:
    """Return the count and share of plans per intake whose credits differ from `required_credits`."""
    plans = open_inputs(spark, source, warehouse).plans()
    wrong_credits_flag = has_wrong_credits(required_credits)
    counts = count_by_year(
        plans, years, plan_rows=lit(True), wrong_rows=wrong_credits_flag
    )
    return counts.withColumn("ratio", try_divide("wrong_rows", "plan_rows"))


def compute_headline_metrics(
    plans: DataFrame,
    plan_links: DataFrame,
    disciplines: DataFrame,
    years: Sequence[int] = DASHBOARD_YEARS,
) -> DataFrame:
    """Compute per-intake shares of approved plans, incorrect credits and approved disciplines."""
    plan_counts = count_by_year(
        plans,
        years,
        plan_rows=lit(True),
        verified=is_verified(),
        wrong=has_wrong_credits(),
    )
    selected_plans = plans.filter(col("year").isin(*years))
    intakes = selected_plans.select(col("app_isu_id").alias("up_id"), "year").distinct()
    intake_disciplines = (
        lookup_join(plan_links.dropna(), intakes, "up_id", "inner")
        .drop("up_id")
        .distinct()
    )
    discipline_counts = count_by_year(
        lookup_join(intake_disciplines, disciplines, "wp_id"),
        years,
        disciplines=lit(True),
        approved=col("wp_status") == STATE_NAMES[APPROVED],
    )
    return plan_counts.join(discipline_counts, "year").select(
        "year",
        "plan_rows",
        try_divide("verified", "plan_rows").alias("verified_share"),
        try_divide("wrong", "plan_rows").alias("wrong_workload_share"),
        "disciplines",
        try_divide("approved", "disciplines").alias("approved_share"),
    )
