"""Find missing prerequisite skills and compute the dependency order of disciplines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    array_union,
    col,
    count,
    explode,
    when,
)

from syllabase.functions.text import concat_sorted
from syllabase.operators.graph import unlock_levels
from syllabase.operators.joins import lookup_join
from syllabase.plans import landed
from syllabase.scratch import materialize
from syllabase.sources.feeds import DISCIPLINES
from syllabase.sources.landing import Landing


def prerequisite_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the skills a discipline requires that no other discipline in the same plan teaches."""
    landing = Landing(spark, source)
    field_paths = landed.get_entry_field_paths("id", "discipline_code")
    listing_df = materialize(landed.read_plan_records(landing, *field_paths))
    plan_disciplines_df = landed.get_latest_plans(listing_df).select(
        col("id").alias("plan_id"),
        explode(landed.distinct_ids(DISCIPLINES)).alias("wp_id"),
    )
    # A plan's disciplines come from a single record, which bounds the group sizes below.
    discipline_skills_df = lookup_join(
        plan_disciplines_df,
        _get_discipline_skills(landing, listing_df),
        "wp_id",
        "inner",
    ).repartition("plan_id")
    exploded_df = discipline_skills_df.withColumn(
        "skill", explode(array_union("needs", "teaches"))
    ).select(
        "plan_id",
        "wp_id",
        "skill",
        array_contains("needs", col("skill")).alias("needs"),
        array_contains("teaches", col("skill")).cast("int").alias("teaches"),
    )
    provider_count = F.sum("teaches").over(Window.partitionBy("plan_id", "skill"))
    gaps_df = exploded_df.withColumn(
        "gap", when(provider_count == col("teaches"), col("skill"))
    )
    by_discipline = gaps_df.filter("needs").groupBy("plan_id", "wp_id")
    report_df = by_discipline.agg(
        count("*").alias("needed"),
        count("gap").alias("missing"),
        concat_sorted(col("gap"), ",").alias("missing_ids"),
    )
    return report_df.filter("missing > 0")


def prerequisite_levels(spark: SparkSession, source: str) -> DataFrame:
    """Compute the earliest stage of study at which each discipline can be taken.

    `level` is null if the prerequisites can never be met. `blocked` counts the required skills
    that no discipline teaches or that are unreachable because of a dependency cycle.
    """
    skills_df = materialize(_get_discipline_skills(Landing(spark, source)))
    prerequisite_counts_df = skills_df.select(
        "wp_id", array_size("needs").cast("bigint").alias("needed")
    )
    levels_df = unlock_levels(skills_df, "wp_id", "needs", "teaches").join(
        prerequisite_counts_df, "wp_id"
    )
    return levels_df.select("wp_id", "level", "needed", col("blocked").cast("bigint"))


def _get_discipline_skills(
    landing: Landing, listing_df: DataFrame | None = None
) -> DataFrame:
    return landed.current_markup(landing, *landed.SKILL_IDS, listing=listing_df).select(
        col("id").alias("wp_id"),
        landed.distinct_ids("prerequisites").alias("needs"),
        landed.distinct_ids("outcomes").alias("teaches"),
    )
