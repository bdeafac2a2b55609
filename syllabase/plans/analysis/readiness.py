"""Reports on plan readiness, editor backlogs and online course coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline_outer,
    struct,
    when,
    zeroifnull,
)

from syllabase.functions.rules import APPROVED
from syllabase.functions.text import parse_integer, first_digits, is_filled
from syllabase.operators.joins import semi_join, lookup_join
from syllabase.operators.keyed import union_by_name
from syllabase.operators.reach import count_reachable_targets
from syllabase.plans import landed
from syllabase.scratch import materialize, materialize_all
from syllabase.sources.feeds import DISCIPLINES
from syllabase.sources.landing import Landing


def plan_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Count each plan's disciplines that pass each readiness check and that pass all four.

    The checks are: approved, annotated, marked up and assigned to an editor.
    """
    landing = Landing(spark, source)
    listing = materialize(_get_listing_with_readiness(landing, "discipline_code"))
    plans = landed.get_latest_plans(listing)
    entries = plans.select(col("id").alias("plan_id"), inline_outer(DISCIPLINES))
    disciplines = entries.groupBy("plan_id", col("id").alias("wp_id")).agg(
        bool_or("approved").alias("approved"), bool_or("annotated").alias("annotated")
    )

    has_complete_markup = (array_size("prerequisites") > 0) & (
        array_size("outcomes") > 0
    )
    markup = landed.current_markup(landing, *landed.SKILL_IDS, listing=listing)
    markup_flags = markup.select("id", has_complete_markup).toDF("wp_id", "marked")
    editor_links = landed.editor_links(landed.current_unit_rows(landing, "editors.id"))
    by_discipline = union_by_name([markup_flags, editor_links]).groupBy("wp_id")
    discipline_flags = by_discipline.agg(
        bool_or("marked").alias("marked_up"),
        (count("editor_id") > 0).alias("with_editor"),
    )

    checks = ["approved", "annotated", "marked_up", "with_editor"]
    readiness = lookup_join(disciplines, discipline_flags, "wp_id").withColumn(
        "ready", expr(" AND ".join(checks))
    )
    counts = [
        count(when(col(name), col("wp_id"))).alias(name) for name in [*checks, "ready"]
    ]
    return readiness.groupBy("plan_id").agg(
        count("wp_id").alias("disciplines"), *counts
    )


def editor_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count each editor's unapproved and unannotated disciplines and the plans awaiting approvals."""
    landing = Landing(spark, source)
    plans = landed.get_latest_plans(_get_listing_with_readiness(landing))
    editor_pairs, entries = materialize_all(
        landed.read_current_editor_pairs(landing),
        landed.explode_discipline_entries(plans),
    )
    backlog_flags = entries.groupBy("wp_id").agg(
        (~bool_and("approved")).alias("unapproved"),
        (~bool_and("annotated")).alias("unannotated"),
    )
    by_editor = lookup_join(editor_pairs, backlog_flags, "wp_id").groupBy("editor_id")
    backlog = by_editor.agg(
        count("*").alias("disciplines"),
        count("unapproved").alias("in_plans"),
        count_if("unapproved").alias("unapproved"),
        count_if("unannotated").alias("unannotated"),
    )
    unapproved_entries = entries.filter("NOT approved").select("wp_id", "plan_id")
    blocked_plan_counts = count_reachable_targets(
        editor_pairs, unapproved_entries, "wp_id", "plan_id", "plans_waiting"
    )
    return backlog.join(blocked_plan_counts, "editor_id", "left").fillna(0)


def online_course_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count each institution's courses, and the courses, disciplines and plans matched by code."""
    landing = Landing(spark, source)
    institution = col("institution.title").alias("institution")
    courses = landed.read_current_courses(landing)
    topics = courses.select(
        "id", institution, explode(landed.TOPIC_CODES).alias("code")
    )
    code = parse_integer(col("discipline_code")).alias("code")
    topics, entries = materialize_all(
        topics.withColumn("code", parse_integer(first_digits(col("code")))),
        landed.current_entries(landing, "discipline_code").select(
            "plan_id", "wp_id", code
        ),
    )

    def count_courses(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("institution").agg(count_distinct("id").alias(output_col))

    def count_matched_targets(target_col: str, output_col: str) -> DataFrame:
        targets = entries.select("code", target_col)
        return count_reachable_targets(
            topics.drop("id"), targets, "code", target_col, output_col
        )

    metrics = union_by_name(
        [
            count_courses(topics, "courses"),
            count_courses(semi_join(topics, entries, "code"), "matched_courses"),
            count_matched_targets("wp_id", "disciplines"),
            count_matched_targets("plan_id", "plans"),
        ]
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:]]
    return metrics.groupBy("institution").agg(*totals)


def _get_listing_with_readiness(landing: Landing, *extra_fields: str) -> DataFrame:
    """Read the plan listing, projecting entries to `id`, `extra_fields`, `approved` and `annotated`."""

    def to_readiness_struct(entry: Column) -> Column:
        approved = entry["status"].eqNullSafe(APPROVED).alias("approved")
        annotated = is_filled(entry["description"]).alias("annotated")
        return struct(
            *[entry[name].alias(name) for name in ("id", *extra_fields)],
            approved,
            annotated
        )

    fields = landed.get_entry_field_paths("id", "status", "description", *extra_fields)
    return landed.transform_entries(
        landed.read_plan_records(landing, *fields), to_readiness_struct
    )
