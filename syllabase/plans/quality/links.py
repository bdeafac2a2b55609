"""Referential integrity and reconciliation checks across feeds, which have no foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from syllabase.functions.text import parse_integer
from syllabase.operators.joins import lookup_join, anti_join
from syllabase.operators.keyed import union_by_name
from syllabase.plans import landed
from syllabase.scratch import materialize, materialize_all
from syllabase.sources.feeds import FIELDS_OF_STUDY, PLAN_RESPONSES
from syllabase.sources.landing import Landing
from syllabase.sources.responses import records


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Return orphaned ids, with the failed referential integrity check named in `link`."""
    landing = Landing(spark, source)
    listing, detail_ids, unit_wp_ids = materialize_all(
        landed.read_plan_records(
            landing, FIELDS_OF_STUDY, *landed.get_entry_field_paths("id")
        ),
        _get_distinct_ids(
            records(landing.read(PLAN_RESPONSES), PLAN_RESPONSES.only()), "id"
        ),
        _get_distinct_ids(landed.current_unit_rows(landing, "id"), "wp_id"),
    )
    plans = materialize(landed.get_latest_plans(listing))
    plan_wp_ids = _get_distinct_ids(landed.explode_discipline_entries(plans), "wp_id")
    external_ids = _get_distinct_ids(landed.extract_external_ids(plans), "external_id")
    assessments = landed.read_current_assessments(landing, "wp_id").filter(
        isnotnull("wp_id")
    )
    all_wp_ids = plan_wp_ids.unionByName(unit_wp_ids).toDF("wp_id")

    orphans = {
        "plan_without_detail": anti_join(plans, detail_ids, "id"),
        "detail_without_plan": anti_join(detail_ids, plans, "id"),
        "external_id_without_description": anti_join(
            external_ids,
            landed.read_current_descriptions(landing, listing=listing),
            "id",
        ),
        "discipline_without_unit": anti_join(plan_wp_ids, unit_wp_ids, "id"),
        "discipline_without_plan": anti_join(unit_wp_ids, plan_wp_ids, "id"),
        "assessment_without_discipline": anti_join(assessments, all_wp_ids, "wp_id"),
    }
    return union_by_name(
        df.select(lit(link).alias("link"), "id") for link, df in orphans.items()
    )


def workload_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each plan's credits in the review feed with those in its export.

    A full outer join could not split a skewed external id shared by many plans, so exports without
    a plan detail are unioned in separately.
    """
    landing = Landing(spark, source)
    join_key = "external_id"
    listing = materialize(landed.read_plan_records(landing, FIELDS_OF_STUDY))
    details = landed.read_current_plan_details(landing, listing).select(
        col("id").alias("plan_id"), col("ap_isu_id").alias(join_key), "laboriousness"
    )
    exports = landed.read_current_descriptions(
        landing, "total_intensity", listing=listing
    ).select(
        col("id").alias(join_key),
        parse_integer(col("total_intensity")).alias("file_credits"),
        lit(True).alias("has_file"),
    )
    details, exports = materialize_all(details, exports.filter(isnotnull(join_key)))
    joined = union_by_name(
        [lookup_join(details, exports, join_key), anti_join(exports, details, join_key)]
    )

    difference = col("laboriousness") - col("file_credits")
    outcome = (
        when(isnull("has_file"), "no_file")
        .when(isnull("plan_id"), "no_detail")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return joined.select(
        "plan_id",
        join_key,
        "laboriousness",
        "file_credits",
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def _get_distinct_ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column).alias("id")).dropna().distinct()
