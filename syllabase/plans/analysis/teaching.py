"""Report on the disciplines each unit teaches in the current and next academic years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    transform,
    when,
)

from syllabase import catalog
from syllabase.functions.payload import BIGINT, decode, object_schema
from syllabase.functions.rules import (
    ACADEMIC_YEAR,
    APPROVED,
    LAST_FINISHED_INTAKE,
    state_name,
)
from syllabase.functions.text import is_filled
from syllabase.operators.joins import semi_join, lookup_join
from syllabase.operators.keyed import get_latest_records, union_by_name
from syllabase.plans import landed
from syllabase.plans.marts.tables import cdm_disciplines
from syllabase.scratch import materialize
from syllabase.session import run_concurrently
from syllabase.sources.feeds import FIELDS_OF_STUDY, YEAR_RESPONSES
from syllabase.sources.landing import Landing
from syllabase.sources.responses import records
from syllabase.sources.warehouse import Warehouse


def academic_year_teaching(
    spark: SparkSession, source: str, academic_year: str = ACADEMIC_YEAR
) -> DataFrame:
    """Return discipline counts and readiness shares per unit for `academic_year` and the next year.

    A discipline counts as taught if it is in a plan's latest response for that year and the plan's
    cohort is still active that year. Disciplines without an owner are grouped under a null unit.
    """
    store = Warehouse.at(spark, None)
    taught_disciplines, mart = run_concurrently(
        spark,
        lambda: materialize(
            _get_taught_disciplines(
                Landing(spark, source), int(academic_year.split("/")[0])
            )
        ),
        lambda: cdm_disciplines(spark, source, store.folder),
    )
    has_annotation = bool_or(is_filled(col("wp_description"))).alias("is_annotated")
    annotations = (
        store.read(catalog.DDS_DISCIPLINES).groupBy("wp_id").agg(has_annotation)
    )
    disciplines = mart.join(annotations, "wp_id")
    wp_id = col("wp_id")
    is_approved = col("wp_status") == state_name(lit(APPROVED))
    by_unit = lookup_join(taught_disciplines, disciplines, "wp_id").groupBy(
        "academic_year", "unit_id", "unit_title"
    )
    counts = by_unit.agg(
        count_distinct(wp_id).alias("disciplines"),
        count_distinct("id").alias("plans"),
        count_distinct(when(is_approved, wp_id)).alias("approved"),
        count_distinct(when(col("is_annotated"), wp_id)).alias("annotated"),
    )
    return counts.withColumns(
        {
            f"{name}_share": col(name) / col("disciplines")
            for name in ("approved", "annotated")
        }
    )


def _get_taught_disciplines(landing: Landing, first_year: int) -> DataFrame:
    """Return `academic_year`, plan `id` and `wp_id` for two academic years starting at `first_year`."""
    listing = materialize(landed.read_plan_records(landing, FIELDS_OF_STUDY))
    cohorts = landed.read_current_descriptions(
        landing, *landed.COHORT_FIELDS, listing=listing
    )
    cohorts = materialize(cohorts)

    def get_active_plans_for_year(year: int) -> DataFrame:
        last_finished_intakes = {
            period: str(year - int(period)) for period in LAST_FINISHED_INTAKE
        }
        plans = landed.get_active_plans(
            landed.extract_external_ids(listing), cohorts, last_finished_intakes
        )
        return plans.withColumn("academic_year", lit(f"{year}/{year + 1}"))

    key_cols = ["academic_year", "id"]
    disciplines = transform(
        "work_programs", lambda x: decode(x, object_schema(id=BIGINT))
    )
    responses = records(landing.read(YEAR_RESPONSES), YEAR_RESPONSES).select(
        regexp_extract("request_key", r":([^:]*)\z", 1).alias("academic_year"),
        "id",
        *landed.RESPONSE_ORDER,
        landed.distinct_ids(disciplines).alias("wp_ids"),
    )
    active_plans = union_by_name(
        map(get_active_plans_for_year, [first_year, first_year + 1])
    )
    latest_responses = semi_join(
        get_latest_records(responses, key_cols, landed.RESPONSE_ORDER),
        active_plans,
        *key_cols,
    )
    return latest_responses.select(*key_cols, explode("wp_ids").alias("wp_id"))
