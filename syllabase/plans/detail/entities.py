"""Detail tables for plans, disciplines, their plan and editor bridges, markup and online courses.

Each job reads from the landing folder if one is given, and from the staging tables otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    substring,
    transform,
)

from syllabase import catalog
from syllabase.functions.payload import to_json_column
from syllabase.functions.text import first_digits
from syllabase.operators.joins import lookup_join, anti_join, salted_join
from syllabase.operators.keyed import union_by_name
from syllabase.plans import landed
from syllabase.plans.detail.dimensions import load_states, upsert_table
from syllabase.plans.detail.staged import Staging, open_staging
from syllabase.scratch import materialize
from syllabase.session import run_concurrently
from syllabase.sources.feeds import DISCIPLINES, FIELDS_OF_STUDY

ENTRY_FIELDS = ("discipline_code", "description", "status")

# Discipline codes on course topics are entered manually and are truncated to this many digits.
COURSE_CODE_DIGITS = 6


def plan_rows(details: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the plan details into one row per field-of-study entry, keeping duplicates."""
    plan_cols = col("ap_isu_id").alias("app_isu_id"), "on_check", "laboriousness"
    return details.select(*plan_cols, inline(FIELDS_OF_STUDY), *extra_cols)


def get_discipline_variants(entries: DataFrame) -> DataFrame:
    """Return each discipline's distinct combinations of code, description and status."""
    return entries.select("wp_id", *ENTRY_FIELDS).distinct()


def get_owner_listings(unit_rows: DataFrame) -> DataFrame:
    """Return the discipline code, title and owning unit of each unit row that has a code."""
    rows_with_code = unit_rows.filter(isnotnull("discipline_code"))
    return rows_with_code.select(
        "discipline_code", "wp_title", col("fak_id").alias("unit_id")
    )


def join_owners(variants: DataFrame, listings: DataFrame) -> DataFrame:
    """Left join the variants to the owner listings on discipline code."""
    join_key = "discipline_code"
    return union_by_name(
        [
            salted_join(variants, listings, join_key),
            anti_join(variants, listings, join_key),
        ]
    )


def plan_links(plans: DataFrame) -> DataFrame:
    """Pair each discipline entry of a plan (`wp_id`) with each of its external ids (`up_id`).

    If a plan has more external ids than disciplines, its disciplines are padded with nulls. Both
    arrays are in the same record, so no shuffle is needed.
    """
    id_arrays = plans.select(
        coalesce(col(f"{DISCIPLINES}.id"), array()).alias("wp_id"),
        col(f"{FIELDS_OF_STUDY}.ap_isu_id").alias("up_ids"),
    )
    padded = id_arrays.select(
        explode(arrays_zip("wp_id", "up_ids")).alias("pair"), "up_ids"
    )
    return padded.select("pair.wp_id", explode("up_ids").alias("up_id"))


def add_skill_counts(markup: DataFrame) -> DataFrame:
    """Add prerequisite and outcome counts to the markup and serialize both arrays to JSON."""
    skill_cols = ("prerequisites", "outcomes")
    counts = {f"{name}_cnt": array_size(name) for name in skill_cols}
    return markup.withColumns(
        {**counts, **{name: to_json_column(name) for name in skill_cols}}
    )


def load_plans(staging: Staging) -> DataFrame:
    """Overwrite the plans table; `update_ts` is the `valid_from` of the plan's current version."""
    details = staging.plan_details().withColumnRenamed("valid_from", "update_ts")
    return staging.store.replace(catalog.DDS_PLANS, plan_rows(details, "update_ts"))


def load_disciplines(staging: Staging, update_states: bool = True) -> DataFrame:
    """Overwrite the disciplines table, first upserting the states dimension if `update_states`."""
    store = staging.store
    plans = staging.plans(*landed.get_entry_field_paths("id", *ENTRY_FIELDS))

    def build_variants_and_states() -> tuple[DataFrame, DataFrame]:
        variants = materialize(
            get_discipline_variants(landed.explode_discipline_entries(plans))
        )
        if update_states:
            load_states(store, variants)
        states = store.read_built(catalog.DDS_STATES)
        return variants, states.toDF("wp_status", "status", "state_name")

    def build_owner_listings() -> DataFrame:
        return materialize(
            get_owner_listings(staging.unit_rows("title", "discipline_code"))
        )

    (variants, states), listings = run_concurrently(
        store.spark, build_variants_and_states, build_owner_listings
    )
    by_discipline = staging.log().groupBy(col("id").alias("wp_id"))
    last_updates = by_discipline.agg(F.max("update_ts").alias("update_ts"))
    rows = lookup_join(
        lookup_join(join_owners(variants, listings), states, "status"),
        last_updates,
        "wp_id",
    )
    return store.replace(
        catalog.DDS_DISCIPLINES, rows.withColumnRenamed("description", "wp_description")
    )


def load_discipline_editors(staging: Staging) -> DataFrame:
    """Overwrite the discipline-editor bridge table with one row per editor of each unit row."""
    links = landed.editor_links(staging.unit_rows("editors.id"))
    return staging.store.replace(catalog.DDS_DISCIPLINE_EDITORS, links)


def load_discipline_plans(staging: Staging) -> DataFrame:
    """Overwrite the discipline-plan bridge table with the `plan_links` of the current plans."""
    plans = staging.plans(FIELDS_OF_STUDY, *landed.get_entry_field_paths("id"))
    return staging.store.replace(catalog.DDS_DISCIPLINE_PLANS, plan_links(plans))


def load_markup(staging: Staging) -> DataFrame:
    """Upsert the markup by discipline id; nulls overwrite existing values."""
    return upsert_table(
        staging.store, catalog.DDS_MARKUP, add_skill_counts(staging.markup())
    )


def load_courses(staging: Staging) -> DataFrame:
    """Overwrite the course links, parsing topic codes as truncated ints ('x12345678' -> 123456)."""
    numeric_codes = transform(
        landed.TOPIC_CODES,
        lambda code: substring(first_digits(code), 1, COURSE_CODE_DIGITS).cast("int"),
    )
    rows = staging.courses().select(
        "id",
        "title",
        col("institution.title").alias("institution"),
        explode(array_distinct(numeric_codes)).alias("discipline_code"),
    )
    return staging.store.replace(catalog.DDS_ONLINE_COURSES, rows)


def dds_plans(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Flatten the current versions of the plan details by field of study."""
    return load_plans(open_staging(spark, source, warehouse))


def dds_disciplines(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the disciplines with their title, owning unit, state and last update time.

    Units are joined on discipline code, so a code listed by several units produces several rows.
    """
    return load_disciplines(open_staging(spark, source, warehouse))


def dds_discipline_editors(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the bridge table between disciplines and editors, keeping duplicates."""
    return load_discipline_editors(open_staging(spark, source, warehouse))


def dds_discipline_plans(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the bridge table between disciplines and external plan ids, keeping duplicates."""
    return load_discipline_plans(open_staging(spark, source, warehouse))


def dds_markup(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Upsert each discipline's markup with its prerequisite and outcome counts."""
    return load_markup(open_staging(spark, source, warehouse))


def dds_online_courses(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the links from online courses to the numeric codes of the disciplines using them."""
    return load_courses(open_staging(spark, source, warehouse))
