"""Views of the curriculum, read directly from the landing folder.

Each `read_current_*` or `current_*` view matches the current staging rows once all data has been
loaded. Jobs that need no history use these views to bypass the staging tables.

Several views select from the plan *listing*: all plan records, including superseded ones. A job
that needs it more than once should `materialize` it and pass it in, so the pages are parsed once.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    transform,
)

from syllabase.functions.payload import prune_schema
from syllabase.functions.rules import LAST_FINISHED_INTAKE, is_active_cohort
from syllabase.operators.joins import semi_join
from syllabase.operators.keyed import get_latest_records
from syllabase.operators.merge import deduplicate_keep_latest
from syllabase.scratch import materialize
from syllabase.sources import feeds
from syllabase.sources.feeds import DISCIPLINES, FIELDS_OF_STUDY, PLAN_PAGES
from syllabase.sources.landing import Landing
from syllabase.sources.plan_files import select_exports, explode_exports
from syllabase.sources.responses import latest_records, records
from syllabase.sources.unit_lists import add_discipline_columns

FILE_ORDER = ("external_id", "position")
RESPONSE_ORDER = ("fetched_at", "response_id")
COHORT_FIELDS = ("training_period", "selection_year")
SKILL_IDS = ("prerequisites.id", "outcomes.id")
TOPIC_CODES = "topic_with_online_course.discipline_section.work_program.discipline_code"


def get_entry_field_paths(*fields: str) -> list[str]:
    """Return the nested paths of the given fields in a plan's discipline entries."""
    return [f"{DISCIPLINES}.{field}" for field in fields]


def distinct_ids(entries: Column | str) -> Column:
    """Return the distinct non-null ids in an array of structs, or an empty array if it is null."""
    ids = transform(entries, lambda entry: entry["id"])
    return coalesce(array_distinct(array_compact(ids)), array())


def explode_discipline_entries(plans: DataFrame) -> DataFrame:
    """Return one row per discipline entry, with `plan_id`, `wp_id` and the entry's other fields."""
    entries = plans.select(
        col("id").alias("plan_id"), explode(DISCIPLINES).alias("entry")
    )
    return entries.select("plan_id", "entry.*").withColumnRenamed("id", "wp_id")


def extract_entry_codes(plans: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each discipline entry's code as `request_key`, the key used to request its markup."""
    return plans.select(
        explode(f"{DISCIPLINES}.discipline_code").alias("request_key"), *extra_cols
    )


def extract_external_ids(plans: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `plan_id` and `external_id` per field-of-study entry, dropping rows with nulls."""
    external_id = explode(f"{FIELDS_OF_STUDY}.ap_isu_id").alias("external_id")
    return plans.select(col("id").alias("plan_id"), external_id, *extra_cols).dropna()


def editor_links(unit_rows: DataFrame) -> DataFrame:
    """Return `wp_id` and `editor_id` for every listed editor, keeping duplicates and nulls."""
    return unit_rows.select("wp_id", explode("editors.id").alias("editor_id"))


def read_plan_records(landing: Landing, *paths: str) -> DataFrame:
    """Read all plan records with their id, DELIVERY_ORDER columns and the requested fields."""
    return records(landing.read(PLAN_PAGES), PLAN_PAGES.only(*paths)).drop(
        "request_key"
    )


def transform_entries(
    plans: DataFrame, transform_fn: Callable[[Column], Column]
) -> DataFrame:
    """Apply `transform_fn` to each discipline entry to prune it before a write or shuffle."""
    return plans.withColumn(DISCIPLINES, transform(DISCIPLINES, transform_fn))


def get_latest_plans(listing: DataFrame) -> DataFrame:
    """Return the latest record for each plan in the listing."""
    return get_latest_records(listing, ["id"], feeds.DELIVERY_ORDER).drop(
        *feeds.DELIVERY_ORDER
    )


def read_listed_codes(landing: Landing) -> DataFrame:
    """Read the code and fetch time of every discipline entry across all plan versions."""
    return extract_entry_codes(
        read_plan_records(landing, *get_entry_field_paths("discipline_code")),
        "fetched_at",
    )


def read_listed_external_ids(landing: Landing) -> DataFrame:
    """Read every external id and its plan id across all plan versions."""
    return extract_external_ids(read_plan_records(landing, FIELDS_OF_STUDY))


def read_current_plans(landing: Landing, *paths: str) -> DataFrame:
    """Read the latest record for each plan, with its id and the requested fields."""
    return get_latest_plans(read_plan_records(landing, *paths))


def current_entries(landing: Landing, *fields: str) -> DataFrame:
    """Read the current plans' discipline entries: `plan_id`, `wp_id` and the requested fields."""
    return explode_discipline_entries(
        read_current_plans(landing, *get_entry_field_paths("id", *fields))
    )


def read_current_plan_details(
    landing: Landing, listing: DataFrame | None = None
) -> DataFrame:
    """Read the latest review state for each plan in the listing."""
    details = latest_records(landing.read(feeds.PLAN_RESPONSES), feeds.PLAN_RESPONSES)
    return semi_join(
        details, read_plan_records(landing) if listing is None else listing, "id"
    )


def read_current_courses(landing: Landing) -> DataFrame:
    """Read the latest record for each online course."""
    return latest_records(landing.read(feeds.COURSE_PAGES), feeds.COURSE_PAGES)


def current_markup(
    landing: Landing, *paths: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read each discipline's latest markup among listed codes; `paths` defaults to all fields."""
    feed = feeds.MARKUP_RESPONSES.only(*paths) if paths else feeds.MARKUP_RESPONSES
    codes = (
        read_listed_codes(landing) if listing is None else extract_entry_codes(listing)
    )
    matched = semi_join(records(landing.read(feed), feed), codes, "request_key")
    return get_latest_records(matched, ["id"], RESPONSE_ORDER)


def read_current_assessments(landing: Landing, *columns: str) -> DataFrame:
    """Read the latest record for each assessment, with its id and the requested columns."""
    assessments = landing.read(feeds.ASSESSMENT_RECORDS).filter(isnotnull("id"))
    order_by = feeds.ASSESSMENT_ORDER
    return get_latest_records(
        assessments.select("id", *columns, *order_by), ["id"], order_by
    )


def read_current_unit_listings(landing: Landing) -> DataFrame:
    """Read the rows that list a discipline from each unit's latest delivery.

    The latest delivery keys are computed from two narrow columns and materialized. Spark then
    knows their size and, while they are small, can broadcast them to filter the large table
    without a shuffle.
    """
    rows = landing.read(feeds.UNIT_LISTINGS)
    latest_keys = materialize(
        rows.groupBy("fak_id").agg(F.max("fetched_at").alias("fetched_at"))
    )
    return rows.filter(isnotnull("wp_list")).join(
        latest_keys, ["fak_id", "fetched_at"], "left_semi"
    )


def current_unit_rows(landing: Landing, *paths: str) -> DataFrame:
    """Read the current unit listings and parse each discipline; `paths` defaults to all fields."""
    return add_discipline_columns(read_current_unit_listings(landing), *paths).drop(
        "wp_list", "fetched_at"
    )


def read_current_owner_pairs(landing: Landing) -> DataFrame:
    """Read the distinct non-null (`wp_id`, `unit_id`) pairs from the current unit listings."""
    pairs = current_unit_rows(landing, "id").select(
        "wp_id", col("fak_id").alias("unit_id")
    )
    return pairs.dropna().distinct()


def read_current_editor_pairs(landing: Landing) -> DataFrame:
    """Read the distinct non-null (`wp_id`, `editor_id`) pairs from the current unit listings."""
    return editor_links(current_unit_rows(landing, "editors.id")).dropna().distinct()


def read_current_descriptions(
    landing: Landing, *fields: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read the id and the requested fields of the plan descriptions in the selected exports."""
    external_ids = (
        read_listed_external_ids(landing)
        if listing is None
        else extract_external_ids(listing)
    )
    schema = prune_schema(feeds.PLAN_DESCRIPTION_SCHEMA, ["id", *fields])
    exports = select_exports(landing.read(feeds.PLAN_FILES), external_ids, schema)
    return deduplicate_keep_latest(explode_exports(exports), ["id"], FILE_ORDER)


def get_active_plans(
    external_ids: DataFrame,
    cohorts: DataFrame,
    last_finished_intake: Mapping[str, str] = LAST_FINISHED_INTAKE,
) -> DataFrame:
    """Return the `id` of the plans with an external id that belongs to an active cohort."""
    active_ids = cohorts.filter(is_active_cohort(last_finished_intake)).select(
        col("id").alias("external_id")
    )
    plans = semi_join(external_ids, active_ids, "external_id").drop("external_id")
    return plans.withColumnRenamed("plan_id", "id")


def read_log_entries(landing: Landing, *columns: Column | str) -> DataFrame:
    """Read change log rows with a non-null id: id, timestamp, entry number and `columns`."""
    change_log = landing.read(feeds.DISCIPLINE_LOG).filter(isnotnull("id"))
    return change_log.select("id", *feeds.LOG_ORDER, *columns)
