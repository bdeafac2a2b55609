"""Data quality checks for input values and keys that violate length, type or unique constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from syllabase import catalog
from syllabase.functions.payload import prune_schema
from syllabase.functions.text import concat_sorted
from syllabase.operators.conformance import Limits, conflicting_keys, conform
from syllabase.operators.keyed import union_by_name
from syllabase.plans import landed
from syllabase.plans.detail.dimensions import DIRECTION_FIELDS
from syllabase.plans.detail.entities import ENTRY_FIELDS
from syllabase.scratch import materialize
from syllabase.sources import feeds
from syllabase.sources.landing import Landing
from syllabase.sources.plan_files import explode_exports, parse_exports
from syllabase.sources.responses import records
from syllabase.sources.unit_lists import add_discipline_columns

# The column widths and integer columns of the warehouse's relational schema, by input.
UNIT_LIMITS = Limits({"fak_title": 100})
EDITOR_LIMITS = Limits(
    {"username": 50, "first_name": 50, "last_name": 50, "email": 50, "isu_number": 6}
)
PLAN_LIMITS = Limits({"on_check": 20, "qualification": 20})
COURSE_LIMITS = Limits({"institution": 100})
EXPORT_LIMITS = Limits(
    {"direction_code": 10, "direction_name": 100, "training_period": 5},
    integers=("direction_id", "faculty_id"),
)
# The same widths, by warehouse table.
MAX_COLUMN_WIDTHS = {
    catalog.DDS_STATES: {"cop_state": 2, "state_name": 20},
    catalog.DDS_DIRECTIONS: {"direction_code": 10, "direction_name": 100},
    catalog.DDS_LEVELS: {"training_period": 5, "level_name": 20},
    catalog.DDS_EDITORS: EDITOR_LIMITS.widths,
    catalog.DDS_UNITS: {"unit_title": 100},
    catalog.DDS_PLANS: PLAN_LIMITS.widths,
    catalog.DDS_ONLINE_COURSES: COURSE_LIMITS.widths,
    catalog.CDM_PLANS: {"on_check": 20},
}

_VIOLATION_COLUMNS = ["field", "rule", "value"]


def conformance_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences of each value that fails a length or integer check, across all loads."""
    landing = Landing(spark, source)
    violation_dfs = [
        *_find_unit_violations(landing),
        _find_plan_violations(landing),
        _find_course_violations(landing),
        _find_export_violations(landing),
    ]
    violations = union_by_name(
        df.select(*_VIOLATION_COLUMNS, "count") for df in violation_dfs
    )
    return violations.groupBy(_VIOLATION_COLUMNS).agg(
        F.sum("count").alias("occurrences")
    )


def unique_key_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find editor, discipline and field-of-study keys whose current rows have conflicting values."""
    landing = Landing(spark, source)
    editors = landed.current_unit_rows(landing, "editors").select(inline("editors"))
    entries = landed.current_entries(landing, *ENTRY_FIELDS)
    descriptions = landed.read_current_descriptions(landing, *DIRECTION_FIELDS)
    checks = [
        ("editor", editors, "id", feeds.EDITOR_FIELDS),
        ("discipline", entries, "wp_id", ENTRY_FIELDS),
        (
            "direction",
            descriptions,
            "direction_code",
            ("direction_id", "direction_name"),
        ),
    ]
    return union_by_name(
        conflicting_keys(df, key, attributes).select(
            lit(entity).alias("entity"),
            col(key).cast("string").alias("key_value"),
            "variants",
            "occurrences",
        )
        for entity, df, key, attributes in checks
    )


def shared_code_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find discipline codes listed by multiple units, which makes the owning unit ambiguous."""
    key = "discipline_code"
    df = landed.current_unit_rows(Landing(spark, source), key).filter(isnotnull(key))
    listing_counts = materialize(df.groupBy(key, "fak_id", "wp_id").count())
    code_counts = listing_counts.groupBy(key).agg(
        count_distinct("wp_id").alias("disciplines"), F.sum("count").alias("listings")
    )
    owners = listing_counts.select(key, "fak_id").distinct().groupBy(key)
    owners = owners.agg(
        count("*").alias("units"),
        F.min("fak_id").alias("first_unit_id"),
        concat_sorted(col("fak_id"), ",").alias("unit_ids"),
    )
    conflicts = owners.filter("units > 1").join(code_counts, key)
    return conflicts.select(
        key, "units", "disciplines", "listings", "first_unit_id", "unit_ids"
    )


def _find_violations(df: DataFrame, limits: Limits, *dedup_keys: str) -> DataFrame:
    """Return violations with a `count` of 1 each, deduplicated per `dedup_keys` if given."""
    _, violations = conform(df, limits)
    if dedup_keys:
        violations = violations.select(*dedup_keys, *_VIOLATION_COLUMNS).distinct()
    return violations.withColumn("count", lit(1))


def _find_unit_violations(landing: Landing) -> list[DataFrame]:
    unit_rows = landing.read(feeds.UNIT_LISTINGS)
    # Most disciplines are unchanged between loads, so parse each distinct payload only once.
    disciplines = add_discipline_columns(
        unit_rows.groupBy("wp_list").count(), "editors"
    )
    _, editor_violations = conform(
        disciplines.select("count", inline("editors")), EDITOR_LIMITS
    )
    return [_find_violations(unit_rows, UNIT_LIMITS), editor_violations]


def _find_plan_violations(landing: Landing) -> DataFrame:
    feed = feeds.PLAN_RESPONSES
    entries = records(landing.read(feed), feed).select(
        "response_id",
        "on_check",
        posexplode_outer(f"{feeds.FIELDS_OF_STUDY}.qualification").alias(
            "at", "qualification"
        ),
    )
    first_entry_on_check = when(zeroifnull("at") == 0, col("on_check"))
    entries = entries.withColumn("on_check", first_entry_on_check)
    return _find_violations(entries, PLAN_LIMITS, "response_id", "at")


def _find_course_violations(landing: Landing) -> DataFrame:
    feed = feeds.COURSE_PAGES.only("institution")
    courses = records(landing.read(feed), feed)
    titles = courses.withColumn("institution", col("institution.title"))
    return _find_violations(titles, COURSE_LIMITS, "response_id", "position")


def _find_export_violations(landing: Landing) -> DataFrame:
    schema = prune_schema(
        feeds.PLAN_DESCRIPTION_SCHEMA, [*EXPORT_LIMITS.widths, *EXPORT_LIMITS.integers]
    )
    descriptions = explode_exports(
        parse_exports(landing.read(feeds.PLAN_FILES), schema)
    )
    return _find_violations(descriptions, EXPORT_LIMITS)
