"""SCD Type 2 staging tables: plans, internships, online courses, plan details and unit lists.

A record creates a version if it is the first for its key or differs from the previous one. Keys
that stop arriving remain current. Incremental, full and out-of-order loads give the same tables.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, isnotnull, zeroifnull

from syllabase import catalog
from syllabase.catalog import VersionedTable
from syllabase.functions.payload import to_json_column
from syllabase.operators.history import MergeResult, merge_groups, merge_records
from syllabase.plans import landed
from syllabase.plans.staging.holding import listed_records
from syllabase.plans.staging.quarantine import accepted_records
from syllabase.sources import feeds
from syllabase.sources.feeds import DISCIPLINES, FIELDS_OF_STUDY
from syllabase.sources.landing import Landing
from syllabase.sources.unit_lists import read_deliveries, add_discipline_columns
from syllabase.sources.warehouse import Warehouse


def merge_into_history(
    store: Warehouse,
    table: VersionedTable,
    batch: DataFrame,
    merge_fn: Callable[..., MergeResult] = merge_records,
) -> DataFrame:
    """Merge a batch into a versioned table and return its updated history.

    Old versions are expired and new ones inserted in a single write. The ledger is written second:
    if the job fails in between, the history is complete and a rerun adds the missing ledger rows.
    """
    batch = batch.withColumnRenamed("fetched_at", "valid_from")
    merged = merge_fn(
        store.read(table.history), store.read(table.ledger), batch, table.rules
    )
    store.append(table.history, merged.changed)
    store.append(table.ledger, merged.new_sightings)
    return store.read(table.history)


def load_plans(store: Warehouse, pages: DataFrame) -> DataFrame:
    """Merge plan pages into their history table and return it."""
    return _load_listing(store, feeds.PLAN_PAGES, catalog.STG_WORK_PROGRAMS, pages)


def load_practice(store: Warehouse, pages: DataFrame) -> DataFrame:
    """Merge internship pages into their history table and return it."""
    return _load_listing(store, feeds.PRACTICE_PAGES, catalog.STG_PRACTICE, pages)


def load_courses(store: Warehouse, pages: DataFrame) -> DataFrame:
    """Merge online course pages into their history table and return it."""
    return _load_listing(store, feeds.COURSE_PAGES, catalog.STG_ONLINE_COURSES, pages)


def load_plan_details(
    store: Warehouse, responses: DataFrame, listing: DataFrame
) -> DataFrame:
    """Merge responses for listed plans and hold the rest. Failed requests expire no versions."""
    table = catalog.STG_PLAN_DETAIL
    feed = feeds.PLAN_RESPONSES
    with (
        accepted_records(store, feed, responses) as valid_records,
        listed_records(
            store, feed, valid_records, listing, "id", table.rules.digest()
        ) as matched,
    ):
        return merge_into_history(store, table, matched)


def load_unit_lists(store: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Merge unit lists into their history table, where a null `wp_list` marks an empty list."""
    return merge_into_history(
        store, catalog.STG_UNIT_DISCIPLINES, deliveries, merge_groups
    )


def plan_size_columns() -> list[Column]:
    """Return columns for the sizes of a plan's field-of-study and discipline arrays."""
    return [
        array_size(FIELDS_OF_STUDY).alias("entry_count"),
        array_size(DISCIPLINES).alias("discipline_count"),
    ]


def stg_work_programs(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load the plan listing, tracking changes to each plan's fields of study and disciplines."""
    pages = Landing(spark, source).read(feeds.PLAN_PAGES, day)
    return load_plans(Warehouse.at(spark, warehouse), pages).select(
        "id",
        "version",
        to_json_column(FIELDS_OF_STUDY),
        to_json_column(DISCIPLINES),
        *plan_size_columns(),
        col("valid_from").alias("update_ts"),
        "valid_from",
        "is_current",
    )


def stg_practice(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load the internship listing, tracking changes to title and description."""
    pages = Landing(spark, source).read(feeds.PRACTICE_PAGES, day)
    history = load_practice(Warehouse.at(spark, warehouse), pages)
    return history.select(
        "id", "version", "title", "description", "valid_from", "is_current"
    )


def stg_online_courses(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load the online courses, tracking changes to title, institution and topics."""
    pages = Landing(spark, source).read(feeds.COURSE_PAGES, day)
    return load_courses(Warehouse.at(spark, warehouse), pages).select(
        "id",
        "version",
        "title",
        to_json_column("institution"),
        to_json_column("topic_with_online_course"),
        col("institution.title").alias("institution_title"),
        array_size("topic_with_online_course").alias("topic_count"),
        "valid_from",
        "is_current",
    )


def stg_plan_detail(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load and version the review state and credits of every plan that has ever been listed."""
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    responses = landing.read(feeds.PLAN_RESPONSES, day)
    return load_plan_details(
        store, responses, landed.read_plan_records(landing)
    ).select(
        "id",
        "version",
        "ap_isu_id",
        "on_check",
        "laboriousness",
        to_json_column(FIELDS_OF_STUDY),
        array_size(FIELDS_OF_STUDY).alias("entry_count"),
        "valid_from",
        "is_current",
    )


def stg_unit_disciplines(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load the unit lists. Any change replaces all rows of the unit with a new version.

    An empty list also gets a version number and expires the earlier rows, but returns no rows.
    """
    deliveries = Landing(spark, source).read(feeds.UNIT_LISTINGS, day)
    history = load_unit_lists(Warehouse.at(spark, warehouse), deliveries)
    return add_discipline_columns(history.filter(isnotnull("wp_list")), "id").select(
        "fak_id", "version", "fak_title", "wp_id", "wp_list", "valid_from", "is_current"
    )


def load_unit_list_files(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the unit lists from raw source JSON files; return all versions, including empty ones.

    Writes to the same history table as `stg_unit_disciplines`. All files of a delivery must be in
    `folder`. An empty list expires the unit's earlier rows.
    """
    history = load_unit_lists(
        Warehouse.at(spark, warehouse), read_deliveries(spark, folder)
    )
    versions = add_discipline_columns(history, "editors.id").groupBy(
        "fak_id", "version", "valid_from", "is_current"
    )
    editor_count = zeroifnull(F.sum(array_size("editors"))).alias("editor_count")
    return versions.agg(count("wp_list").alias("discipline_count"), editor_count)


def _load_listing(
    store: Warehouse, feed: feeds.ResponseFeed, table: VersionedTable, pages: DataFrame
) -> DataFrame:
    with accepted_records(store, feed, pages, table.rules.digest()) as valid_records:
        return merge_into_history(store, table, valid_records)
