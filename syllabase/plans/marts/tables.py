"""The three data marts: plans, disciplines, and disciplines with their editors.

Marts are built only from stored detail tables. If a job is given a landing folder, it first
refreshes those tables from it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from syllabase import catalog
from syllabase.functions.text import full_name
from syllabase.functions.time import load_date
from syllabase.operators.conformance import key_profile
from syllabase.operators.joins import semi_join, lookup_join, anti_join
from syllabase.operators.keyed import any_null, get_latest_records, union_by_name
from syllabase.operators.merge import enforce_unique_key
from syllabase.plans import landed
from syllabase.plans.detail import entities
from syllabase.plans.detail.layer import build_detail
from syllabase.plans.detail.staged import open_staging
from syllabase.scratch import materialize
from syllabase.sources.feeds import FIELDS_OF_STUDY, PLAN_RESPONSES
from syllabase.sources.landing import Landing
from syllabase.sources.responses import records
from syllabase.sources.warehouse import Table, Warehouse

OWNER_ORDER = ("unit_id", "discipline_code", "wp_title")

MART_INPUTS = {
    catalog.CDM_PLANS: {catalog.DDS_PLANS},
    catalog.CDM_DISCIPLINES: {
        catalog.DDS_DISCIPLINES,
        catalog.DDS_STATES,
        catalog.DDS_UNITS,
    },
    catalog.CDM_DISCIPLINE_EDITORS: {
        catalog.DDS_DISCIPLINE_EDITORS,
        catalog.DDS_EDITORS,
    },
}


def build_discipline_mart(disciplines: DataFrame, unit_titles: DataFrame) -> DataFrame:
    """Keep each discipline's row with the lowest unit id, with its unit title and status label."""
    labeled = disciplines.select(
        "wp_id", *OWNER_ORDER, col("state_name").alias("wp_status")
    )
    deduplicated = enforce_unique_key(labeled, ["wp_id"], [*OWNER_ORDER, "wp_status"])
    return catalog.CDM_DISCIPLINES.bind(
        lookup_join(deduplicated, unit_titles, "unit_id")
    )


def build_editor_mart(links: DataFrame, editors: DataFrame) -> DataFrame:
    """Deduplicate discipline-editor pairs and add the editor's name (a single space if unknown)."""
    pairs = enforce_unique_key(links, catalog.CDM_DISCIPLINE_EDITORS.key)
    joined = lookup_join(
        pairs, editors.withColumnRenamed("id", "editor_id"), "editor_id"
    )
    editor_name = full_name(col("first_name"), col("last_name"))
    return joined.select("wp_id", "editor_id", editor_name.alias("editor_name"))


def replace_mart(store: Warehouse, mart: Table) -> DataFrame:
    """Overwrite a mart from the stored detail layer. Duplicate keys raise before the write."""
    read_table = store.read_built
    match mart:
        case catalog.CDM_DISCIPLINES:
            units = read_table(catalog.DDS_UNITS).select(
                col("id").alias("unit_id"), "unit_title"
            )
            rows = build_discipline_mart(read_table(catalog.DDS_DISCIPLINES), units)
        case catalog.CDM_DISCIPLINE_EDITORS:
            rows = build_editor_mart(
                read_table(catalog.DDS_DISCIPLINE_EDITORS),
                read_table(catalog.DDS_EDITORS),
            )
        case _:
            rows = read_table(catalog.DDS_PLANS)
    if mart.key:
        rows = materialize(rows)
        if key_profile(rows, mart.key).first().repeated_keys:
            raise ValueError(
                f"{mart.name} would repeat a value of its unique key {mart.key}"
            )
    return store.replace(mart, rows)


def build_mart(
    mart: Table, spark: SparkSession, source: str | None, warehouse: str | None
) -> DataFrame:
    """Overwrite a mart, first refreshing its detail tables if `source` is given."""
    staging = open_staging(spark, source, warehouse)
    if source:
        build_detail(staging, MART_INPUTS[mart])
    return replace_mart(staging.store, mart)


def cdm_plans(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the plan mart: review state and credits per plan and field of study."""
    return build_mart(catalog.CDM_PLANS, spark, source, warehouse)


def cdm_disciplines(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the discipline mart: one row per discipline, with its unit and status label."""
    return build_mart(catalog.CDM_DISCIPLINES, spark, source, warehouse)


def cdm_discipline_editors(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the mart of disciplines and their editors' full names."""
    return build_mart(catalog.CDM_DISCIPLINE_EDITORS, spark, source, warehouse)


def cdm_plans_incremental(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load the append-only plan mart, taking each (external id, year) key from its earliest load.

    Duplicate keys within a load are all kept. A row with a null external id or year never matches,
    so every load appends it again. Rerunning a load appends only its late-arriving rows: a row is
    identified by its load date, plan id and position among the plan's entries. Existing rows are
    never updated.
    """
    store = Warehouse.at(spark, warehouse)
    table = catalog.CDM_PLANS_INCREMENTAL
    details = records(Landing(spark, source).read(PLAN_RESPONSES, day), PLAN_RESPONSES)
    daily_latest = get_latest_records(
        details.select("*", load_date()), ["id", "load_date"], landed.RESPONSE_ORDER
    )
    indexed_entries = transform(
        FIELDS_OF_STUDY, lambda entry, i: entry.withField("position", i + 1)
    )
    daily_latest = daily_latest.withColumns(
        {FIELDS_OF_STUDY: indexed_entries, "plan_id": col("id")}
    )
    incoming = materialize(entities.plan_rows(daily_latest, "load_date", "plan_id"))

    key = ["app_isu_id", "year"]
    existing = store.read(table)
    first_loads = (
        union_by_name([incoming, existing])
        .groupBy(key)
        .agg(F.min("load_date").alias("load_date"))
    )
    candidates = semi_join(incoming, first_loads, *key, "load_date").union(
        incoming.filter(any_null(key))
    )
    store.append(table, anti_join(candidates, existing, *table.key))
    return store.read(table).drop("plan_id", "position")
