"""The five dimension tables. They are upserted, so rows missing from later loads are retained.

Each job reads from the landing folder if one is given, and from the staging tables otherwise.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    inline,
    isnotnull,
    lead,
    lit,
    zeroifnull,
)

from syllabase import catalog
from syllabase.functions.rules import level_name, state_name
from syllabase.functions.text import parse_integer
from syllabase.functions.time import load_date
from syllabase.operators.joins import lookup_join
from syllabase.operators.keyed import least
from syllabase.operators.merge import null_safe_anti_join, upsert_dimension
from syllabase.operators.sequences import calendar_window
from syllabase.plans import landed
from syllabase.plans.detail.staged import Staging, WarehouseStaging, open_staging
from syllabase.scratch import materialize
from syllabase.sources.feeds import EDITOR_FIELDS, UNIT_LISTINGS
from syllabase.sources.landing import Landing
from syllabase.sources.unit_lists import add_discipline_columns
from syllabase.sources.warehouse import Table, Warehouse

DIRECTION_FIELDS = ("direction_code", "direction_id", "direction_name")


def extract_states(entries: DataFrame) -> DataFrame:
    """Return one row per status label in the discipline entries, with its minimum status code."""
    by_name = entries.select("status").distinct().groupBy(state_name(col("status")))
    return by_name.agg(F.min("status")).toDF("state_name", "cop_state")


def deduplicate_editors(unit_rows: DataFrame, *order_by: str) -> DataFrame:
    """Keep the first row per editor id, ordered by `order_by` and then by the editor fields."""
    editors = unit_rows.select(*order_by, inline("editors")).filter(isnotnull("id"))
    return least(editors.distinct(), ["id"], [*order_by, *EDITOR_FIELDS]).drop(
        *order_by
    )


def get_unit_titles(unit_rows: DataFrame) -> DataFrame:
    """Return the minimum title for each `unit_id`."""
    by_unit = unit_rows.groupBy(col("fak_id").alias("unit_id"))
    return by_unit.agg(F.min("fak_title").alias("unit_title"))


def load_directions(staging: Staging) -> DataFrame:
    """Upsert the fields of study, keeping the first row per code by numeric id and then name."""
    direction_id = parse_integer(col("direction_id")).alias("direction_id")
    descriptions = staging.descriptions(*DIRECTION_FIELDS)
    directions = descriptions.select(direction_id, "direction_code", "direction_name")
    return _upsert_dimension(staging.store, catalog.DDS_DIRECTIONS, directions)


def load_levels(staging: Staging) -> DataFrame:
    """Upsert the degree levels, keeping each one's minimum training period (compared as text)."""
    name = level_name(col("training_period")).alias("level_name")
    levels = staging.descriptions("training_period").select("training_period", name)
    return _upsert_dimension(staging.store, catalog.DDS_LEVELS, levels)


def load_states(store: Warehouse, entries: DataFrame) -> DataFrame:
    """Upsert one status code per label; disciplines with the label's other codes get no state."""
    return _upsert_dimension(store, catalog.DDS_STATES, extract_states(entries))


def load_editors(staging: Staging) -> DataFrame:
    """Upsert the editors in the current unit rows, overwriting every field, even with nulls."""
    _advance_editors_watermark(staging.store, staging.unit_loads())
    return upsert_table(
        staging.store,
        catalog.DDS_EDITORS,
        deduplicate_editors(staging.unit_rows("editors")),
    )


def load_units(staging: Staging) -> DataFrame:
    """Upsert each unit with its minimum title and the minimum numeric faculty id for that title."""
    descriptions = staging.descriptions("faculty_id", "faculty_name")
    by_title = descriptions.groupBy(col("faculty_name").alias("unit_title"))
    faculties = by_title.agg(
        F.min(parse_integer(col("faculty_id"))).alias("faculty_id")
    )
    units = lookup_join(
        get_unit_titles(staging.unit_listings()), faculties, "unit_title"
    )
    return upsert_table(
        staging.store, catalog.DDS_UNITS, units.withColumnRenamed("unit_id", "id")
    )


def upsert_table(store: Warehouse, table: Table, batch: DataFrame) -> DataFrame:
    """Upsert the new and changed rows of a batch with unique keys, and return the table."""
    store.append(
        table,
        null_safe_anti_join(table.bind(batch), store.read(table), table.schema.names),
    )
    return store.read(table)


def dds_directions(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Upsert the fields of study by code, with stable surrogate keys."""
    return load_directions(open_staging(spark, source, warehouse))


def dds_levels(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Upsert the degree levels derived from plan training periods, with stable surrogate keys."""
    return load_levels(open_staging(spark, source, warehouse))


def dds_states(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Upsert the current plans' discipline statuses by label, with stable surrogate keys."""
    staging = open_staging(spark, source, warehouse)
    plans = staging.plans(*landed.get_entry_field_paths("id", "status"))
    return load_states(staging.store, landed.explode_discipline_entries(plans))


def dds_units(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Upsert the units that list disciplines, looking up each faculty id by unit title."""
    return load_units(open_staging(spark, source, warehouse))


def dds_editors(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Update the editors through the end of `day`, as if they were upserted after every load.

    The watermark never moves backwards: rerunning an earlier day updates the editors through the
    latest load already processed. Each editor gets the values from the last load after which they
    appeared in a current unit row. This takes a single pass: a delivery stays current until its
    unit's next load, so the delivery superseded last takes precedence.
    """
    store = Warehouse.at(spark, warehouse)
    if not source:
        return load_editors(WarehouseStaging(store))
    rows = Landing(spark, source).read(UNIT_LISTINGS)
    load_dates = rows.select(load_date()).filter(col("load_date") <= (day or date.max))
    watermark = _advance_editors_watermark(store, load_dates)
    rows = rows.filter(load_date() <= lit(watermark.first().load_date)) if day else rows
    daily_latest = rows.groupBy("fak_id", load_date()).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    next_load_date = lead("load_date").over(calendar_window("load_date", "fak_id"))
    staleness = zeroifnull(datediff(lit(date.max), next_load_date)).alias("staleness")
    daily_latest = materialize(daily_latest.select("fak_id", "fetched_at", staleness))

    # Most disciplines are unchanged between loads, so parse each distinct payload only once.
    by_payload = rows.join(daily_latest, ["fak_id", "fetched_at"]).groupBy("wp_list")
    parsed = add_discipline_columns(
        by_payload.agg(F.min("staleness").alias("staleness")), "editors"
    )
    return upsert_table(
        store, catalog.DDS_EDITORS, deduplicate_editors(parsed, "staleness")
    )


def _advance_editors_watermark(store: Warehouse, load_dates: DataFrame) -> DataFrame:
    all_dates = store.read(catalog.DDS_EDITORS_MARK).union(load_dates)
    return store.replace(
        catalog.DDS_EDITORS_MARK, all_dates.agg(F.max("load_date").alias("load_date"))
    )


def _upsert_dimension(store: Warehouse, table: Table, batch: DataFrame) -> DataFrame:
    return store.replace(table, upsert_dimension(store.read(table), batch, *table.key))
