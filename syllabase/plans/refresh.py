"""Scheduled load jobs. Each layer reads only the persisted tables of the previous layer.

Every table is overwritten or appended to in a single write and every step is idempotent, so an
interrupted job can be recovered by rerunning it. Independent steps run concurrently.
"""

from collections.abc import Callable, Collection, Container, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    zeroifnull,
)

from syllabase import catalog
from syllabase.catalog import VersionedTable
from syllabase.operators.conformance import key_profile, too_long
from syllabase.operators.keyed import compute_row_deltas, union_by_name
from syllabase.operators.sequences import calendar_window
from syllabase.plans import landed
from syllabase.plans.dashboard.shares import compute_headline_metrics
from syllabase.plans.detail.layer import DETAIL_INPUTS, build_detail
from syllabase.plans.detail.staged import WarehouseStaging
from syllabase.plans.marts.tables import MART_INPUTS, replace_mart
from syllabase.plans.quality.constraints import MAX_COLUMN_WIDTHS
from syllabase.plans.staging import (
    assessments,
    change_log,
    histories,
    markup,
    plan_exports,
    syllabi,
)
from syllabase.scratch import short_lived
from syllabase.session import meanwhile, run_concurrently
from syllabase.sources import feeds
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Table, Warehouse

# Feeds required by the marts in addition to the plan listing, which every run loads.
FEEDS_FOR_MARTS = (
    feeds.PLAN_RESPONSES,
    feeds.PLAN_FILES,
    feeds.UNIT_LISTINGS,
    feeds.DISCIPLINE_LOG,
)
FEEDS_FOR_DETAIL = (*FEEDS_FOR_MARTS, feeds.MARKUP_RESPONSES, feeds.COURSE_PAGES)
# The dashboard joins the plan mart to the discipline mart through the bridge table.
DETAIL_FOR_MARTS = {catalog.DDS_DISCIPLINE_PLANS}.union(*MART_INPUTS.values())

# Tables with multiple rows per key by design: (key columns, columns that must be constant per key).
_GROUP_KEYS = {
    catalog.STG_UNIT_DISCIPLINES.history: (
        ("fak_id", "version"),
        ("valid_from", "is_current"),
    ),
    catalog.STG_DISCIPLINE_LOG: (("entry_id",), ("id", "update_ts", "response_id")),
}


def run_nightly_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Refresh and validate all staging, detail and mart tables.

    This is the only job that needs scheduling. The other jobs build only part of the warehouse.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    with short_lived():
        load_staging(landing, store, day, feeds.ALL_FEEDS, plan_exports.load_exports)
        plans = store.read(catalog.STG_WORK_PROGRAMS.history)
        external_ids = landed.extract_external_ids(
            _history_to_listing(plans), "fetched_at"
        )
        active_plans = landed.get_active_plans(
            external_ids, store.read(catalog.STG_PLAN_DESCRIPTION)
        )
        recent_versions = (
            plans.filter(col("valid_from").cast("date") >= day) if day else plans
        )
        year_responses = landing.read(feeds.YEAR_RESPONSES, day)
        with meanwhile(
            spark, partial(syllabi.load_teaching, store, year_responses, active_plans)
        ):
            change_log.append_changes(store, recent_versions)
            _rebuild(store, catalog.DETAIL_TABLES, catalog.MARTS)
    return validate_tables(spark, store.folder)


def run_staging_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Stage internships, plans, units and courses; return key and version counts for every load."""
    tables = {
        feeds.PRACTICE_PAGES: catalog.STG_PRACTICE,
        feeds.PLAN_PAGES: catalog.STG_WORK_PROGRAMS,
        feeds.UNIT_LISTINGS: catalog.STG_UNIT_DISCIPLINES,
        feeds.COURSE_PAGES: catalog.STG_ONLINE_COURSES,
    }
    store = Warehouse.at(spark, warehouse)
    load_staging(Landing(spark, source), store, day, tables.keys())
    return _build_load_report(store, tables.values())


def run_detail_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Stage the detail layer's inputs, build the layer and return each table's row count."""
    store = Warehouse.at(spark, warehouse)
    load_staging(Landing(spark, source), store, day, FEEDS_FOR_DETAIL)
    return refresh_detail(spark, store.folder)


def run_mart_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load the marts' staging and detail inputs, refresh the marts and return their row counts."""
    store = Warehouse.at(spark, warehouse)
    load_staging(Landing(spark, source), store, day, FEEDS_FOR_MARTS)
    build_detail(WarehouseStaging(store), DETAIL_FOR_MARTS)
    return refresh_marts(spark, store.folder)


def run_warehouse_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Process landed data through all three layers and return the headline metrics per intake."""
    store = Warehouse.at(spark, warehouse)
    load_staging(Landing(spark, source), store, day, FEEDS_FOR_MARTS)
    _rebuild(store, DETAIL_FOR_MARTS, catalog.MARTS)
    return compute_headline_metrics(
        store.read(catalog.CDM_PLANS),
        store.read(catalog.DDS_DISCIPLINE_PLANS),
        store.read(catalog.CDM_DISCIPLINES),
    )


def refresh_detail(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build all detail tables from the staging tables and return their row counts."""
    store = Warehouse(spark, warehouse)
    build_detail(WarehouseStaging(store), catalog.DETAIL_TABLES)
    row_count = count("*").alias("row_count")
    return union_by_name(
        store.read(table).agg(lit(table.name).alias("table_name"), row_count)
        for table in catalog.DETAIL_TABLES
    )


def refresh_marts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rebuild the marts from the detail layer; return their row, distinct id and null id counts."""
    store = Warehouse(spark, warehouse)
    mart_dfs = run_concurrently(
        spark, *[partial(replace_mart, store, mart) for mart in catalog.MARTS]
    )
    return union_by_name(
        df.agg(
            lit(mart.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_ids"),
            count_if(isnull(df.columns[0])).alias("null_ids"),
        )
        for mart, df in zip(catalog.MARTS, mart_dfs)
    )


def refresh_downstream(
    spark: SparkSession, warehouse: str, changed: Iterable[str]
) -> DataFrame:
    """Rebuild only the detail tables and marts that depend on the `changed` staging tables.

    Returns one row per detail table and mart with a `refreshed` flag, the row count and the number
    of rows added and removed. An updated row counts as both added and removed.
    """
    store = Warehouse(spark, warehouse)
    tables_by_name = {t.name: t for t in catalog.STAGING_TABLES}
    if unknown := (names := set(changed)) - tables_by_name.keys():
        raise ValueError(f"These are not staging tables: {', '.join(sorted(unknown))}")
    changed_tables = {tables_by_name[name] for name in names}
    detail_tables = {
        table for table, inputs in DETAIL_INPUTS.items() if inputs & changed_tables
    }
    marts = {mart for mart, inputs in MART_INPUTS.items() if inputs & detail_tables}
    snapshots = {table: store.read(table) for table in detail_tables | marts}
    with short_lived():
        _rebuild(store, detail_tables, marts)

    def summarize_changes(table: Table) -> DataFrame:
        current, delta = store.read(table), col("delta")
        deltas = current.select(lit(0).alias("delta"))
        if table in snapshots:
            deltas = deltas.union(
                compute_row_deltas(snapshots[table], current).select(delta)
            )
        return deltas.agg(
            lit(table.name).alias("table_name"),
            lit(table in snapshots).alias("refreshed"),
            count_if(delta == 0).alias("row_count"),
            zeroifnull(F.sum(greatest(delta, lit(0)))).alias("rows_added"),
            zeroifnull(F.sum(greatest(-delta, lit(0)))).alias("rows_removed"),
        )

    return union_by_name(map(summarize_changes, catalog.DETAIL_TABLES + catalog.MARTS))


def mart_change_feed(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Refresh the marts for each load and append the added and removed rows to a change feed.

    `delta` is the change in a row's occurrence count, so summing it up to a date reconstructs the
    mart as of that date. Deltas are computed against the feed itself, so interrupted or repeated
    loads are safe. Late-arriving rows for an earlier `day` are recorded under the feed's latest
    date. If `day` is omitted, all loads from that date onward are processed in order.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    table = catalog.CDM_CHANGES
    watermark = store.read(table).agg(F.max("load_date")).first()[0] or date.min
    incremental_feeds = feeds.PLAN_PAGES, feeds.PLAN_RESPONSES, feeds.UNIT_LISTINGS
    load_days = (
        [day]
        if day
        else [d for d in landing.loads(*incremental_feeds) if d >= watermark]
    )
    for load_day in load_days:
        # Exports and the change log do not affect mart rows. Stage them only on the first load,
        # which needs their tables to exist, and on the last, to bring them up to date.
        feeds_to_load = (
            FEEDS_FOR_MARTS
            if load_day in (load_days[0], load_days[-1])
            else incremental_feeds
        )
        with short_lived():
            load_staging(landing, store, load_day, feeds_to_load)
            _rebuild(store, DETAIL_FOR_MARTS, catalog.MARTS)
        published = store.read(table)
        changes = union_by_name(
            compute_row_deltas(
                published.filter(col("table_name") == mart.name),
                store.read(mart),
                col("delta"),
            ).withColumn("table_name", lit(mart.name))
            for mart in catalog.MARTS
        )
        store.append(
            table, changes.withColumn("load_date", lit(max(load_day, watermark)))
        )
    return store.read(table)


def validate_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count rows, duplicate keys and overlong values for every staging, detail and mart table.

    A value is overlong if it exceeds its limit in `MAX_COLUMN_WIDTHS`. Nothing is truncated.
    """
    store = Warehouse(spark, warehouse)

    def profile_table(table: Table) -> DataFrame:
        df, (key, constant_columns) = store.read(table), _GROUP_KEYS.get(
            table, (table.key, ())
        )
        if table == catalog.STG_DISCIPLINES_BY_YEAR:
            df = df.filter(isnotnull("position"))
        stats = key_profile(
            df,
            key,
            constant_columns,
            too_long=too_long(MAX_COLUMN_WIDTHS.get(table, {})),
        )
        return stats.select(lit(table.name).alias("table_name"), "*")

    return union_by_name(
        map(
            profile_table,
            catalog.STAGING_TABLES + catalog.DETAIL_TABLES + catalog.MARTS,
        )
    )


def _rebuild(
    store: Warehouse, detail_tables: Collection[Table], marts: Iterable[Table]
) -> None:
    build_detail(WarehouseStaging(store), detail_tables)
    run_concurrently(
        store.spark, *[partial(replace_mart, store, mart) for mart in marts]
    )


def _run_steps(
    spark: SparkSession, steps: Mapping[object, Callable], wanted: Container
) -> None:
    run_concurrently(spark, *[step for feed, step in steps.items() if feed in wanted])


def load_staging(
    landing: Landing,
    store: Warehouse,
    day: date | None,
    wanted: Container,
    load_files: Callable = plan_exports.load_descriptions,
) -> None:
    """Stage the plan listing and the `wanted` feeds. Feeds filtered by the listing run after it."""

    def make_step(
        feed: feeds.Feed, loader: Callable, *lookups: DataFrame, day: date | None = day
    ) -> tuple:
        return feed, lambda: loader(store, landing.read(feed, day), *lookups)

    independent_steps = [
        make_step(feeds.PRACTICE_PAGES, histories.load_practice),
        make_step(feeds.COURSE_PAGES, histories.load_courses),
        make_step(feeds.UNIT_LISTINGS, histories.load_unit_lists),
        make_step(feeds.ASSESSMENT_RECORDS, assessments.load_assessments),
        make_step(feeds.DISCIPLINE_LOG, change_log.import_log),
    ]
    with meanwhile(
        store.spark, partial(_run_steps, store.spark, dict(independent_steps), wanted)
    ):
        plans = _history_to_listing(
            histories.load_plans(store, landing.read(feeds.PLAN_PAGES, day))
        )
        codes = landed.extract_entry_codes(plans, "fetched_at")
        dependent_steps = [
            make_step(feeds.PLAN_RESPONSES, histories.load_plan_details, plans),
            make_step(feeds.PLAN_FILES, load_files, landed.extract_external_ids(plans)),
            make_step(feeds.MARKUP_RESPONSES, markup.load_markup, codes),
            # Read all dates so that rerunning an earlier day does not restore stale syllabi.
            make_step(
                feeds.DISCIPLINE_RESPONSES, syllabi.load_syllabi, plans, day=None
            ),
        ]
        _run_steps(store.spark, dict(dependent_steps), wanted)


def _history_to_listing(plan_history: DataFrame) -> DataFrame:
    return plan_history.withColumnRenamed("valid_from", "fetched_at")


def _build_load_report(store: Warehouse, tables: Iterable[VersionedTable]) -> DataFrame:
    events = union_by_name(
        union_by_name([store.read(table.ledger), store.read(table.history)]).select(
            lit(table.history.name).alias("table_name"),
            col("valid_from").cast("date").alias("load_date"),
            col(table.rules.key).alias("key"),
            "version",
        )
        for table in tables
    )
    # A key's versions created on the same date are consecutive, so their range gives the count.
    version_count = zeroifnull(F.max("version") - F.min("version") + 1).alias("opened")
    is_new = row_number().over(calendar_window("load_date", "table_name", "key")) == 1
    key_stats = (
        events.groupBy("table_name", "load_date", "key")
        .agg(version_count)
        .withColumn("is_new", is_new)
    )
    load_stats = key_stats.groupBy("table_name", "load_date").agg(
        count("*").alias("keys_delivered"),
        count_if("is_new").alias("keys_new"),
        F.sum("opened").alias("versions_opened"),
    )
    running_total = F.sum("keys_new").over(calendar_window("load_date", "table_name"))
    return load_stats.withColumn("keys_total", running_total)
