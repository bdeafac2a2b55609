"""Streaming staging loads. They reuse the batch merge logic, with the target table as their state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from syllabase import catalog
from syllabase.operators.joins import semi_join
from syllabase.operators.keyed import get_latest_records
from syllabase.plans.staging import histories
from syllabase.plans.staging.assessments import load_assessments
from syllabase.plans.staging.change_log import ENTRY_ORDER, extract_log_entries
from syllabase.scratch import materialize
from syllabase.sources import feeds
from syllabase.sources.landing import Landing
from syllabase.sources.responses import records
from syllabase.sources.warehouse import Warehouse
from syllabase.streaming.catch_up import catch_up


def stream_work_programs(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge newly landed plan pages into the plan history and return its versions."""
    store = Warehouse.at(spark, warehouse)
    pages_df = Landing(spark, source).stream(feeds.PLAN_PAGES, files_per_batch)
    catch_up(
        store,
        "work_programs",
        pages_df,
        lambda batch_df, _: histories.load_plans(store, batch_df),
    )
    history_df = store.read(catalog.STG_WORK_PROGRAMS.history)
    return history_df.select(
        "id", "version", *histories.plan_size_columns(), "valid_from", "is_current"
    )


def stream_unit_disciplines(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge newly landed unit rows into the unit history and return all versions, even empty ones.

    A delivery may span several batches, and its rows have no unique key. Each batch is therefore
    stored exactly once, and the affected deliveries are merged again with all their rows so far.
    """
    store = Warehouse.at(spark, warehouse)
    arrivals_table = catalog.STG_ARRIVED_UNIT_ROWS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_df = store.append(
            arrivals_table, batch_df, once_for=f"batch-{batch_id}"
        )
        affected_keys_df = materialize(
            appended_df.select("fak_id", "fetched_at").distinct()
        )
        min_fetched_at = affected_keys_df.agg(F.min("fetched_at")).scalar()
        recent_df = store.read(arrivals_table).filter(
            col("fetched_at") >= min_fetched_at
        )
        histories.load_unit_lists(
            store, semi_join(recent_df, affected_keys_df, *affected_keys_df.columns)
        )

    listings_df = Landing(spark, source).stream(feeds.UNIT_LISTINGS, files_per_batch)
    catch_up(store, "unit_disciplines", listings_df, process_batch)
    history_df = store.read(catalog.STG_UNIT_DISCIPLINES.history)
    return history_df.groupBy("fak_id", "version", "valid_from").agg(
        count("wp_list").alias("row_count"), bool_or("is_current").alias("is_current")
    )


def stream_evaluation_tools(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert newly landed assessments; late and duplicate records never overwrite newer ones."""
    store = Warehouse.at(spark, warehouse)
    assessments_df = Landing(spark, source).stream(
        feeds.ASSESSMENT_RECORDS, files_per_batch
    )
    catch_up(
        store,
        "evaluation_tools",
        assessments_df,
        lambda batch_df, _: load_assessments(store, batch_df),
    )
    return store.read(catalog.STG_EVALUATION_TOOLS)


def stream_discipline_changes(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a change log with one row per discipline and load date whose final state changed."""
    store = Warehouse.at(spark, warehouse)
    table = catalog.STG_DAILY_DISCIPLINE_CHANGES

    def process_batch(batch_df: DataFrame, _: int) -> None:
        entries_df = extract_log_entries(
            records(batch_df, feeds.PLAN_PAGES), "fetched_at"
        )
        dated_df = entries_df.withColumn("load_date", col("update_ts").cast("date"))
        latest_df = get_latest_records(
            dated_df, ["id", "load_date"], ENTRY_ORDER
        ).select("*", table.rules.digest())
        histories.merge_into_history(store, table, materialize(latest_df))

    pages_df = Landing(spark, source).stream(feeds.PLAN_PAGES, files_per_batch)
    catch_up(store, "discipline_changes", pages_df, process_batch)
    return store.read(table.history).select(
        "id", "load_date", *feeds.LOGGED_FIELDS, "update_ts"
    )
