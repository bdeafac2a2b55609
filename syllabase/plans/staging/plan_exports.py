"""Staging jobs for plan exports: plan descriptions and nested discipline blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, isnotnull, isnull, lit, struct, when

from syllabase.catalog import REJECTED_PLAN_FILES, STG_PLAN_BLOCKS, STG_PLAN_DESCRIPTION
from syllabase.functions.payload import to_json_column
from syllabase.operators.joins import anti_join
from syllabase.operators.keyed import get_latest_records, union_by_name
from syllabase.plans import landed
from syllabase.plans.staging.quarantine import log_skip_reasons
from syllabase.scratch import materialize
from syllabase.session import run_concurrently
from syllabase.sources.feeds import (
    PLAN_DESCRIPTION_SCHEMA,
    PLAN_EXPORT_SCHEMA,
    PLAN_FILES,
)
from syllabase.sources.landing import Landing
from syllabase.sources.plan_files import select_exports, explode_exports
from syllabase.sources.warehouse import Warehouse


def load_exports(store: Warehouse, files: DataFrame, listed: DataFrame) -> None:
    """Upsert plan descriptions and append exports with a new file name or content hash."""
    valid_df = _quarantine_invalid_exports(
        store, select_exports(files, listed, PLAN_EXPORT_SCHEMA)
    )
    new_df = anti_join(valid_df, store.read(STG_PLAN_BLOCKS), "file_name", "digest")
    run_concurrently(
        store.spark,
        lambda: _upsert_descriptions(store, valid_df),
        lambda: _append_blocks(store, new_df),
    )


def load_descriptions(
    store: Warehouse, files: DataFrame, listed: DataFrame
) -> DataFrame:
    """Upsert plan descriptions from the exports of the external ids in `listed`."""
    exports_df = select_exports(files, listed, PLAN_DESCRIPTION_SCHEMA)
    return _upsert_descriptions(store, _quarantine_invalid_exports(store, exports_df))


def stg_plan_description(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the description of every listed external id, preferring each plan's old export."""
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    descriptions_df = load_descriptions(
        store, landing.read(PLAN_FILES), landed.read_listed_external_ids(landing)
    )
    return descriptions_df.drop("external_id")


def stg_plan_blocks(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Append the listed plans' exports with their discipline blocks; return the appended rows."""
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    files_df = landing.read(PLAN_FILES)
    external_ids_df = landed.read_listed_external_ids(landing)
    valid_df = _quarantine_invalid_exports(
        store, select_exports(files_df, external_ids_df, PLAN_EXPORT_SCHEMA)
    )
    return _append_blocks(store, valid_df).drop("external_id", "digest")


def _upsert_descriptions(store: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert descriptions. Files have no timestamp, so incoming rows always replace existing ones.

    A description with a null id is keyed by its position in its export, which keeps reruns
    idempotent.
    """
    table = STG_PLAN_DESCRIPTION
    merge_key = struct("id", when(isnull("id"), struct(*landed.FILE_ORDER)))
    combined_df = union_by_name(
        [store.read(table), table.bind(updates_df).withColumn("is_new", lit(True))]
    )
    order_cols = ["is_new", *landed.FILE_ORDER]
    return store.replace(
        table,
        get_latest_records(
            combined_df.withColumn("identity", merge_key), ["identity"], order_cols
        ),
    )


def _append_blocks(store: Warehouse, plans_df: DataFrame) -> DataFrame:
    blocks_col = "disciplines_blocks"
    blocks_df = plans_df.withColumns(
        {blocks_col: to_json_column(blocks_col), "block_count": array_size(blocks_col)}
    )
    return store.append(STG_PLAN_BLOCKS, blocks_df)


def _quarantine_invalid_exports(store: Warehouse, exports_df: DataFrame) -> DataFrame:
    """Quarantine ids with a missing or unreadable export and return the valid exports' rows."""
    exports_df = materialize(exports_df)
    rejected_df = store.replace(
        REJECTED_PLAN_FILES, exports_df.filter(isnotnull("reason"))
    )
    log_skip_reasons(REJECTED_PLAN_FILES.name, rejected_df)
    return explode_exports(exports_df, "digest")
