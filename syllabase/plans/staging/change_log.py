"""The discipline change log: one entry whenever a code, title, annotation or status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, posexplode, substring

from syllabase.catalog import STG_DISCIPLINE_LOG
from syllabase.operators.joins import semi_join, anti_join
from syllabase.operators.keyed import get_latest_records
from syllabase.operators.merge import continue_numbering, null_safe_anti_join
from syllabase.plans.staging.histories import load_plans
from syllabase.scratch import materialize
from syllabase.session import run_concurrently
from syllabase.sources.feeds import (
    DISCIPLINE_LOG,
    DISCIPLINES,
    LOG_ORDER,
    LOGGED_FIELDS,
    PLAN_PAGES,
)
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Warehouse

# Maximum length of the log's code and status columns, in characters.
MAX_LOGGED_WIDTH = 20
ENTRY_ORDER = ("update_ts", "response_id", "position", "entry_position")
# Generated entry ids start here to avoid colliding with imported ids of up to 18 digits.
GENERATED_ENTRY_ID_START = 10**18


def extract_log_entries(plans: DataFrame, timestamp_column: str) -> DataFrame:
    """Return discipline entries with a non-null id in log format, plus the ENTRY_ORDER columns."""
    entries = plans.select(
        col(timestamp_column).alias("update_ts"),
        "response_id",
        "position",
        posexplode(DISCIPLINES).alias("entry_position", "entry"),
    )
    truncated = {
        name: substring(name, 1, MAX_LOGGED_WIDTH)
        for name in ("discipline_code", "status")
    }
    return (
        entries.select("entry.*", *ENTRY_ORDER)
        .filter(isnotnull("id"))
        .withColumns(truncated)
    )


def import_log(store: Warehouse, landed_log: DataFrame) -> DataFrame:
    """Append the landed log entries that have not been imported yet and return the updated log."""
    imported = store.read(STG_DISCIPLINE_LOG).filter(isnull("response_id"))
    if not imported.isEmpty():
        # Find the new ids first, so that the text columns are read only for new entries.
        new_ids = materialize(
            anti_join(landed_log.select("entry_id"), imported, "entry_id")
        )
        (min_id,) = new_ids.agg(F.min("entry_id")).first()
        landed_log = semi_join(
            landed_log.filter(col("entry_id") >= lit(min_id)), new_ids, "entry_id"
        )
    store.append(STG_DISCIPLINE_LOG, landed_log.withColumn("response_id", lit(None)))
    return store.read(STG_DISCIPLINE_LOG)


def append_changes(store: Warehouse, versions: DataFrame) -> DataFrame:
    """Append and return each discipline's latest entry if it differs from its latest log row.

    `versions` holds the plan versions since some cutoff; earlier ones must already be logged.
    """
    log_df = store.read(STG_DISCIPLINE_LOG)
    compare_columns = ["id", *LOGGED_FIELDS]
    entries = extract_log_entries(versions, "valid_from")
    latest_logged = get_latest_records(
        semi_join(log_df, entries, "id"), ["id"], LOG_ORDER
    )
    changed = null_safe_anti_join(
        get_latest_records(entries, ["id"], ENTRY_ORDER), latest_logged, compare_columns
    )
    # Skip entries already appended: one older than the latest log row would differ on every rerun.
    generated = log_df.filter(isnotnull("response_id"))
    new_entries = materialize(anti_join(changed, generated, "id", "response_id"))
    numbered = continue_numbering(
        generated, new_entries, "entry_id", ["id"], GENERATED_ENTRY_ID_START
    )
    return store.append(STG_DISCIPLINE_LOG, numbered)


def stg_discipline_changes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the plans, log their new and changed disciplines, and return the appended rows."""
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    plan_history, _ = run_concurrently(
        spark,
        lambda: load_plans(store, landing.read(PLAN_PAGES)),
        lambda: import_log(store, landing.read(DISCIPLINE_LOG)),
    )
    return append_changes(store, plan_history).select("id", *LOGGED_FIELDS, "update_ts")
