"""Backfill a history table with late-arriving responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from syllabase.catalog import STG_ANSWERED_PLAN_DETAIL
from syllabase.operators.joins import anti_join
from syllabase.operators.sequences import Sequences
from syllabase.plans.staging.histories import merge_into_history
from syllabase.scratch import materialize
from syllabase.sources.feeds import PLAN_RESPONSES
from syllabase.sources.landing import Landing
from syllabase.sources.responses import records
from syllabase.sources.warehouse import Warehouse


def flag_late_arrivals(df: DataFrame) -> DataFrame:
    """Add `is_late`, true if another response for the id landed earlier but was fetched later."""
    arrivals = Sequences.of(df, ["id"], ["response_id"])
    with_watermark = arrivals.greatest_before(newest=col("fetched_at")).rows()
    is_late = (col("newest") > col("fetched_at")).eqNullSafe(True)
    return with_watermark.withColumn("is_late", is_late).drop("newest")


def repair_plan_details(store: Warehouse, late_records: DataFrame) -> DataFrame:
    """Merge late-arriving records into the history; return the 'added' and 'removed' versions."""
    before = store.read(STG_ANSWERED_PLAN_DETAIL.history)
    after = merge_into_history(store, STG_ANSWERED_PLAN_DETAIL, late_records)
    added = anti_join(after, before, "response_id").withColumn("change", lit("added"))
    removed = anti_join(before, after, "response_id").withColumn(
        "change", lit("removed")
    )
    return added.unionByName(removed).select(
        "response_id", "id", "valid_from", "on_check", "laboriousness", "change"
    )


def backfill_late_deliveries(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load on-time plan details, merge in the late arrivals and return the version changes."""
    store = Warehouse.at(spark, warehouse)
    incoming = records(Landing(spark, source).read(PLAN_RESPONSES), PLAN_RESPONSES)
    hashed = incoming.select("*", STG_ANSWERED_PLAN_DETAIL.rules.digest())
    flagged = materialize(
        flag_late_arrivals(materialize(hashed.dropDuplicates(["response_id"])))
    )
    merge_into_history(store, STG_ANSWERED_PLAN_DETAIL, flagged.filter("NOT is_late"))
    return repair_plan_details(store, flagged.filter("is_late"))
