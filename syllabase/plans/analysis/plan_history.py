"""Track changes to plans, their content and their review status across loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    date_sub,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
)

from syllabase.functions.reshape import unpivot_columns
from syllabase.functions.rules import APPROVED, has_wrong_credits, is_verified
from syllabase.functions.time import load_date
from syllabase.operators.history import row_digest
from syllabase.operators.joins import semi_join
from syllabase.operators.keyed import get_latest_records, union_by_name
from syllabase.operators.sequences import Sequences, calendar_window
from syllabase.plans import landed
from syllabase.plans.detail.entities import plan_rows
from syllabase.scratch import materialize
from syllabase.sources.feeds import (
    DELIVERY_ORDER,
    DISCIPLINES,
    PLAN_PAGES,
    PLAN_RESPONSES,
)
from syllabase.sources.landing import Landing
from syllabase.sources.responses import records


def plan_metrics_by_load(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shares of approved plans and of wrong credits per intake, as of each load.

    A plan's state is carried forward through loads in which its fetch failed. Each state is added
    to the counts on its load date and subtracted on the date it is superseded.
    """
    landing = Landing(spark, source)
    responses_df = landing.read(PLAN_RESPONSES)
    records_df = records(responses_df, PLAN_RESPONSES).select("*", load_date())
    end_of_day_df = get_latest_records(
        records_df, ["id", "load_date"], landed.RESPONSE_ORDER
    )
    states_df = semi_join(
        end_of_day_df, landed.read_plan_records(landing), "id"
    ).withColumn("replaced", lead("load_date").over(calendar_window("load_date", "id")))
    signed_dates = unpivot_columns({1: col("load_date"), -1: col("replaced")})
    deltas_df = plan_rows(states_df, "load_date", "replaced").select(
        "*", signed_dates.alias("sign", "day")
    )

    metrics = {
        "plan_rows": lit(True),
        "verified_rows": is_verified(),
        "wrong_rows": has_wrong_credits(),
    }
    signed_sums = [
        F.sum(col("sign") * flag.cast("int")).alias(name)
        for name, flag in metrics.items()
    ]
    daily_deltas_df = (
        deltas_df.filter(isnotnull("day")).groupBy("year", "day").agg(*signed_sums)
    )

    load_dates_df = responses_df.select(load_date())
    intake_window = calendar_window("day", "year")
    last_load_date = load_dates_df.agg(F.max("load_date")).scalar()
    running_df = daily_deltas_df.withColumns(
        {
            "next_day": lead("day").over(intake_window),
            **{name: F.sum(name).over(intake_window) for name in metrics},
        }
    ).withColumn("until", coalesce(date_sub("next_day", 1), last_load_date))
    daily_metrics_df = running_df.filter("plan_rows > 0").select(
        explode(sequence("day", "until")).alias("load_date"),
        "year",
        *metrics,
        (col("verified_rows") / col("plan_rows")).alias("verified_share"),
        (col("wrong_rows") / col("plan_rows")).alias("wrong_share"),
    )
    return semi_join(daily_metrics_df, load_dates_df, "load_date")


def plan_content_at_approval(spark: SparkSession, source: str) -> DataFrame:
    """Count a plan's total and approved disciplines as of each time the plan became approved.

    Approval and listing events are unioned into one timeline per plan, and each approval takes the
    latest listing at or before it. An as-of join would first pair it with every earlier listing.
    """
    landing = Landing(spark, source)
    timeline_df = materialize(
        union_by_name([_get_listing_events(landing), _get_approval_events(landing)])
    )
    order_by = ["fetched_at", "is_approval", "response_id", "position"]
    matched_df = (
        Sequences.of(timeline_df, ["id"], order_by).previous(then=col("listing")).rows()
    )
    return matched_df.filter("is_approval").select(
        "response_id",
        col("id").alias("plan_id"),
        col("fetched_at").alias("approved_at"),
        "then.*",
    )


def plan_content_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the disciplines added or removed in each version of a plan."""
    records_df = records(Landing(spark, source).read(PLAN_PAGES), PLAN_PAGES).select(
        "id",
        *DELIVERY_ORDER,
        row_digest(*PLAN_PAGES.record.names).alias("digest"),
        landed.distinct_ids(DISCIPLINES).alias("now"),
    )
    snapshot_sequences = Sequences.of(
        materialize(records_df.distinct()), ["id"], DELIVERY_ORDER
    )
    versions_df = (
        snapshot_sequences.changes("digest")
        .numbered("version")
        .previous(before=col("now"))
        .rows()
    )
    diffs = {
        "added": array_except("now", "before"),
        "removed": array_except("before", "now"),
    }
    return versions_df.select(
        "*", unpivot_columns(diffs).alias("change", "wp_ids")
    ).select(
        col("id").alias("plan_id"),
        col("version").cast("int"),
        explode("wp_ids").alias("wp_id"),
        "change",
        col("fetched_at").alias("changed_at"),
    )


def _get_approval_events(landing: Landing) -> DataFrame:
    feed = PLAN_RESPONSES.only("on_check")
    statuses_df = records(landing.read(feed), feed).select(
        "id", *DELIVERY_ORDER, is_verified().alias("is_approval")
    )
    status_sequences = Sequences.of(
        materialize(statuses_df.distinct()), ["id"], DELIVERY_ORDER
    )
    return status_sequences.changes("is_approval").rows().filter("is_approval")


def _get_listing_events(landing: Landing) -> DataFrame:
    approved_disciplines = F.filter(
        DISCIPLINES, lambda entry: entry["status"] == APPROVED
    )
    listing_struct = struct(
        col("fetched_at").alias("listed_at"),
        array_size(landed.distinct_ids(DISCIPLINES))
        .cast("bigint")
        .alias("disciplines"),
        array_size(landed.distinct_ids(approved_disciplines))
        .cast("bigint")
        .alias("approved_disciplines"),
    )
    plans_df = landed.read_plan_records(
        landing, *landed.get_entry_field_paths("id", "status")
    )
    return plans_df.select(
        "id",
        *DELIVERY_ORDER,
        lit(False).alias("is_approval"),
        listing_struct.alias("listing"),
    ).distinct()
