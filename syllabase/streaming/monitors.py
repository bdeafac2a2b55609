"""Streaming metrics for discipline review status and keyed feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from syllabase.catalog import (
    LIVE_APPROVAL_BOARD,
    LIVE_DISCIPLINE_STATES,
    LIVE_FEED_HEALTH,
    LIVE_RESPONSE_VERDICTS,
)
from syllabase.functions.rules import is_annotated
from syllabase.functions.time import HOUR, interval_label
from syllabase.operators.joins import semi_join, lookup_join, anti_join
from syllabase.operators.keyed import union_by_name
from syllabase.operators.merge import get_rows_to_upsert, upsert
from syllabase.plans import landed
from syllabase.scratch import materialize
from syllabase.sources.feeds import DISCIPLINE_LOG, KEYED_FEEDS, LOG_ORDER
from syllabase.sources.landing import Landing
from syllabase.sources.responses import TRANSPORT_REASONS, validate_responses
from syllabase.sources.warehouse import Warehouse
from syllabase.streaming.catch_up import catch_up


def stream_approval_board(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain discipline counts by unit and latest status as log entries arrive.

    A discipline counts for every unit that lists it, or under a null unit if none does. The first
    batch of each run recomputes all counts using the current owners, which also makes replays
    idempotent. Later batches apply deltas for their own disciplines only, decrementing the old
    groups and incrementing the new ones.
    """
    landing, store = Landing(spark, source), Warehouse.at(spark, warehouse)
    owners_df = materialize(landed.read_current_owner_pairs(landing)).withColumnRenamed(
        "wp_id", "id"
    )

    def build_count_deltas(states_df: DataFrame, sign: int) -> DataFrame:
        annotated_delta = (
            when(col("is_annotated"), sign).otherwise(0).alias("annotated")
        )
        joined_df = lookup_join(states_df, owners_df, "id")
        return joined_df.select(
            "unit_id", "status", lit(sign).alias("disciplines"), annotated_delta
        )

    def write_board(*count_dfs: DataFrame) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in ("disciplines", "annotated")]
        board_df = union_by_name(count_dfs).groupBy("unit_id", "status").agg(*sum_exprs)
        store.replace(LIVE_APPROVAL_BOARD, board_df.filter("disciplines > 0"))

    is_initialized = False

    def process_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal is_initialized
        previous_df = store.read(LIVE_DISCIPLINE_STATES)
        updates_df = get_rows_to_upsert(previous_df, batch_df, ["id"], LOG_ORDER)
        new_states_df = store.append(LIVE_DISCIPLINE_STATES, updates_df)
        if is_initialized:
            old_states_df = semi_join(previous_df, new_states_df, "id")
            write_board(
                store.read(LIVE_APPROVAL_BOARD),
                build_count_deltas(new_states_df, 1),
                build_count_deltas(old_states_df, -1),
            )
        else:
            write_board(build_count_deltas(store.read(LIVE_DISCIPLINE_STATES), 1))
            is_initialized = True

    entries_df = landing.stream(DISCIPLINE_LOG, files_per_batch).filter(isnotnull("id"))
    catch_up(
        store,
        "approval_board",
        entries_df.withColumn("is_annotated", is_annotated()),
        process_batch,
    )
    return store.read(LIVE_APPROVAL_BOARD)


def stream_feed_health(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of responses, failed calls and invalid bodies for each keyed feed.

    Duplicates can arrive arbitrarily late, so deduplication state is kept in a narrow, append-only
    table rather than in executor memory. Each batch recomputes only the hours it affects.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    hour_start = (
        interval_label(col("fetched_at"), HOUR)
        .cast("timestamp_ntz")
        .alias("hour_start")
    )
    validated_df = union_by_name(
        validate_responses(landing.stream(feed, files_per_batch), feed.only()).select(
            lit(feed.name).alias("feed"), hour_start, "response_id", "reason"
        )
        for feed in KEYED_FEEDS
    )
    catch_up(
        store,
        "feed_health",
        validated_df,
        lambda batch_df, _: _update_feed_health(store, batch_df),
    )
    return store.read(LIVE_FEED_HEALTH)


def _update_feed_health(store: Warehouse, batch_df: DataFrame) -> None:
    batch_df = materialize(batch_df.distinct())
    key_columns = LIVE_FEED_HEALTH.key
    is_recent = col("hour_start") >= batch_df.agg(F.min("hour_start")).scalar()
    existing_df = store.read(LIVE_RESPONSE_VERDICTS).filter(is_recent)
    new_df = store.append(
        LIVE_RESPONSE_VERDICTS, anti_join(batch_df, existing_df, "feed", "response_id")
    )

    is_transport_error = col("reason").isin(*TRANSPORT_REASONS)
    grouped_by_hour = (
        semi_join(existing_df, batch_df, *key_columns)
        .unionByName(new_df)
        .groupBy(*key_columns)
    )
    counts_df = grouped_by_hour.agg(
        count("*").alias("responses"),
        count_if(is_transport_error).alias("http_failures"),
        count_if(~is_transport_error).alias("bad_bodies"),
        (count("reason") / count("*")).alias("failure_share"),
    )
    store.replace(
        LIVE_FEED_HEALTH, upsert(store.read(LIVE_FEED_HEALTH), counts_df, key_columns)
    )
