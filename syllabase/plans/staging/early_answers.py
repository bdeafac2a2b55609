"""Track plan and markup responses that arrive before their key appears in the plan listing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from syllabase.catalog import get_pending_table
from syllabase.functions.time import load_date
from syllabase.operators.keyed import union_by_name
from syllabase.plans import landed
from syllabase.plans.staging.histories import load_plan_details
from syllabase.plans.staging.markup import load_markup
from syllabase.plans.staging.quarantine import accepted_records
from syllabase.session import run_concurrently
from syllabase.sources.feeds import (
    MARKUP_RESPONSES,
    PLAN_PAGES,
    PLAN_RESPONSES,
    ResponseFeed,
)
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Warehouse


def hold_unlisted_responses(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Stage plan and markup responses that match the listing and hold the rest as pending.

    The listing is read as of the end of `day`. Returns every response ever held: `released_on` is
    null while it is pending, and `in_final_table` is true if it created a plan detail version or
    is the current markup for its id.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    pages = landing.read(PLAN_PAGES).filter(load_date() <= (day or date.max))
    pruned_feed = PLAN_PAGES.only(*landed.get_entry_field_paths("discipline_code"))
    with accepted_records(store, pruned_feed, pages) as listing:
        codes = landed.extract_entry_codes(listing, "fetched_at")
        details, markup = run_concurrently(
            spark,
            lambda: load_plan_details(
                store, landing.read(PLAN_RESPONSES, day), listing
            ),
            lambda: load_markup(store, landing.read(MARKUP_RESPONSES, day), codes),
        )
    return union_by_name(
        [
            _get_held_responses(store, PLAN_RESPONSES, details),
            _get_held_responses(store, MARKUP_RESPONSES, markup),
        ]
    )


def _get_held_responses(
    store: Warehouse, feed: ResponseFeed, staged: DataFrame
) -> DataFrame:
    staged_ids = staged.select("response_id", lit(True).alias("won"))
    return (
        store.read(get_pending_table(feed))
        .join(staged_ids, "response_id", "left")
        .select(
            lit(feed.name).alias("feed"),
            "response_id",
            "request_key",
            "id",
            load_date().alias("held_on"),
            "released_on",
            isnotnull("won").alias("in_final_table"),
        )
    )
