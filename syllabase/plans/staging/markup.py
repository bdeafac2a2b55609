"""Staging jobs for markup: the prerequisite and outcome skills of each discipline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, isnotnull

from syllabase.catalog import STG_MARKUP, STG_MARKUP_MARKS
from syllabase.functions.payload import to_json_column
from syllabase.functions.time import load_date
from syllabase.operators.joins import semi_join, lookup_join
from syllabase.operators.sequences import calendar_window
from syllabase.plans import landed
from syllabase.plans.staging.holding import listed_records
from syllabase.plans.staging.quarantine import accepted_records
from syllabase.scratch import materialize
from syllabase.sources.feeds import MARKUP_RESPONSES
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Warehouse


def load_markup(
    store: Warehouse, responses: DataFrame, listed_codes: DataFrame
) -> DataFrame:
    """Upsert markup whose `request_key` is in `listed_codes` and defer unmatched records."""
    feed = MARKUP_RESPONSES
    with (
        accepted_records(store, feed, responses) as valid_df,
        listed_records(
            store, feed, valid_df, listed_codes, "request_key"
        ) as matched_df,
    ):
        return _upsert_markup(store, matched_df)


def stg_markup(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load markup for every discipline code listed in a plan, keeping the latest response."""
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    markup_df = load_markup(
        store, landing.read(MARKUP_RESPONSES, day), landed.read_listed_codes(landing)
    )
    skill_cols = to_json_column("prerequisites"), to_json_column("outcomes")
    return markup_df.select("id", "title", "discipline_code", *skill_cols, "fetched_at")


def stg_markup_incremental(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Incrementally load markup for codes above the watermark (the max code of earlier loads).

    Codes are compared numerically. The first load has no watermark and includes every code. A load
    always includes its max code if that exceeds the watermark, so watermarks depend only on the
    per-load max codes and any number of loads can be backfilled in one pass.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    responses = landing.read(MARKUP_RESPONSES, day)
    with accepted_records(store, MARKUP_RESPONSES, responses) as valid_df:
        with_code_df = valid_df.filter(isnotnull("discipline_code")).select(
            "*", load_date()
        )
        candidates_df = materialize(
            semi_join(with_code_df, landed.read_listed_codes(landing), "request_key")
        )
    watermarks_df = _advance_watermarks(store, candidates_df)
    new_df = lookup_join(candidates_df, watermarks_df, "load_date").filter(
        "mark IS NULL OR discipline_code > mark"
    )
    return lookup_join(
        _upsert_markup(store, new_df).select("*", load_date()),
        watermarks_df,
        "load_date",
    ).select(
        "id",
        "discipline_code",
        "title",
        array_size("prerequisites").alias("prerequisites_cnt"),
        array_size("outcomes").alias("outcomes_cnt"),
        "load_date",
        "mark",
    )


def _upsert_markup(store: Warehouse, updates_df: DataFrame) -> DataFrame:
    return store.upsert_newest(STG_MARKUP, updates_df, landed.RESPONSE_ORDER)


def _advance_watermarks(store: Warehouse, candidates_df: DataFrame) -> DataFrame:
    """Persist each load's max code and return the watermark (`mark`) for each `load_date`."""
    codes_df = candidates_df.select(
        "load_date", col("discipline_code").alias("top_code")
    )
    by_load = store.read(STG_MARKUP_MARKS).unionByName(codes_df).groupBy("load_date")
    max_codes_df = store.replace(
        STG_MARKUP_MARKS, by_load.agg(F.max("top_code").alias("top_code"))
    )
    prior_loads_window = calendar_window("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return max_codes_df.select(
        "load_date", F.max("top_code").over(prior_loads_window).alias("mark")
    )
