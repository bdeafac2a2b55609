"""Request queues: the keys that the downloader must fetch from each keyed feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from syllabase.catalog import REQUEST_QUEUES
from syllabase.functions.rules import ACADEMIC_YEAR
from syllabase.functions.text import parse_integer
from syllabase.operators.keyed import union_by_name
from syllabase.plans import landed
from syllabase.scratch import materialize
from syllabase.sources import feeds
from syllabase.sources.landing import Landing
from syllabase.sources.responses import records
from syllabase.sources.warehouse import Warehouse


def request_queues(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    academic_year: str = ACADEMIC_YEAR,
) -> DataFrame:
    """Write the request keys for each feed and return them as one DataFrame.

    Every plan and discipline ever listed is requested. Yearly teaching data is requested only for
    active cohorts, and markup only for numeric codes above the watermark (the max code fetched).
    """
    landing = Landing(spark, source)
    field_paths = [
        feeds.FIELDS_OF_STUDY,
        *landed.get_entry_field_paths("id", "discipline_code"),
    ]
    plans_df = materialize(landed.read_plan_records(landing, *field_paths))
    entries_df = landed.explode_discipline_entries(plans_df)
    cohorts_df = landed.read_current_descriptions(
        landing, *landed.COHORT_FIELDS, listing=plans_df
    )
    active_plans_df = landed.get_active_plans(
        landed.extract_external_ids(plans_df), cohorts_df
    )

    markup_feed = feeds.MARKUP_RESPONSES.only("discipline_code")
    (watermark,) = (
        records(landing.read(markup_feed), markup_feed)
        .agg(F.max("discipline_code"))
        .first()
    )
    numeric_code = parse_integer(col("discipline_code"))
    new_codes_df = entries_df.filter(
        numeric_code.isNotNull() if watermark is None else numeric_code > watermark
    )

    queues = [
        _build_request_queue(feeds.PLAN_RESPONSES, plans_df, col("id")),
        _build_request_queue(feeds.DISCIPLINE_RESPONSES, entries_df, col("wp_id")),
        _build_request_queue(
            feeds.YEAR_RESPONSES,
            active_plans_df,
            concat_ws(":", "id", lit(academic_year)),
        ),
        _build_request_queue(
            feeds.MARKUP_RESPONSES, new_codes_df, col("discipline_code")
        ),
    ]
    return Warehouse.at(spark, warehouse).replace(
        REQUEST_QUEUES, union_by_name(queues).dropna().distinct()
    )


def _build_request_queue(
    feed: feeds.ResponseFeed, df: DataFrame, key: Column
) -> DataFrame:
    return df.select(
        lit(feed.name).alias("feed"), key.cast("string").alias("request_key")
    )
