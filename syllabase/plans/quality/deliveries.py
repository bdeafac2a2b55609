"""Feed quality checks for schema drift, pagination completeness and records that stop arriving."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    lit,
    map_entries,
    substring_index,
    transform_values,
)

from syllabase.functions.payload import json_type
from syllabase.functions.time import load_date
from syllabase.operators.joins import lookup_join
from syllabase.operators.keyed import union_by_name
from syllabase.operators.sequences import calendar_window
from syllabase.scratch import materialize
from syllabase.sources.feeds import PAGED_FEEDS, RESPONSE_FEEDS, UNIT_LISTINGS, Feed
from syllabase.sources.landing import Landing
from syllabase.sources.responses import (
    records,
    validate_responses,
    parse_variant_records,
)


def payload_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count records by feed, load date, top-level payload key and JSON type.

    This exposes schema drift (added keys, removed keys, type changes) before it breaks a loader.
    """
    landing = Landing(spark, source)
    parsed = union_by_name(
        parse_variant_records(landing.read(feed), feed).select(
            "*", _feed_name_column(feed)
        )
        for feed in RESPONSE_FEEDS
    )
    key_types = map_entries(
        transform_values("record", lambda _, value: json_type(value))
    )
    schemas = parsed.select(
        "feed", load_date(), "response_id", "position", key_types.alias("shape")
    )
    schema_counts = schemas.distinct().groupBy("feed", "load_date", "shape").count()
    keys = schema_counts.select("*", inline("shape").alias("payload_key", "json_type"))
    by_key = keys.groupBy("feed", "load_date", "payload_key", "json_type")
    return by_key.agg(F.sum("count").alias("records"))


def page_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile received records with the source's reported total, per feed, date and catalogue.

    A page counts as lost if it has no valid response on that load date.
    """
    landing = Landing(spark, source)
    load_keys = ["feed", "load_date", "catalogue"]
    responses = union_by_name(
        validate_responses(landing.read(feed), feed.only()).select(
            _feed_name_column(feed),
            load_date(),
            substring_index("request_key", ":", 1).alias("catalogue"),
            "request_key",
            "response_id",
            col("document.count").alias("announced"),
            array_compact("document.results.id").alias("ids"),
        )
        for feed in PAGED_FEEDS
    )
    responses = materialize(responses.distinct())
    pages = responses.groupBy(*load_keys, "request_key").agg(
        F.max("announced").alias("announced"), bool_and(isnull("ids")).alias("is_lost")
    )
    requested = pages.groupBy(load_keys).agg(
        F.max("announced").alias("announced"),
        count("*").alias("pages_requested"),
        count_if("is_lost").alias("pages_lost"),
    )
    ids = responses.select(*load_keys, explode("ids").alias("id")).groupBy(load_keys)
    received = ids.agg(
        count("*").alias("records"), count_distinct("id").alias("distinct_ids")
    )
    report = requested.join(received, load_keys, "left").fillna(
        0, ["records", "distinct_ids"]
    )
    return report.withColumn("missing", col("announced") - col("distinct_ids"))


def vanished_records(spark: SparkSession, source: str) -> DataFrame:
    """Find past keys missing from a feed's latest load; the history tables keep them current."""
    landing = Landing(spark, source)
    feed_dfs = {feed: records(landing.read(feed), feed.only()) for feed in PAGED_FEEDS}
    feed_dfs[UNIT_LISTINGS] = landing.read(UNIT_LISTINGS).withColumnRenamed(
        "fak_id", "id"
    )

    key_loads = union_by_name(
        df.select(_feed_name_column(feed), "id", load_date())
        for feed, df in feed_dfs.items()
    )
    key_stats = key_loads.distinct().groupBy("feed", "id")
    key_stats = key_stats.agg(
        F.max("load_date").alias("last_seen"), count("*").alias("loads_seen")
    )

    loads = union_by_name(
        landing.read(feed).select(_feed_name_column(feed), load_date())
        for feed in feed_dfs
    ).distinct()
    recency_rank = count("*").over(calendar_window(desc("load_date"), "feed"))
    ranked_loads = loads.select("*", recency_rank - 1).toDF(
        "feed", "last_seen", "loads_missed"
    )
    missing = lookup_join(
        key_stats,
        ranked_loads.filter("loads_missed > 0"),
        ["feed", "last_seen"],
        "inner",
    )
    return missing.select(*key_stats.columns, "loads_missed")


def _feed_name_column(feed: Feed) -> Column:
    return lit(feed.name).alias("feed")
