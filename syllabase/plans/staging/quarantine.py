"""Quarantine invalid responses so that they are retained without failing the load."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from syllabase.catalog import get_quarantine_table
from syllabase.operators.joins import anti_join
from syllabase.operators.keyed import union_by_name
from syllabase.scratch import materialize
from syllabase.session import meanwhile, run_concurrently
from syllabase.sources.feeds import RESPONSE_FEEDS, ResponseFeed
from syllabase.sources.landing import Landing
from syllabase.sources.responses import parse_records_and_rejects, validate_responses
from syllabase.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine(store: Warehouse, feed: ResponseFeed, responses: DataFrame) -> DataFrame:
    """Quarantine invalid responses, deduplicated by `response_id`, and return the valid ones."""
    _quarantine_rejects(
        store, feed, validate_responses(responses, feed.only()).drop("document")
    )
    return anti_join(responses, store.read(get_quarantine_table(feed)), "response_id")


@contextmanager
def accepted_records(
    store: Warehouse, feed: ResponseFeed, responses: DataFrame, *derived: Column
) -> Iterator[DataFrame]:
    """Yield the records of valid responses while quarantining invalid ones in the background.

    Response bodies are read and parsed once. The records are materialized together with any
    `derived` columns.
    """
    parsed_df = materialize(
        parse_records_and_rejects(responses, feed).select("*", *derived)
    )
    with meanwhile(
        store.spark,
        partial(_quarantine_rejects, store, feed, parsed_df.select("rejected.*")),
    ):
        yield parsed_df.filter(isnotnull("id")).drop("rejected")


def log_skip_reasons(table_name: str, skipped_df: DataFrame) -> None:
    """Log the skipped row count per reason. There are few reasons, so collecting is safe."""
    if log.isEnabledFor(logging.INFO):
        counts = dict(skipped_df.groupBy("reason").count().collect())
        log.info("set aside in %s: %s", table_name, counts or "nothing")


def split_bad_responses(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Validate all landed responses, quarantine the invalid ones and return them with a reason."""
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    validation_steps = [
        partial(quarantine, store, feed, landing.read(feed)) for feed in RESPONSE_FEEDS
    ]
    run_concurrently(spark, *validation_steps)
    return union_by_name(
        store.read(get_quarantine_table(feed))
        .select(lit(feed.name).alias("feed"), "*")
        .drop("body")
        for feed in RESPONSE_FEEDS
    )


def _quarantine_rejects(
    store: Warehouse, feed: ResponseFeed, screened: DataFrame
) -> None:
    table = get_quarantine_table(feed)
    rejected_df = screened.filter(isnotnull("reason")).dropDuplicates(["response_id"])
    appended_df = store.append(
        table, anti_join(rejected_df, store.read(table), "response_id")
    )
    log_skip_reasons(table.name, appended_df)
