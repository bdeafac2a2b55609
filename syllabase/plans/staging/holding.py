"""Buffer responses in a pending table until their key is listed, so early arrivals are not lost."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from syllabase.catalog import get_pending_table
from syllabase.functions.time import load_date
from syllabase.operators.joins import lookup_join, anti_join
from syllabase.operators.keyed import union_by_name
from syllabase.operators.merge import null_safe_anti_join
from syllabase.scratch import materialize
from syllabase.sources.feeds import ResponseFeed
from syllabase.sources.warehouse import Warehouse


@contextmanager
def listed_records(
    store: Warehouse,
    feed: ResponseFeed,
    delivered: DataFrame,
    listed: DataFrame,
    on: str,
    *derived: Column,
) -> Iterator[DataFrame]:
    """Yield the incoming and pending records whose join key `on` has a match in `listed`.

    `listed` must include each listing's `fetched_at`. Unmatched records are held for later loads.
    Records are marked as released only after the `with` block succeeds, so a failure loses no data.
    """
    table = get_pending_table(feed)
    released_on = col("released_on")
    held = store.read(table)
    pending = (
        held.filter(released_on.isNull())
        .drop("released_on")
        .withColumn("waited", lit(True))
    )
    release_dates = listed.groupBy(on).agg(F.min(load_date()).alias("released_on"))
    candidates = lookup_join(union_by_name([delivered, pending]), release_dates, on)
    candidates = materialize(candidates.select("*", *derived))
    yield candidates.filter(released_on.isNotNull()).drop("released_on", "waited")

    early_arrivals = candidates.filter(
        col("waited") | released_on.isNull() | (released_on > load_date())
    )
    unreleased = anti_join(
        early_arrivals, held.filter(released_on.isNotNull()), "response_id"
    )
    changes = null_safe_anti_join(unreleased, held, ["response_id", "released_on"])
    store.append(table, changes.dropDuplicates(["response_id"]))
