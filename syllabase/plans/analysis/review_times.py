"""Reports on discipline status transitions and review durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from syllabase.functions.rules import is_approved
from syllabase.functions.time import seconds_to_days, seconds_between
from syllabase.operators.joins import lookup_join
from syllabase.operators.quantiles import exact_median
from syllabase.operators.sequences import Sequences
from syllabase.plans import landed
from syllabase.scratch import materialize
from syllabase.sources.feeds import LOG_ORDER
from syllabase.sources.landing import Landing

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def finished_spells(landing: Landing) -> DataFrame:
    """Return each discipline's closed `status` intervals, with `next_status` and duration in `seconds`.

    Log rows that repeat the status do not close an interval. Null is treated as a separate status.
    """
    entries = landed.read_log_entries(landing, "status").distinct()
    status_changes = Sequences.of(entries, ["id"], LOG_ORDER).changes("status")
    intervals = status_changes.following(next=struct("status", "update_ts")).rows()
    return intervals.filter(isnotnull("next")).select(
        "id",
        "status",
        col("next.status").alias("next_status"),
        seconds_between(col("update_ts"), col("next.update_ts")).alias("seconds"),
    )


def status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, distinct disciplines and mean wait in days for each status transition."""
    by_transition = finished_spells(Landing(spark, source)).groupBy(
        col("status").alias("from_status"), col("next_status").alias("to_status")
    )
    return by_transition.agg(
        count("*").alias("transitions"),
        count_distinct("id").alias("disciplines"),
        (seconds_to_days(F.sum("seconds")) / count("*")).alias("mean_days"),
    )


def approx_status_durations(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of days spent in each status using a mergeable sketch."""
    approx_percentiles = percentile_approx(
        seconds_to_days(col("seconds")), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    by_status = finished_spells(Landing(spark, source)).groupBy("status")
    duration_stats = by_status.agg(
        count("*").alias("spells"), approx_percentiles.alias("days")
    )
    quantiles = [col("days")[index].alias(name) for index, name in enumerate(QUANTILES)]
    return duration_stats.select("status", "spells", *quantiles)


def time_to_approval_by_unit(spark: SparkSession, source: str) -> DataFrame:
    """Return each unit's median and maximum days from a discipline's first log row to first approval."""
    landing = Landing(spark, source)
    approved_at = F.min(when(is_approved(), col("update_ts")))
    days_to_approval = seconds_to_days(
        seconds_between(F.min("update_ts"), approved_at)
    ).alias("days")
    durations = (
        landed.read_log_entries(landing, "status")
        .groupBy(col("id").alias("wp_id"))
        .agg(days_to_approval)
    )

    unit_durations = materialize(
        lookup_join(
            landed.read_current_owner_pairs(landing), durations, "wp_id", "inner"
        )
    )
    unit_stats = unit_durations.groupBy("unit_id").agg(
        count("*").alias("disciplines"),
        count("days").alias("ever_approved"),
        F.max("days").alias("max_days"),
    )
    report = unit_stats.join(
        exact_median(unit_durations, "unit_id", "days", "median_days"),
        "unit_id",
        "left",
    )
    return report.select(
        "unit_id", "disciplines", "ever_approved", "median_days", "max_days"
    )
