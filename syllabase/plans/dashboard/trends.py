"""Cumulative trends of approved and annotated disciplines.

Each discipline is counted once, in its latest state, starting from its last update. For the
point-in-time state on each day, see `analysis.log_timeline.discipline_state_by_day`. An unknown
grain returns the totals under a null interval.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    substring,
)

from syllabase.functions.reshape import unpivot_columns
from syllabase.functions.rules import is_annotated, is_approved
from syllabase.functions.time import GRAINS, interval_label
from syllabase.operators.keyed import get_latest_records
from syllabase.operators.sequences import calendar_window
from syllabase.plans.dashboard.inputs import open_inputs
from syllabase.sources.feeds import LOG_ORDER


def get_latest_approvals(log: DataFrame) -> DataFrame:
    """Return the timestamp and approval flag (`hit`) of each discipline's latest row with a status."""
    return _get_latest_flags(log.filter(isnotnull("status")), is_approved())


def get_latest_annotations(log: DataFrame) -> DataFrame:
    """Return the timestamp and annotation flag (`hit`) of each discipline's latest row."""
    return _get_latest_flags(log, is_annotated())


def compute_cumulative_share(states: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the running `total`, `hits` and `share` per `group_cols` and `time_interval`.

    Rows are pre-aggregated per interval. Running sums are computed within each month and offset by
    the prior months' totals, so a window partition spans at most one month, even at minute grain.
    """
    month = coalesce(substring("time_interval", 1, len("yyyy-MM")), lit(""))
    counts = (
        states.groupBy(*group_cols, "time_interval")
        .agg(count("*").alias("total"), count_if("hit").alias("hits"))
        .withColumn("month", month)
    )
    measures = ("total", "hits")
    monthly_totals = counts.groupBy(*group_cols, "month").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    month_window = calendar_window("month", *group_cols)
    interval_window = calendar_window("time_interval", *group_cols, "month")
    prior_totals = [
        (F.sum(name).over(month_window) - col(name)).alias(name) for name in measures
    ]
    offsets = monthly_totals.select(
        *group_cols, "month", struct(*prior_totals).alias("earlier")
    )
    running_totals = [
        (F.sum(name).over(interval_window) + col("earlier")[name]).alias(name)
        for name in measures
    ]
    trend = counts.join(offsets, [*group_cols, "month"], "left").select(
        *group_cols, "time_interval", *running_totals
    )
    return trend.withColumn("share", col("hits") / col("total"))


def approval_trend(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Return the cumulative share of approved disciplines by minute, hour, day and week."""
    states = get_latest_approvals(open_inputs(spark, source, warehouse).log())
    return _compute_trend_by_grain(states, grains).withColumnsRenamed(
        {
            "total": "total_count_disc",
            "hits": "count_ac_status",
            "share": "ac_status_share",
        }
    )


def annotation_trend(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Return the cumulative share of annotated disciplines by minute, hour, day and week."""
    states = get_latest_annotations(open_inputs(spark, source, warehouse).log())
    return _compute_trend_by_grain(states, grains).withColumnsRenamed(
        {
            "total": "total_count_annotations",
            "hits": "count_completed_annotations",
            "share": "annotation_share",
        }
    )


def _compute_trend_by_grain(states: DataFrame, grains: Sequence[str]) -> DataFrame:
    labels = {grain: interval_label(col("update_ts"), grain) for grain in grains}
    labelled_states = states.select(
        "hit", unpivot_columns(labels).alias("grain", "time_interval")
    )
    return compute_cumulative_share(labelled_states, ["grain"]).orderBy(
        "grain", "time_interval"
    )


def _get_latest_flags(log: DataFrame, condition: Column) -> DataFrame:
    flagged_log = log.filter(isnotnull("id")).select(
        "id", *LOG_ORDER, condition.alias("hit")
    )
    return (
        get_latest_records(flagged_log, ["id"], LOG_ORDER)
        .withColumnRenamed("id", "wp_id")
        .drop("entry_id")
    )
