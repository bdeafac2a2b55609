"""Time series reports on the discipline change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
)

from syllabase.functions.reshape import unpivot_columns
from syllabase.functions.rules import is_annotated, is_approved
from syllabase.functions.time import DAY, interval_label, iso_week, seconds_between
from syllabase.operators.joins import lookup_join
from syllabase.operators.keyed import get_latest_records
from syllabase.operators.sequences import Sequences, calendar_window
from syllabase.plans import landed
from syllabase.sources.feeds import DISCIPLINE_LOG, LOG_ORDER
from syllabase.sources.landing import Landing

# 2**14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
SKETCH_PRECISION = 14


def running_discipline_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each log entry with running counts of entries, approvals and annotations.

    Entries with the same timestamp get the same counts, so the running totals are computed over
    distinct timestamps only.
    """
    log_df = Landing(spark, source).read(DISCIPLINE_LOG)
    flags = is_approved().alias("approved"), is_annotated().alias("annotated")
    entries_df = log_df.select("entry_id", "id", "update_ts", *flags).distinct()
    timestamp_counts_df = entries_df.groupBy("update_ts").agg(
        count("*").alias("running_total"),
        count_if("approved").alias("running_approved"),
        count_if("annotated").alias("running_annotated"),
    )
    count_cols = {
        name: col(name) for name in timestamp_counts_df.columns if name != "update_ts"
    }
    running_df = (
        Sequences.of(timestamp_counts_df, [], ["update_ts"])
        .running_total(**count_cols)
        .rows()
    )
    return lookup_join(entries_df, running_df, "update_ts").select(
        "entry_id", "id", "update_ts", *count_cols
    )


def sorted_discipline_history(spark: SparkSession, source: str) -> DataFrame:
    """Sort and number the log by discipline, newest first, flagging each one's latest entry."""
    output_cols = ["entry_id", "id", "discipline_code", "status", "update_ts"]
    entries_df = (
        Landing(spark, source).read(DISCIPLINE_LOG).select(output_cols).distinct()
    )
    sort_keys = {
        "no_id": isnull("id"),
        "id": col("id"),
        "age": seconds_between(
            col("update_ts"), lit("1970-01-01").cast("timestamp_ntz")
        ),
        "countdown": bitwise_not("entry_id"),
    }
    log_sequence = Sequences.of(entries_df.withColumns(sort_keys), [], list(sort_keys))
    numbered_df = (
        log_sequence.numbered("position").previous(previous_id=col("id")).rows()
    )
    is_latest = isnotnull("id") & ~col("id").eqNullSafe(col("previous_id"))
    return numbered_df.select(
        "position", *output_cols, is_latest.alias("is_latest")
    ).orderBy("position")


def discipline_state_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Compute end-of-day approval and annotation shares for every day the log spans.

    To avoid one row per discipline per day, each discipline contributes only its deltas, which are
    then summed cumulatively by date.
    """
    metrics = {
        "disciplines": lit(True),
        "approved": is_approved(),
        "annotated": is_annotated(),
    }
    flags = [flag.cast("int").alias(name) for name, flag in metrics.items()]
    day = col("update_ts").cast("date").alias("day")
    entries_df = landed.read_log_entries(Landing(spark, source), day, *flags)
    end_of_day_df = get_latest_records(entries_df, ["id", "day"], LOG_ORDER)

    discipline_window = calendar_window("day", "id")
    global_window = calendar_window("day")
    deltas = {
        name: col(name) - lag(name, default=0).over(discipline_window)
        for name in metrics
    }
    daily_deltas_df = (
        end_of_day_df.withColumns(deltas)
        .groupBy("day")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    running_df = daily_deltas_df.withColumns(
        {
            **{name: F.sum(name).over(global_window) for name in metrics},
            "until": coalesce(date_sub(lead("day").over(global_window), 1), "day"),
        }
    )
    return running_df.select(
        explode(sequence("day", "until")).alias("day"),
        *metrics,
        (col("approved") / col("disciplines")).alias("approved_share"),
        (col("annotated") / col("disciplines")).alias("annotated_share"),
    )


def approx_changed_disciplines(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct disciplines changed per day, per week and overall.

    One HyperLogLog sketch is built per day; weekly and overall counts union the daily sketches.
    """
    log_df = landed.read_log_entries(Landing(spark, source))
    sketches_df = log_df.groupBy(col("update_ts").cast("date").alias("day")).agg(
        hll_sketch_agg("id", SKETCH_PRECISION).alias("sketch")
    )
    day = col("day")
    period_cols = ["grain", "period"]
    period_labels = {
        "day": interval_label(day, DAY),
        "week": iso_week(day),
        "all": lit("all"),
    }
    by_period = sketches_df.select(
        unpivot_columns(period_labels).alias(*period_cols), "sketch"
    ).groupBy(period_cols)
    return by_period.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("disciplines")
    )
