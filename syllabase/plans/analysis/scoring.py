"""Assessment score totals and snapshot diffs between consecutive loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lead

from syllabase.functions.time import load_date
from syllabase.operators.joins import semi_join, lookup_join, diff_by_key
from syllabase.operators.keyed import get_latest_records
from syllabase.operators.sequences import calendar_window
from syllabase.plans import landed
from syllabase.scratch import materialize
from syllabase.sources.feeds import ASSESSMENT_ORDER, ASSESSMENT_RECORDS
from syllabase.sources.landing import Landing


def assessment_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate assessment counts, score bounds and inverted ranges per discipline and semester."""
    required_cols = (
        "wp_id",
        "semester",
        "check_point",
        "min_score",
        "max_score",
        "deadline",
    )
    assessments = landed.read_current_assessments(
        Landing(spark, source), *required_cols
    )
    return assessments.groupBy("wp_id", "semester").agg(
        count("*").alias("tools"),
        count_if("check_point").alias("check_points"),
        F.sum("min_score").alias("min_total"),
        F.sum("max_score").alias("max_total"),
        count_if(col("min_score") > col("max_score")).alias("inverted"),
        F.max("deadline").alias("last_deadline"),
    )


def outer_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return the assessments added, removed or changed in each load relative to the previous one."""
    raw_df = Landing(spark, source).read(ASSESSMENT_RECORDS)
    key_cols = ["load_date", "id"]
    compare_cols = [
        name for name in raw_df.columns if name not in ("id", *ASSESSMENT_ORDER)
    ]
    dated_df = raw_df.select("*", load_date())
    snapshots = materialize(
        get_latest_records(dated_df.filter(isnotnull("id")), key_cols, ASSESSMENT_ORDER)
    )

    next_load = lead("load_date").over(calendar_window("load_date"))
    load_pairs = materialize(
        dated_df.select("load_date").distinct().withColumn("next", next_load).dropna()
    )
    before = lookup_join(snapshots, load_pairs, "load_date", "inner").withColumn(
        "load_date", col("next")
    )
    after = semi_join(
        snapshots, load_pairs.select(col("next").alias("load_date")), "load_date"
    )
    return diff_by_key(before, after, key_cols, compare_cols)
