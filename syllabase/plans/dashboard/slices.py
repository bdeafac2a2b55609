"""Dashboard metrics and trends broken down by six slices.

Four slices are plan attributes: programme, level, academic year and programme unit. Two are
discipline attributes: unit and editor. The bridge table propagates slices in both directions, and
each plan or discipline is counted once per slice value, regardless of how many links match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, isnotnull, lit, when

from syllabase.functions.reshape import unpivot_columns
from syllabase.functions.rules import DASHBOARD_YEARS, has_wrong_credits, is_verified
from syllabase.functions.time import WEEK, interval_label
from syllabase.operators.joins import lookup_join
from syllabase.operators.keyed import union_by_name
from syllabase.operators.reach import count_reachable_targets
from syllabase.plans.dashboard.inputs import (
    Inputs,
    RequiredFields,
    open_inputs,
    get_discipline_plan_pairs,
)
from syllabase.plans.dashboard.trends import (
    compute_cumulative_share,
    get_latest_annotations,
    get_latest_approvals,
)
from syllabase.scratch import materialize

SLICE_COLUMNS = ["slice", "slice_value"]
_REQUIRED_INPUTS = RequiredFields(
    entries=("id", "discipline_code"),
    unit_rows=("discipline_code", "editors.id"),
    old_plans=True,
)


def plan_metrics_by_slice(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    years: Sequence[int] = DASHBOARD_YEARS,
) -> DataFrame:
    """Return counts and shares of approved plans and plans with incorrect credits per slice value."""
    inputs = open_inputs(spark, source, warehouse, _REQUIRED_INPUTS)
    plan_slices = materialize(_build_plan_slices(inputs, years))
    flag_aggs = bool_or("verified").alias("verified"), bool_or("wrong").alias("wrong")
    direct_counts = (
        plan_slices.groupBy(*SLICE_COLUMNS, "app_isu_id")
        .agg(*flag_aggs)
        .withColumn("plans", lit(1))
    )

    plans = plan_slices.groupBy("app_isu_id").agg(*flag_aggs)
    plan_disciplines = lookup_join(
        get_discipline_plan_pairs(inputs), plans, "app_isu_id", "inner"
    )
    linked_counts = count_reachable_targets(
        _build_discipline_slices(inputs),
        plan_disciplines,
        "wp_id",
        "app_isu_id",
        "plans",
    )

    def count_flagged_plans(flag: str) -> Column:
        return F.sum(when(col(flag), col("plans")).otherwise(0)).alias(f"{flag}_plans")

    counts = union_by_name([direct_counts, linked_counts]).groupBy(SLICE_COLUMNS)
    counts = counts.agg(
        F.sum("plans").alias("plans"), *map(count_flagged_plans, ["verified", "wrong"])
    )
    return counts.withColumns(
        {
            "verified_share": col("verified_plans") / col("plans"),
            "wrong_share": col("wrong_plans") / col("plans"),
        }
    )


def approval_trend_by_slice(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    years: Sequence[int] = DASHBOARD_YEARS,
    grain: str = WEEK,
) -> DataFrame:
    """Return the cumulative share of approved disciplines per slice value, weekly by default."""
    inputs = open_inputs(spark, source, warehouse, _REQUIRED_INPUTS)
    trend = _compute_trend_by_slice(
        inputs, years, grain, get_latest_approvals(inputs.log())
    )
    return trend.withColumnRenamed("hits", "approved")


def annotation_trend_by_slice(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    years: Sequence[int] = DASHBOARD_YEARS,
    grain: str = WEEK,
) -> DataFrame:
    """Return the cumulative share of annotated disciplines per slice value, weekly by default."""
    inputs = open_inputs(spark, source, warehouse, _REQUIRED_INPUTS)
    trend = _compute_trend_by_slice(
        inputs, years, grain, get_latest_annotations(inputs.log())
    )
    return trend.withColumnRenamed("hits", "annotated")


def _compute_trend_by_slice(
    inputs: Inputs, years: Sequence[int], grain: str, states: DataFrame
) -> DataFrame:
    plan_slices = (
        _build_plan_slices(inputs, years)
        .select("app_isu_id", *SLICE_COLUMNS)
        .distinct()
    )
    inherited_slices = lookup_join(
        get_discipline_plan_pairs(inputs), plan_slices, "app_isu_id", "inner"
    ).drop("app_isu_id")
    memberships = inherited_slices.distinct().unionByName(
        _build_discipline_slices(inputs)
    )
    labelled_states = states.withColumn(
        "time_interval", interval_label(col("update_ts"), grain)
    )
    return compute_cumulative_share(
        lookup_join(memberships, labelled_states, "wp_id", "inner"), SLICE_COLUMNS
    )


def _build_plan_slices(inputs: Inputs, years: Sequence[int]) -> DataFrame:
    """Return the slice values of each plan row in `years`, with its `verified` and `wrong` flags."""
    plans = inputs.plans().filter(col("year").isin(*years) & isnotnull("app_isu_id"))
    faculties = inputs.faculties().select(col("id").alias("app_isu_id"), "faculty_name")
    slice_values = _explode_slices(
        programme=concat_ws("/", "app_isu_id", "year"),
        level=col("qualification"),
        academic_year=col("year"),
        programme_unit=col("faculty_name"),
    )
    flags = is_verified().alias("verified"), has_wrong_credits().alias("wrong")
    return (
        lookup_join(plans, faculties, "app_isu_id")
        .select("app_isu_id", *flags, slice_values)
        .dropna()
    )


def _build_discipline_slices(inputs: Inputs) -> DataFrame:
    unit_slice = _explode_slices(discipline_unit=col("unit_id"))
    editor_slice = _explode_slices(editor=col("editor_id"))
    units = inputs.discipline_units()
    editors = inputs.editor_links().distinct()
    return union_by_name(
        [units.select("wp_id", unit_slice), editors.select("wp_id", editor_slice)]
    ).dropna()


def _explode_slices(**slice_values: Column) -> Column:
    string_values = {name: value.cast("string") for name, value in slice_values.items()}
    return unpivot_columns(string_values).alias(*SLICE_COLUMNS)
