"""Dashboard tables of plans and their editor contacts.

The approval and workload tables join plans to disciplines on *plan id = discipline id* to match
the published dashboard, even though the two id spaces are unrelated. The two contact tables
join through the plan-discipline bridge table instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from syllabase.functions.rules import DASHBOARD_YEARS, has_wrong_credits, is_verified
from syllabase.functions.text import concat_sorted
from syllabase.operators.joins import semi_join, lookup_join, salted_join
from syllabase.operators.keyed import union_by_name
from syllabase.plans.dashboard.inputs import (
    Inputs,
    RequiredFields,
    open_inputs,
    get_discipline_plan_pairs,
)
from syllabase.scratch import materialize, materialize_all

NAME_SEPARATOR = ", "
_REPORT_COLUMN_NAMES = {"qualification": "education_level", "wp_id": "edu_program_id"}
_PLAN_COLUMNS = ["year", "qualification", "wp_id"]
_EDITOR_REQUIRED_FIELDS = RequiredFields(
    entries=("id", "discipline_code"), unit_rows=("discipline_code", "editors")
)


def plan_approval_report(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Return the approval flag, unit and editors per plan and review state, ordered by year.

    Editors are joined through the discipline mart, so a discipline that is not in any plan
    contributes no editors.
    """
    inputs = open_inputs(spark, source, warehouse, _EDITOR_REQUIRED_FIELDS)
    disciplines = inputs.discipline_units().withColumn("is_known", lit(True))
    report = lookup_join(
        _plans_with_editors(inputs, "on_check"), disciplines, "wp_id"
    ).select(
        *_PLAN_COLUMNS,
        "on_check",
        col("unit_title").alias("discipline_unit"),
        col("unit_title").alias("edu_program_unit"),
        is_verified().cast("int").alias("approved"),
        when(col("is_known"), col("editor_names")).alias("editor_names"),
    )
    return _format_report(report)


def plan_workload_report(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Return the incorrect-credits flag and editors per plan and credit total, ordered by year."""
    inputs = open_inputs(
        spark, source, warehouse, RequiredFields(unit_rows=("editors",))
    )
    plans = _plans_with_editors(inputs, "laboriousness")
    wrong_credits_flag = (
        has_wrong_credits().cast("int").alias("incorrect_laboriousness")
    )
    return _format_report(
        plans.select(
            *_PLAN_COLUMNS, "laboriousness", wrong_credits_flag, "editor_names"
        )
    )


def plan_contacts_report(
    spark: SparkSession, source: str | None, warehouse: str | None = None
) -> DataFrame:
    """Return the discipline count and editor names per plan and teaching unit."""
    inputs = open_inputs(spark, source, warehouse, _EDITOR_REQUIRED_FIELDS)
    by_plan = (
        inputs.plans().filter(isnotnull("app_isu_id")).groupBy("year", "app_isu_id")
    )
    plans = materialize(
        by_plan.agg(bool_or(is_verified()).cast("int").alias("approved"))
    )

    plan_disciplines = semi_join(get_discipline_plan_pairs(inputs), plans, "app_isu_id")
    plan_disciplines, editors = materialize_all(
        lookup_join(plan_disciplines, inputs.discipline_units(), "wp_id"),
        inputs.discipline_editors().dropna(),
    )
    contacts = salted_join(plan_disciplines, editors, "wp_id").drop("wp_id").distinct()
    by_unit = union_by_name([plan_disciplines, contacts]).groupBy(
        "app_isu_id", "unit_id", "unit_title"
    )
    units = by_unit.agg(
        count("wp_id").alias("disciplines"),
        concat_sorted(col("editor_name"), NAME_SEPARATOR).alias("editor_names"),
    )
    return lookup_join(plans, units, "app_isu_id").select(
        "year",
        col("app_isu_id").alias("edu_program_id"),
        "unit_id",
        "unit_title",
        "approved",
        zeroifnull("disciplines").alias("disciplines"),
        "editor_names",
    )


def wrong_workload_contacts(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    years: Sequence[int] = DASHBOARD_YEARS,
) -> DataFrame:
    """Return one row per plan and discipline editor for plans in `years` with incorrect credits.

    `disciplines` is the number of the editor's disciplines in the plan. A plan without editors has
    one row with a null editor.
    """
    inputs = open_inputs(
        spark,
        source,
        warehouse,
        RequiredFields(entries=("id",), unit_rows=("editors",)),
    )
    wrong_credit_plans = inputs.plans().filter(
        col("year").isin(*years) & has_wrong_credits()
    )
    plan_cols = ["year", "app_isu_id", "qualification", "laboriousness"]
    plans = materialize(
        wrong_credit_plans.select(plan_cols).dropna(subset="app_isu_id").distinct()
    )
    plan_disciplines, editors = materialize_all(
        semi_join(get_discipline_plan_pairs(inputs), plans, "app_isu_id"),
        inputs.discipline_editors().dropna(),
    )
    editor_cols = ["editor_id", "editor_name"]
    contacts = (
        salted_join(plan_disciplines, editors, "wp_id")
        .groupBy("app_isu_id", *editor_cols)
        .count()
    )
    report = lookup_join(plans, contacts, "app_isu_id")
    return report.select(
        *plan_cols, *editor_cols, zeroifnull("count").alias("disciplines")
    )


def _plans_with_editors(inputs: Inputs, attribute_col: str) -> DataFrame:
    """Group duplicate plan rows and list each editor's name once per row in the group.

    Both sides are pre-aggregated before the join, and the duplicates are restored in `editor_names`.
    """
    plans = (
        inputs.plans()
        .withColumnRenamed("app_isu_id", "wp_id")
        .filter(isnotnull("wp_id"))
    )
    plan_groups = materialize(
        plans.groupBy(*_PLAN_COLUMNS, attribute_col).agg(count("*").alias("plan_rows"))
    )
    by_editor_name = semi_join(
        inputs.discipline_editors(), plan_groups, "wp_id"
    ).groupBy("wp_id", "editor_name")
    sorted_editors = sort_array(collect_list(struct("editor_name", "count"))).alias(
        "editors"
    )
    editors = by_editor_name.count().groupBy("wp_id").agg(sorted_editors)
    repeated_names = transform(
        "editors",
        lambda e: array_repeat(
            e["editor_name"], (e["count"] * col("plan_rows")).cast("int")
        ),
    )
    editor_names = array_join(flatten(repeated_names), NAME_SEPARATOR)
    return lookup_join(plan_groups, editors, "wp_id").withColumn(
        "editor_names", editor_names
    )


def _format_report(report: DataFrame) -> DataFrame:
    # Add the plan id to the sort key so one year's rows can span multiple partitions.
    return report.orderBy(asc_nulls_last("year"), "wp_id").withColumnsRenamed(
        _REPORT_COLUMN_NAMES
    )
