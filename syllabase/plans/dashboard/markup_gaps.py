"""Reports on an intake's disciplines whose markup is missing prerequisites or outcomes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from syllabase.functions.rules import APPROVED
from syllabase.operators.joins import semi_join, not_in
from syllabase.plans.dashboard.inputs import Inputs, RequiredFields, open_inputs

# Default intake year for the markup reports.
MARKUP_INTAKE = 2022

_REQUIRED_FIELDS = RequiredFields(entries=("id", "discipline_code"), old_plans=True)


def unmarked_discipline_count(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    intake: int = MARKUP_INTAKE,
) -> DataFrame:
    """Count the distinct codes of the intake's disciplines with no prerequisites or no outcomes."""
    unmarked = _get_unmarked_disciplines(
        open_inputs(spark, source, warehouse, _REQUIRED_FIELDS), intake
    )
    return unmarked.agg(count_distinct("discipline_code").alias("discipline_count"))


def markup_backlog(
    spark: SparkSession,
    source: str | None,
    warehouse: str | None = None,
    intake: int = MARKUP_INTAKE,
    excluded_status: str = APPROVED,
) -> DataFrame:
    """Return the codes whose markup needs refreshing, excluding disciplines in `excluded_status`.

    Follows SQL `NOT IN` semantics: if any entry in that status has a null id, the result is empty.
    """
    required_fields = replace(
        _REQUIRED_FIELDS, entries=(*_REQUIRED_FIELDS.entries, "status")
    )
    inputs = open_inputs(spark, source, warehouse, required_fields)
    excluded = inputs.entries().filter(col("status") == excluded_status)
    return (
        not_in(_get_unmarked_disciplines(inputs, intake), excluded, "wp_id")
        .select("discipline_code")
        .distinct()
    )


def _get_unmarked_disciplines(inputs: Inputs, intake: int) -> DataFrame:
    plans = (
        inputs.plans()
        .filter(col("year") == intake)
        .select(col("app_isu_id").alias("up_id"))
    )
    intake_links = semi_join(inputs.plan_links(), plans, "up_id")
    incomplete_markup = inputs.markup().filter(
        "prerequisites_cnt = 0 OR outcomes_cnt = 0"
    )
    return semi_join(
        incomplete_markup.select(col("id").alias("wp_id"), "discipline_code"),
        intake_links,
        "wp_id",
    )
