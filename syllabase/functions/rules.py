"""Curriculum business rules. All predicates are null-safe and evaluate to true or false."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from syllabase.functions.text import is_filled

# Intake years shown on the dashboard.
DASHBOARD_YEARS = (2023, 2024)

# The review state of an approved plan and the status of an approved discipline.
VERIFIED = "verified"
APPROVED = "AC"

# Required total credits for a plan, by qualification.
REQUIRED_CREDITS = {"bachelor": 240, "master": 120}

# Discipline status labels: approved, archived, in review, in rework. The default is in progress.
STATE_NAMES = {
    "AC": "одобрено",
    "AR": "архив",
    "EX": "на экспертизе",
    "RE": "на доработке",
}
DEFAULT_STATE_NAME = "в работе"

# Degree levels by years of study: master, bachelor. The default is specialist.
LEVEL_NAMES = {"2": "магистратура", "4": "бакалавриат"}
DEFAULT_LEVEL_NAME = "специалитет"

# The academic year to load, and the latest graduated intake by years of study.
ACADEMIC_YEAR = "2022/2023"
LAST_FINISHED_INTAKE = {"2": "2020", "4": "2018"}


def is_verified() -> Column:
    """Return whether a plan is approved."""
    return col("on_check").eqNullSafe(VERIFIED)


def is_approved() -> Column:
    """Return whether a discipline is approved."""
    return col("status").eqNullSafe(APPROVED)


def is_annotated() -> Column:
    """Return whether a discipline has an annotation (a non-empty description)."""
    return is_filled(col("description"))


def has_wrong_credits(required_credits: Mapping[str, int] = REQUIRED_CREDITS) -> Column:
    """Return whether a plan's credits differ from the total required for its qualification.

    Null credits and null or unknown qualifications count as a mismatch.
    """
    valid_conditions = (
        col("qualification").eqNullSafe(qualification)
        & col("laboriousness").eqNullSafe(credits)
        for qualification, credits in required_credits.items()
    )
    return ~reduce(or_, valid_conditions, lit(False))


def is_active_cohort(
    last_finished_intake: Mapping[str, str] = LAST_FINISHED_INTAKE,
) -> Column:
    """Return whether a plan's cohort is still enrolled. Periods and intakes compare as strings."""
    active_conditions = (
        (col("training_period") == period) & (col("selection_year") > intake)
        for period, intake in last_finished_intake.items()
    )
    return reduce(or_, active_conditions, lit(False)).eqNullSafe(True)


def state_name(status: Column) -> Column:
    """Map a discipline status to its label. Null and unknown codes default to in progress."""
    return _map_code_to_label(status, STATE_NAMES, DEFAULT_STATE_NAME)


def level_name(training_period: Column) -> Column:
    """Map years of study to a degree level. Null and unknown periods default to specialist."""
    return _map_code_to_label(training_period, LEVEL_NAMES, DEFAULT_LEVEL_NAME)


def _map_code_to_label(code: Column, labels: Mapping[str, str], default: str) -> Column:
    cases = [when(code == value, label) for value, label in labels.items()]
    return coalesce(*cases, lit(default))
