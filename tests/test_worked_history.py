"""Test jobs against hand-computed results on synthetic data with updates, deletes and conflicts."""

import json

import pytest

from syllabase.jobs import jobs
from tests.small_university import entry, listing, make_review_response
from tests.support import (
    at,
    to_multiset,
    write_landing_tables,
    make_page,
    plan,
    make_response,
)

DAY_1, DAY_2, DAY_3, DAY_4 = (at(day).date() for day in (1, 2, 3, 4))


def course(course_id, title, institution, *codes):
    topics = [
        {"discipline_section": {"work_program": {"discipline_code": c}}} for c in codes
    ]
    base_fields = {
        "id": course_id,
        "title": title,
        "institution": {"title": institution},
    }
    return base_fields | {"topic_with_online_course": topics}


def export(
    external_id, intake_year, duration_years, credits, direction_id, direction_name
):
    cohort = {
        "edu_program_id": "p",
        "selection_year": intake_year,
        "training_period": duration_years,
    }
    direction = {"direction_id": direction_id, "direction_name": direction_name}
    base_fields = {
        "id": external_id,
        "total_intensity": credits,
        "direction_code": "01",
    }
    return f"{external_id}.json", json.dumps(
        {"result": [base_fields | cohort | direction]}
    )


def markup(wp_id, code, prerequisites, outcomes):
    prerequisites, outcomes = (
        [{"id": skill} for skill in skills] for skills in (prerequisites, outcomes)
    )
    body = {
        "id": wp_id,
        "discipline_code": code,
        "prerequisites": prerequisites,
        "outcomes": outcomes,
    }
    return make_response(wp_id, body, at(2), key=code)


def make_assessment_record(
    record_id,
    day,
    tool_id,
    name,
    wp_id,
    check_point=None,
    deadline=None,
    scores=(None, None),
):
    attributes = None, name, None, check_point, deadline, 1, *scores, None, None
    return record_id, tool_id, *attributes, wp_id, at(day)


READY, *UNFINISHED = CORE = [
    entry(1, "10", "x", "AC"),
    entry(2, "20", "", "RE"),
    entry(3, "30", "z", "AC"),
    entry(4, "040", None, None),
]
DRAFT = [entry(1, "10", None, "WK"), UNFINISHED[0], entry(6, "60", None, "AC")]
LATER_PLANS = [plan(1, [11], CORE), plan(2, [12], [*CORE, entry(5, "50", "w", "AC")])]
EDITOR = {editor_id: (editor_id, "Made", "Up") for editor_id in range(1, 6)}
OUTDATED_TOOL, *LAST_TOOLS = [
    make_assessment_record(1, 1, 1, "Quiz", 1, True, 3, (1, 10)),
    make_assessment_record(2, 1, 2, "Essay", 1, False, 5, (8, 4)),
    make_assessment_record(3, 2, 1, "Quiz", 1, True, None, (1, 20)),
    make_assessment_record(4, 2, 3, "Oral", 99),
    make_assessment_record(5, 2, None, "Loose", 1),
]

# Plan 3, unit 9 and internship 2 appear only in the first load; plan 9 is absent from plan_pages.
TABLES = {
    "plan_pages": [
        make_page(1, at(1), plan(1, [11], DRAFT), plan(3, [13], [READY])),
        make_response(2, {"count": 3, "results": LATER_PLANS}, at(2)),
        make_response(3, None, at(2), key="1:2", status=500),
    ],
    "plan_responses": [
        make_review_response(1, 1, 1, "verified", 240, (2023, "bachelor")),
        make_review_response(2, 1, 2, "verified", 100, (2023, "master")),
        make_review_response(3, 2, 1, "in_work", 240, (2023, "bachelor")),
        make_review_response(4, 3, 1, "verified", 240, (2023, "bachelor")),
        make_response(5, None, at(3), key="2", status=500),
        make_review_response(6, 1, 9, "in_work", 240, (2023, "bachelor")),
    ],
    "practice_pages": [
        make_page(
            1,
            at(1),
            {"id": 1, "title": "Lab"},
            {"id": 2, "title": "Field", "description": ""},
        ),
        make_page(2, at(2), {"id": 1, "title": "lab"}),
        make_page(3, at(3), {"id": 1, "title": "Lab", "unknown": 1}),
    ],
    "course_pages": [
        make_page(
            1,
            at(1),
            course(1, "Logic", "Open", "no. 0040", "10/20", "10"),
            course(2, "Art", "Open", "x12345678", "none"),
            course(3, "Idle", None),
        )
    ],
    "plan_files": [
        export(11, "2018", "4", "240", "10", "Arts"),
        export(12, "2021", "2", "120", "3", "Crafts"),
    ],
    "markup_responses": [
        markup(1, "10", [100], [100, 101]),
        markup(2, "20", [101, 102, 9], []),
        markup(5, "50", [], [102]),
    ],
    "unit_listings": [
        listing(1, 7, "Maths", 1, "Algebra", "10", EDITOR[1]),
        listing(1, 9, "Music", 8, "Harmony", "80", EDITOR[4]),
        listing(2, 7, "Maths", 1, "Algebra", "10", EDITOR[1], EDITOR[2]),
        listing(2, 7, "Maths", 2, "Biology", "20", EDITOR[2], EDITOR[3]),
        listing(2, 10, "Life", 2, "Biology", "20"),
        listing(2, 10, "Life", 3, "Botany", "20"),
        listing(2, 10, "Life", 4, "Zoology", "040", EDITOR[5]),
    ],
    "assessment_records": [*LAST_TOOLS, OUTDATED_TOOL, *LAST_TOOLS],
    "discipline_log": [
        (1, 1, "10", None, None, "WK", at(1)),
        (2, 1, "10", None, "x", "EX", at(1, 12)),
        *[(3, 1, "20", None, "x", "AC", at(3))] * 2,
        (4, 2, "20", None, " ", "AC", at(1, 12)),
        (5, 2, "30", None, "", "RE", at(4)),
        (6, None, "30", None, "y", "AC", at(2)),
        (7, 3, "", None, None, None, at(3)),
        (8, 4, "", None, None, "WK", at(3)),
        (9, 4, None, None, None, "EX", at(4, 12)),
    ],
}

EXPECTED = {
    "running_discipline_counts": [
        (1, 1, at(1), 1, 0, 0),
        (2, 1, at(1, 12), 3, 1, 2),
        (4, 2, at(1, 12), 3, 1, 2),
        (6, None, at(2), 4, 2, 3),
        *[
            (entry_id, wp_id, at(3), 7, 3, 4)
            for entry_id, wp_id in ((3, 1), (7, 3), (8, 4))
        ],
        (5, 2, at(4), 8, 3, 4),
        (9, 4, at(4, 12), 9, 3, 4),
    ],
    "sorted_discipline_history": [
        (1, 3, 1, "20", "AC", at(3), True),
        (2, 2, 1, "10", "EX", at(1, 12), False),
        (3, 1, 1, "10", "WK", at(1), False),
        (4, 5, 2, "30", "RE", at(4), True),
        (5, 4, 2, "20", "AC", at(1, 12), False),
        (6, 7, 3, "", None, at(3), True),
        (7, 9, 4, None, "EX", at(4, 12), True),
        (8, 8, 4, "", "WK", at(3), False),
        (9, 6, None, "30", "AC", at(2), False),
    ],
    "discipline_state_by_day": [
        (DAY_1, 2, 1, 2, 0.5, 1.0),
        (DAY_2, 2, 1, 2, 0.5, 1.0),
        (DAY_3, 4, 2, 2, 0.5, 0.5),
        (DAY_4, 4, 1, 1, 0.25, 0.25),
    ],
    "status_transitions": [
        ("WK", "EX", 2, 2, 1.0),
        ("EX", "AC", 1, 1, 1.5),
        ("AC", "RE", 1, 1, 2.5),
    ],
    "time_to_approval_by_unit": [(7, 2, 2, 1.0, 2.0), (10, 3, 1, 0.0, 0.0)],
    "discipline_identity_groups": [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)],
    "shared_code_conflicts": [("20", 2, 2, 3, 7, "7,10")],
    "editor_teams": [
        (1, 1, 3, 2),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 1, 1),
        (5, 5, 1, 1),
    ],
    "assign_surrogate_keys": [
        ("10", 1, DAY_1),
        ("80", 2, DAY_1),
        ("040", 3, DAY_2),
        ("20", 4, DAY_2),
    ],
    "plan_content_changes": [
        (1, 2, 3, "added", at(2)),
        (1, 2, 4, "added", at(2)),
        (1, 2, 6, "removed", at(2)),
    ],
    "overlapping_plans": [(1, 2, 4, 5, 0.8)],
    "vanished_records": [
        ("plan_pages", 3, DAY_1, 1, 1),
        ("unit_listings", 9, DAY_1, 1, 1),
        ("practice_pages", 2, DAY_1, 1, 2),
    ],
    "stg_practice": [
        (1, 1, "Lab", None, at(1), False),
        (1, 2, "lab", None, at(2), False),
        (1, 3, "Lab", None, at(3), True),
        (2, 1, "Field", "", at(1), True),
    ],
    "dds_online_courses": [
        (1, "Logic", "Open", 40),
        (1, "Logic", "Open", 10),
        (2, "Art", "Open", 123456),
        (2, "Art", "Open", None),
    ],
    "online_course_coverage": [("Open", 2, 1, 2, 3)],
    "page_completeness": [
        ("plan_pages", DAY_1, "1", 2, 1, 0, 2, 2, 0),
        ("plan_pages", DAY_2, "1", 3, 2, 1, 2, 2, 1),
        ("practice_pages", DAY_1, "1", 2, 1, 0, 2, 2, 0),
        ("practice_pages", DAY_2, "1", 1, 1, 0, 1, 1, 0),
        ("practice_pages", DAY_3, "1", 1, 1, 0, 1, 1, 0),
        ("course_pages", DAY_1, "1", 3, 1, 0, 3, 3, 0),
    ],
    "plan_metrics_by_load": [
        (DAY_1, 2023, 2, 2, 1, 1.0, 0.5),
        (DAY_2, 2023, 2, 1, 1, 0.5, 0.5),
        (DAY_3, 2023, 2, 2, 1, 1.0, 0.5),
    ],
    "plan_content_at_approval": [
        (1, 1, at(1), at(1), 3, 1),
        (2, 2, at(1), None, None, None),
        (4, 1, at(3), at(2), 4, 2),
    ],
    "programme_year_over_year": [("p", 2021, 2018, 4, 1, 0)],
    "dds_directions": [(1, 3, "01", "Crafts")],
    "workload_reconciliation": [
        (1, 11, 240, 240, 0, "equal"),
        (2, 12, 100, 120, -20, "different"),
    ],
    "prerequisite_gaps": [
        *[(plan_id, 1, 1, 1, "100") for plan_id in (1, 2, 3)],
        (1, 2, 3, 2, "9,102"),
        (2, 2, 3, 1, "9"),
    ],
    "plan_readiness": [
        (1, 4, 2, 2, 1, 3, 1),
        (2, 5, 3, 3, 1, 3, 1),
        (3, 1, 1, 1, 1, 1, 1),
    ],
    "editor_backlog": [
        (1, 1, 1, 0, 0, 0),
        (2, 2, 2, 1, 1, 2),
        (3, 1, 1, 1, 1, 2),
        (4, 1, 0, 0, 0, 0),
        (5, 1, 1, 1, 1, 2),
    ],
    "request_queues": [
        *[("plan_responses", key) for key in "123"],
        *[("discipline_responses", key) for key in "123456"],
        ("year_responses", "2:2022/2023"),
        ("markup_responses", "60"),
    ],
    "stg_evaluation_tools": LAST_TOOLS,
    "insert_ignore": [
        (1, 1, "Quiz", None, 3, 10, 1, at(1), 1),
        (2, 2, "Essay", None, 5, 4, 1, at(1), 0),
        (4, 3, "Oral", None, None, None, 99, at(2), 0),
        (5, None, "Loose", None, None, None, 1, at(2), 0),
    ],
    "outer_diff": [
        (DAY_2, 1, "changed", "deadline,max_score"),
        (DAY_2, 2, "dropped", None),
        (DAY_2, 3, "added", None),
    ],
    "assessment_totals": [
        (1, 1, 2, 1, 9, 24, 1, 5),
        (99, 1, 1, 0, None, None, 0, None),
    ],
    "orphan_references": [
        ("plan_without_detail", 3),
        ("detail_without_plan", 9),
        ("external_id_without_description", 13),
        ("discipline_without_unit", 5),
        ("discipline_without_plan", 8),
        ("assessment_without_discipline", 3),
    ],
}


@pytest.fixture(scope="module")
def university(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("history"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, university, concurrently, name):
    @concurrently
    def check(name):
        assert to_multiset(jobs()[name](spark, university)) == to_multiset(
            EXPECTED[name]
        )
