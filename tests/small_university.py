"""Two loads of synthetic university data, small enough to compute every expected result by hand."""

import json

from syllabase.sources.feeds import FIELDS_OF_STUDY
from tests.support import at, make_page, plan, make_response

APPROVED = "одобрено"
IN_REVIEW = "на экспертизе"
FIRST, SECOND = at(1).date(), at(2).date()


def entry(wp_id, code, description, status):
    return {
        "id": wp_id,
        "discipline_code": code,
        "description": description,
        "status": status,
    }


def make_review_response(response_id, day, plan_id, review_status, credits, *intakes):
    fields = [{"year": year, "qualification": degree} for year, degree in intakes]
    body = {
        "id": plan_id,
        "ap_isu_id": 10 + plan_id,
        "on_check": review_status,
        "laboriousness": credits,
    }
    return make_response(
        response_id, {**body, FIELDS_OF_STUDY: fields}, at(day), key=str(plan_id)
    )


def listing(day, unit_id, unit_title, wp_id, title, code, *editors):
    editor_records = [
        dict(zip(("id", "first_name", "last_name"), editor)) for editor in editors
    ]
    discipline = {
        "id": wp_id,
        "title": title,
        "discipline_code": code,
        "editors": editor_records,
    }
    return unit_id, unit_title, json.dumps(discipline), at(day)


def export(
    external_id, faculty_name="", faculty_id="", training_period="4", intake_year="2022"
):
    plan_fields = {
        "id": external_id,
        "faculty_name": faculty_name,
        "faculty_id": faculty_id,
    }
    cohort_fields = {"training_period": training_period, "selection_year": intake_year}
    return f"{external_id}.json", json.dumps({"result": [plan_fields | cohort_fields]})


def make_year_response(response_id, plan_id, year, *discipline_ids):
    body = {"id": plan_id, "work_programs": [{"id": wp_id} for wp_id in discipline_ids]}
    return make_response(response_id, body, at(1), key=f"{plan_id}:{year}/{year + 1}")


_ALGEBRA = entry(11, "A", "x", "AC")
_BIOLOGY = entry(21, "B", "", "AC")
_ANN = (1, "Ann", "Lee")
_BO = (2, "Bo", "Ng")
_CY = (3, None, "Cy")

# Plan 2 is listed a day after its responses arrive; plan 9 is never listed. Two units list code B.
FIRST_LOAD = {
    "plan_pages": [
        make_page(1, at(1), plan(1, [11], [_ALGEBRA, entry(21, "B", "", "EX")]))
    ],
    "plan_responses": [
        make_review_response(1, 1, 1, "verified", 240, (2023, "bachelor")),
        make_review_response(
            2, 1, 2, "in_work", 100, (2024, "master"), (2024, "master")
        ),
        make_review_response(3, 1, 9, "verified", 240, (2023, "bachelor")),
    ],
    "markup_responses": [
        make_response(1, {"id": 11}, at(1), key="A"),
        make_response(2, {"id": 31}, at(1), key="C"),
        make_response(3, {"id": 32}, at(1), key="C"),
    ],
    "year_responses": [
        make_year_response(1, 1, 2022, 11, 21),
        make_year_response(2, 1, 2023, 11),
        make_year_response(3, 2, 2022, 21, 99),
        make_year_response(4, 2, 2023, 31),
    ],
    "unit_listings": [
        listing(1, 7, "Maths", 11, "Algebra", "A", _ANN, _BO),
        listing(1, 7, "Maths", 21, "Biology", "B", _ANN),
        listing(1, 5, "Life", 22, "Botany", "B", _CY),
        listing(1, 8, "Closed", 31, "Chemistry", "C"),
    ],
    "plan_files": [export(11, "Maths", "70", "4", "2019")],
    "discipline_log": [
        (1, 11, "A", None, "x", "AC", at(1)),
        (2, 21, "B", None, "", "EX", at(4)),
        (3, 31, "C", None, " ", None, at(4)),
    ],
}
SECOND_LOAD = {
    "plan_pages": [
        make_page(
            2,
            at(2),
            plan(1, [11], [_ALGEBRA, _BIOLOGY]),
            plan(
                2,
                [12],
                [_BIOLOGY, entry(31, "C", None, None), entry(None, "B", None, "EX")],
            ),
        )
    ],
    "markup_responses": [make_response(4, {"id": 31}, at(2), key="C")],
    "unit_listings": [(8, "Closed", None, at(2))],
    "plan_files": [export(12, "Life", "none", "2", "2022")],
}
