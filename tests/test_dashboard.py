from datetime import datetime

import pytest

from syllabase.functions.time import DAY, WEEK
from syllabase.jobs import jobs
from syllabase.plans import refresh
from syllabase.plans.analysis.log_timeline import sorted_discipline_history
from syllabase.plans.dashboard.markup_gaps import markup_backlog
from syllabase.plans.dashboard.plan_tables import plan_workload_report
from syllabase.plans.dashboard.shares import verified_plan_share, wrong_workload_share
from syllabase.plans.dashboard.trends import annotation_trend, approval_trend
from syllabase.plans.detail.entities import dds_discipline_plans
from syllabase.sources.feeds import FIELDS_OF_STUDY
from tests.support import (
    at,
    to_multiset,
    write_landing_tables,
    make_page,
    plan,
    make_response,
)

DASHBOARD_JOBS = [
    name for name, job in jobs().items() if ".dashboard." in job.__module__
]


def detail(plan_id, on_check, credits, year, qualification):
    body = {
        "id": plan_id,
        "ap_isu_id": plan_id,
        "on_check": on_check,
        "laboriousness": credits,
    }
    return make_response(
        plan_id,
        {**body, FIELDS_OF_STUDY: [{"year": year, "qualification": qualification}]},
        at(1),
    )


@pytest.fixture(scope="module")
def warehouse(spark, rough, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    refresh.run_detail_load(spark, rough, folder)
    refresh.refresh_marts(spark, folder)
    return folder


def test_plan_shares_match_expected_values(spark, tmp_path):
    source = write_landing_tables(
        tmp_path,
        plan_pages=[make_page(1, at(1), *map(plan, range(1, 7)))],
        plan_responses=[
            detail(1, "verified", 240, 2023, "bachelor"),
            detail(2, "verified", 123, 2023, "master"),
            detail(3, "in_work", 300, 2023, "specialist"),
            detail(4, None, None, 2023, "bachelor"),
            detail(5, "in_work", 120, 2023, "master"),
            detail(6, "verified", 240, 2022, "bachelor"),
            detail(7, "verified", 240, 2024, "bachelor"),
        ],
    )
    assert to_multiset(verified_plan_share(spark, source)) == to_multiset(
        [(2023, 5, 2, 0.4), (2024, 0, 0, None)]
    )
    wrong_workload_df = wrong_workload_share(spark, source, years=[2022, 2023])
    assert to_multiset(wrong_workload_df) == to_multiset(
        [(2022, 1, 0, 0.0), (2023, 5, 3, 0.6)]
    )


def test_trends_match_expected_values(spark, tmp_path):
    changes = [
        (1, "", "EX", 29, 10),
        (1, "a", "AC", 30, 9),
        (2, None, "AC", 29, 11),
        (3, " ", "RE", 30, 9),
        (4, "b", None, 31, 8),
    ]
    log_rows = [
        (row_id, wp_id, None, None, description, status, datetime(2024, 12, day, hour))
        for row_id, (wp_id, description, status, day, hour) in enumerate(changes)
    ]
    source = write_landing_tables(tmp_path, discipline_log=log_rows)
    assert approval_trend(spark, source, grains=[WEEK, DAY, "fortnight"]).collect() == [
        ("fortnight", None, 3, 2, 2 / 3),
        (DAY, "2024-12-29", 1, 1, 1.0),
        (DAY, "2024-12-30", 3, 2, 2 / 3),
        (WEEK, "2024-52", 1, 1, 1.0),
        (WEEK, "2025-01", 3, 2, 2 / 3),
    ]
    assert annotation_trend(spark, source, grains=[WEEK]).collect() == [
        (WEEK, "2024-52", 1, 0, 0.0),
        (WEEK, "2025-01", 4, 3, 0.75),
    ]


def test_plan_with_more_external_ids_than_disciplines_is_null_padded(spark, tmp_path):
    source = write_landing_tables(
        tmp_path,
        plan_pages=[make_page(1, at(1), plan(1, [7, 8], [1]), plan(2, [], [2]))],
    )
    assert to_multiset(dds_discipline_plans(spark, source)) == to_multiset(
        [(1, 7), (1, 8), (None, 7), (None, 8)]
    )


def test_backlog_is_empty_when_excluded_entry_has_null_id(spark, tmp_path):
    entries = [
        {"id": 1, "status": "AC"},
        {"id": 2},
        {"status": "EX", "discipline_code": "c"},
    ]
    markup = [
        {"id": wp_id, "discipline_code": 10 * wp_id, "outcomes": []} for wp_id in (1, 2)
    ]
    source = write_landing_tables(
        tmp_path,
        plan_pages=[make_page(1, at(1), plan(1, [1], entries))],
        plan_responses=[detail(1, None, None, 2022, None)],
        markup_responses=[
            make_response(body["id"], body, at(1), key="c") for body in markup
        ],
    )
    assert markup_backlog(spark, source).collect() == [(20,)]
    assert markup_backlog(spark, source, excluded_status="EX").collect() == []


def test_sorted_reports_return_rows_in_order(spark, rough):
    years = [row.year for row in plan_workload_report(spark, rough).collect()]
    assert (
        years == sorted(years, key=lambda year: (year is None, year))
        and years[-1] is None
    )
    positions = [
        row.position for row in sorted_discipline_history(spark, rough).collect()
    ]
    assert positions == list(range(1, len(positions) + 1))
