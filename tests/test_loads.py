"""Check that incremental, repeated, out-of-order and resumed loads match a single full load."""

import json

import pytest

from syllabase import catalog
from syllabase.jobs import jobs
from syllabase.plans import refresh
from syllabase.plans.detail import dimensions
from syllabase.plans.detail.staged import LandingStaging
from syllabase.plans.staging.change_log import (
    GENERATED_ENTRY_ID_START,
    stg_discipline_changes,
)
from syllabase.plans.staging.markup import stg_markup_incremental
from syllabase.plans.staging.syllabi import stg_disciplines_by_year
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Warehouse
from tests.rough_input import DAYS, generate_dirty_tables
from tests.support import (
    at,
    to_multiset,
    get_expected_rows,
    write_landing_tables,
    make_page,
    plan,
    make_response,
)

ORDER_DEPENDENT_JOBS = [
    "stg_markup_incremental",
    "stg_disciplines_by_year",
    "insert_ignore",
    "cdm_plans_incremental",
    "assign_surrogate_keys",
    "run_staging_load",
]
ORDER_INDEPENDENT_JOBS = [
    "stg_work_programs",
    "stg_unit_disciplines",
    "stg_plan_detail",
    "stg_evaluation_tools",
    "stg_markup",
]
UNDATED_JOBS = [
    "stg_plan_description",
    "stg_discipline_detail",
    "split_bad_responses",
    "dds_directions",
    "dds_levels",
    "dds_editors",
    "dds_units",
    "dds_markup",
    "dds_disciplines",
    "cdm_plans",
]


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS + ORDER_INDEPENDENT_JOBS)
def test_incremental_load_with_rerun_matches_full_load(
    spark, rough, concurrently, name
):
    @concurrently
    def check(name):
        days = (
            DAYS
            if name in ORDER_DEPENDENT_JOBS
            else [DAYS[0], DAYS[3], DAYS[1], DAYS[2]]
        )
        warehouse_dir = Warehouse.at(spark, None).folder
        for day in [*days[:2], days[0], *days[2:]]:
            result_df = jobs()[name](spark, rough, warehouse_dir, day)
        assert to_multiset(result_df) == get_expected_rows(name, rough)


def test_rerunning_past_nightly_load_is_idempotent(spark, rough, store):
    def snapshot_tables():
        tables = {*catalog.STAGING_TABLES, *catalog.DETAIL_TABLES, *catalog.MARTS}
        return {
            t.name: to_multiset(store.read(t).selectExpr("to_json(struct(*))"))
            for t in tables
        }

    refresh.run_nightly_load(spark, rough, store.folder)
    before = snapshot_tables()
    refresh.run_nightly_load(spark, rough, store.folder, DAYS[1])
    assert snapshot_tables() == before


def test_single_pass_editors_load_matches_incremental_upserts(
    spark, rough, store, tmp_path
):
    rows = generate_dirty_tables(seed=1)["unit_listings"]
    for day in DAYS:
        source = write_landing_tables(
            tmp_path / "landing", unit_listings=[r for r in rows if r[3].date() == day]
        )
        stored_df = dimensions.load_editors(
            LandingStaging(store, Landing(spark, source))
        )
        assert to_multiset(stored_df) == to_multiset(
            dimensions.dds_editors(spark, rough, day=day)
        )


def test_state_surrogate_keys_are_stable_across_loads(spark, store, tmp_path):
    def load_states(day, *statuses):
        plan_payload = plan(1, disciplines=[{"status": status} for status in statuses])
        source = write_landing_tables(
            tmp_path / "landing", plan_pages=[make_page(day, at(day), plan_payload)]
        )
        return to_multiset(dimensions.dds_states(spark, source, store.folder))

    assert load_states(1, "AC", "WK", None) == to_multiset(
        [(1, "WK", "в работе"), (2, "AC", "одобрено")]
    )
    assert load_states(2, "AR", "ZZ") == to_multiset(
        [(1, "ZZ", "в работе"), (2, "AC", "одобрено"), (3, "AR", "архив")]
    )


def test_high_watermark_compares_codes_numerically(spark, tmp_path):
    day_code_pairs = [(1, 9), (2, 10), (2, 8), (3, 9), (3, 10), (4, 100)]
    plan_payload = plan(
        1, disciplines=[{"discipline_code": str(code)} for _, code in day_code_pairs]
    )
    source = write_landing_tables(
        tmp_path,
        plan_pages=[make_page(1, at(1), plan_payload)],
        markup_responses=[
            make_response(
                response_id,
                {"id": code, "discipline_code": code},
                at(day),
                key=str(code),
            )
            for response_id, (day, code) in enumerate(day_code_pairs)
        ],
    )
    assert to_multiset(
        stg_markup_incremental(spark, source), "id", "load_date", "mark"
    ) == to_multiset(
        [(9, at(1).date(), None), (10, at(2).date(), 9), (100, at(4).date(), 10)]
    )


def test_change_log_records_reverted_title_but_not_rerun(spark, store, tmp_path):
    # Discipline 6 has a log row that is newer than every page.
    write_landing_tables(
        tmp_path / "landing", discipline_log=[(40, 6, None, "Z", None, None, at(20))]
    )
    for day, title in enumerate("ABA", 1):
        plan_payload = plan(1, disciplines=[{"id": 5, "title": title}])
        pages = [make_page(day, at(day), plan_payload, plan(2, disciplines=[6]))]
        source = write_landing_tables(tmp_path / "landing", plan_pages=pages)
        stg_discipline_changes(spark, source, store.folder)
    assert stg_discipline_changes(spark, source, store.folder).isEmpty()
    generated_entries = enumerate(
        [(5, "A"), (6, None), (5, "B"), (5, "A")], GENERATED_ENTRY_ID_START
    )
    assert to_multiset(
        store.read(catalog.STG_DISCIPLINE_LOG), "entry_id", "id", "title"
    ) == to_multiset(
        [(40, 6, "Z"), *[(entry_id, *entry) for entry_id, entry in generated_entries]]
    )


def test_academic_year_and_active_cohorts_are_configurable(spark, tmp_path):
    def make_plan_file(key, selection_year):
        description = {
            "id": key,
            "training_period": "5",
            "selection_year": selection_year,
        }
        return f"{key}.json", json.dumps({"result": [description]})

    def make_year_response(response_id, key, year):
        body = {"id": key, "work_programs": [{"id": response_id}]}
        return make_response(response_id, body, at(1), key=f"{key}:{year}")

    responses = [
        make_year_response(1, 1, "2023/2024"),
        make_year_response(2, 1, "2022/2023"),
        make_year_response(3, 2, "2023/2024"),
    ]
    source = write_landing_tables(
        tmp_path,
        plan_pages=[make_page(1, at(1), plan(1, [11]), plan(2, [12]))],
        plan_files=[make_plan_file(11, "2019"), make_plan_file(12, "2018")],
        year_responses=responses,
    )
    disciplines_df = stg_disciplines_by_year(
        spark, source, academic_year="2023/2024", last_finished={"5": "2018"}
    )
    assert to_multiset(disciplines_df, "id", "wp_id") == to_multiset([(1, 1)])
