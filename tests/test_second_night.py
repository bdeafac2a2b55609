"""Incremental load tests against existing tables: early responses, late data and partial runs."""

import json
from pathlib import Path

import pytest

from syllabase import catalog, crosscheck
from syllabase.plans import refresh
from syllabase.plans.detail.dimensions import dds_editors, dds_units
from syllabase.plans.marts import tables
from syllabase.plans.staging import histories
from syllabase.plans.staging.change_log import stg_discipline_changes
from syllabase.plans.staging.early_answers import hold_unlisted_responses
from syllabase.plans.staging.plan_exports import stg_plan_description
from syllabase.plans.staging.quarantine import split_bad_responses
from syllabase.plans.staging.syllabi import stg_disciplines_by_year
from syllabase.scratch import materialize, short_lived, stored_result
from syllabase.session import run_concurrently
from syllabase.sources import feeds
from syllabase.sources.delimited import POINTER_FILE, write_export
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Warehouse
from tests.small_university import (
    APPROVED,
    FIRST,
    FIRST_LOAD,
    SECOND,
    SECOND_LOAD,
    export,
    listing,
    make_review_response,
    make_year_response,
)
from tests.support import (
    at,
    to_multiset,
    write_landing_tables,
    make_page,
    plan,
    make_response,
    run_sql,
)


def put(store, table, *rows):
    store.replace(table, store.spark.createDataFrame(rows, table.schema).coalesce(1))


def nights_end_as_one_run_does(spark, folder, store):
    refresh.run_nightly_load(
        spark, write_landing_tables(folder, **FIRST_LOAD), store.folder, FIRST
    )
    source = write_landing_tables(folder, **SECOND_LOAD)
    full_load_store = Warehouse.at(spark, None)
    run_concurrently(
        spark,
        lambda: refresh.run_nightly_load(spark, source, store.folder, SECOND),
        lambda: refresh.run_nightly_load(spark, source, full_load_store.folder),
    )
    assert to_multiset(store.read(catalog.STG_MARKUP), "id") == to_multiset(
        [(11,), (31,), (32,)]
    )
    for table in catalog.STAGING_TABLES + catalog.MARTS:
        incremental_df, full_df = [
            s.read(table).selectExpr("to_json(struct(*))")
            for s in (store, full_load_store)
        ]
        assert to_multiset(incremental_df) == to_multiset(full_df), table.name


def a_run_without_a_day_appends_just_the_new_exports(spark, folder, store):
    write_landing_tables(folder, plan_pages=[make_page(1, at(1), plan(1, [11, 12]))])
    for new_export in (export(11), export(12)):
        refresh.run_nightly_load(
            spark, write_landing_tables(folder, plan_files=[new_export]), store.folder
        )
    assert to_multiset(store.read(catalog.STG_PLAN_BLOCKS), "id") == to_multiset(
        [(11,), (12,)]
    )


def the_change_feed_survives_a_stop_and_a_repeat(spark, folder, store):
    source = write_landing_tables(folder, **FIRST_LOAD)
    # Simulate a failure after the marts are refreshed but before the change feed is updated.
    refresh.run_mart_load(spark, source, store.folder, FIRST)
    for _ in range(2):
        change_feed_df = refresh.mart_change_feed(spark, source, store.folder, FIRST)
        assert to_multiset(change_feed_df, "table_name", "delta") == {
            ("cdm_plans", 1): 1,
            ("cdm_disciplines", 1): 2,
            ("cdm_discipline_editors", 1): 4,
        }


def a_held_answer_is_released_once(spark, folder, store):
    write_landing_tables(folder, **FIRST_LOAD)
    source = write_landing_tables(folder, **SECOND_LOAD)
    for load_date, released_on in [
        (FIRST, None),
        (SECOND, SECOND),
        (FIRST, SECOND),
        (SECOND, SECOND),
    ]:
        held_df = hold_unlisted_responses(spark, source, store.folder, load_date)
        assert to_multiset(held_df, "id", "released_on") == to_multiset(
            [(2, released_on), (31, released_on), (32, released_on), (9, None)]
        )


def a_late_answer_supersedes_what_its_load_taught(spark, folder, store):
    write_landing_tables(
        folder, plan_pages=[make_page(1, at(1), plan(1, [11]))], plan_files=[export(11)]
    )
    for response_id, listed_ids, expected_ids in [
        (2, [5, 6], [5, 6]),
        (3, [7], [7]),
        (5, [], []),
        (4, [8], []),
    ]:
        source = write_landing_tables(
            folder,
            year_responses=[make_year_response(response_id, 1, 2022, *listed_ids)],
        )
        disciplines_df = stg_disciplines_by_year(spark, source, store.folder, FIRST)
        assert to_multiset(disciplines_df, "wp_id") == to_multiset(zip(expected_ids))


def late_rows_of_a_load_reach_the_growing_mart(spark, folder, store):
    first_response = make_review_response(
        1, 1, 1, "verified", 240, (2023, "bachelor"), (None, "master")
    )
    same_key_response = make_response(
        2, {**json.loads(first_response[3]), "id": 2}, at(1)
    )
    for responses in ([first_response], [same_key_response], []):
        source = write_landing_tables(folder, plan_responses=responses)
        mart_df = tables.cdm_plans_incremental(spark, source, store.folder, FIRST)
    assert to_multiset(mart_df, "app_isu_id", "year") == to_multiset(
        [(11, 2023), (11, None)] * 2
    )


def editors_never_go_back_in_time(spark, folder, store):
    name_history = [(1, "Old"), (2, "New")]
    listings = [
        listing(day, 7, "Maths", 1, "", "", (1, name, "")) for day, name in name_history
    ]
    dds_editors(
        spark,
        write_landing_tables(folder, unit_listings=listings),
        store.folder,
        SECOND,
    )
    source = write_landing_tables(
        folder, unit_listings=[listing(1, 8, "Life", 2, "", "", (2, "Late", ""))]
    )
    editors_df = dds_editors(spark, source, store.folder, FIRST)
    assert to_multiset(editors_df, "id", "first_name") == to_multiset(
        [(1, "New"), (2, "Late")]
    )


def own_and_landed_log_entries_never_share_a_number(spark, folder, store):
    write_landing_tables(
        folder, plan_pages=[make_page(1, at(2), plan(1, disciplines=[5]))]
    )
    for entry_id in (1, 2):
        source = write_landing_tables(
            folder, discipline_log=[(entry_id, 6, None, None, None, None, at(1))]
        )
        stg_discipline_changes(spark, source, store.folder)
    assert list(
        to_multiset(store.read(catalog.STG_DISCIPLINE_LOG), "entry_id").values()
    ) == [1, 1, 1]


def marts_need_only_the_detail_layer(spark, folder, store):
    put(store, catalog.DDS_PLANS, (11, "x" * 21, 240, 2023, "bachelor", at(1)))
    put(store, catalog.DDS_UNITS, (5, "Life", None), (7, "Maths", None))
    discipline_rows = [
        (1, "B", "Botany", 1, APPROVED, unit_id, "", None) for unit_id in (7, 5)
    ]
    put(store, catalog.DDS_DISCIPLINES, *discipline_rows)
    put(store, catalog.DDS_EDITORS, (1, None, "Ann", "Lee", None, "1234567"))
    put(store, catalog.DDS_DISCIPLINE_EDITORS, (1, 1), (1, 1), (1, 2))
    plans_df = tables.cdm_plans(spark, None, store.folder)
    assert to_multiset(plans_df) == to_multiset([(11, "x" * 21, 240, 2023, "bachelor")])
    disciplines_df = tables.cdm_disciplines(spark, None, store.folder)
    assert to_multiset(disciplines_df) == to_multiset(
        [(1, "B", "Botany", 5, "Life", APPROVED)]
    )
    editors_df = tables.cdm_discipline_editors(spark, None, store.folder)
    assert to_multiset(editors_df) == to_multiset([(1, 1, "Ann Lee"), (1, 2, " ")])

    version_row = (3, at(1), 1, 1, b"", 1, None, None, True)
    put(store, catalog.STG_PRACTICE.history, version_row, version_row)
    violations_df = refresh.validate_tables(spark, store.folder).filter(
        "repeated_keys + too_long > 0"
    )
    assert to_multiset(
        violations_df, "table_name", "repeated_keys", "too_long"
    ) == to_multiset(
        [
            ("stg_practice", 1, 0),
            ("dds_plans", 0, 1),
            ("cdm_plans", 0, 1),
            ("dds_editors", 0, 1),
        ]
    )


def unit_list_files_reach_the_marts_that_depend_on_them(spark, folder, store):
    refresh.run_nightly_load(
        spark, write_landing_tables(folder, **FIRST_LOAD), store.folder
    )
    partition_dir = folder / "lists" / "fetched_at=2024-03-03"
    partition_dir.mkdir(parents=True)
    for name, unit_id, title, disciplines in [
        ("a", 5, "Life", []),
        ("b", 8, "Open", []),
        ("c", 8, "Open", [{"id": 31, "editors": [{"id": 3, "last_name": "Cy"}]}]),
    ]:
        body = [{"fak_id": unit_id, "fak_title": title, "work_programs": disciplines}]
        (partition_dir / f"{name}.json").write_text(json.dumps(body))
    for _ in range(2):
        versions_df = histories.load_unit_list_files(
            spark, str(folder / "lists"), store.folder
        )
    assert to_multiset(versions_df.filter("version > 1")) == to_multiset(
        [(5, 2, at(3), True, 0, 0), (8, 2, at(3), True, 1, 1)]
    )

    files_before = store.read(catalog.DDS_STATES).inputFiles()
    report_df = refresh.refresh_downstream(
        spark, store.folder, ["stg_unit_disciplines"]
    )
    assert to_multiset(report_df.filter("refreshed").drop("refreshed")) == to_multiset(
        [
            ("dds_editors", 3, 0, 0),
            ("dds_units", 3, 1, 1),
            ("dds_disciplines", 2, 0, 1),
            ("dds_discipline_editors", 4, 1, 1),
            ("cdm_disciplines", 2, 1, 1),
            ("cdm_discipline_editors", 4, 1, 1),
        ]
    )
    assert store.read(catalog.DDS_STATES).inputFiles() == files_before
    units_df = dds_units(spark, None, store.folder)
    assert to_multiset(units_df) == to_multiset(
        [(5, "Life", None), (7, "Maths", 70), (8, "Open", None)]
    )


def a_batch_in_order_reads_no_expired_content(spark, folder, store):
    def stage_title(day, title):
        source = write_landing_tables(
            folder, practice_pages=[make_page(day, at(day), {"id": 1, "title": title})]
        )
        return histories.stg_practice(spark, source, store.folder, at(day).date())

    stage_title(1, "A")
    stage_title(2, "B")
    table = catalog.STG_PRACTICE
    guarded_history_df = store.read(table.history).selectExpr(
        "* EXCEPT (title)",
        "if(is_current, title, raise_error('read though expired')) AS title",
    )
    batch_df = guarded_history_df.filter("is_current").selectExpr(
        "id",
        "valid_from + INTERVAL 1 DAY AS valid_from",
        "response_id",
        "position",
        "description",
    )
    batch_df = batch_df.selectExpr("*", "'A' AS title").select(
        "*", table.rules.digest()
    )
    merge_result = histories.merge_records(
        guarded_history_df, store.read(table.ledger), batch_df, table.rules
    )
    assert to_multiset(merge_result.changed, "version", "title") == to_multiset(
        [(2, "B"), (3, "A")]
    )


def a_body_cannot_close_its_wrapper(spark, folder, store):
    # Synthetic response bodies, deliberately malformed.
    bodies = [
        '{"id":1},null]} garbage',
        '{"id":2},"end of document"] x',
        '{"id":3},{}],"x":[0',
    ]
    responses = [
        make_response(response_id, body, at(1))
        for response_id, body in enumerate(bodies)
    ]
    rejected_df = split_bad_responses(
        spark, write_landing_tables(folder, plan_responses=responses)
    )
    assert to_multiset(rejected_df, "reason") == to_multiset([("malformed",)] * 3)


def an_export_beyond_the_parser_is_told_from_a_broken_one(spark, folder, store):
    deeply_nested_json = (
        '{"result":[{"disciplines_blocks":'
        + '[{"modules":' * 520
        + "[]"
        + "}]" * 521
        + "}"
    )
    files = [("1.json", deeply_nested_json), ("2.json", '{"result":"\\"' + "[" * 2000)]
    source = write_landing_tables(
        folder, plan_pages=[make_page(1, at(1), plan(1, [1, 2]))], plan_files=files
    )
    stg_plan_description(spark, source, store.folder)
    reasons = to_multiset(
        store.read(catalog.REJECTED_PLAN_FILES), "external_id", "reason"
    )
    assert reasons == to_multiset([(1, "too_deep"), (2, "unreadable")])


SCENARIOS = [
    nights_end_as_one_run_does,
    a_run_without_a_day_appends_just_the_new_exports,
    unit_list_files_reach_the_marts_that_depend_on_them,
    the_change_feed_survives_a_stop_and_a_repeat,
    a_held_answer_is_released_once,
    a_late_answer_supersedes_what_its_load_taught,
    late_rows_of_a_load_reach_the_growing_mart,
    editors_never_go_back_in_time,
    own_and_landed_log_entries_never_share_a_number,
    marts_need_only_the_detail_layer,
    a_batch_in_order_reads_no_expired_content,
    a_body_cannot_close_its_wrapper,
    an_export_beyond_the_parser_is_told_from_a_broken_one,
]


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_scenario(spark, tmp_path_factory, concurrently, scenario):
    @concurrently
    def check(scenario):
        scenario(
            spark, tmp_path_factory.mktemp(scenario.__name__), Warehouse.at(spark, None)
        )


def test_incremental_staging_retains_early_arriving_responses(spark, sample, store):
    landing = Landing(spark, sample)
    response_feeds = (feeds.PLAN_RESPONSES, feeds.MARKUP_RESPONSES)
    for load_date in landing.loads(feeds.PLAN_PAGES, *response_feeds):
        refresh.load_staging(landing, store, load_date, response_feeds)
    for table, timestamp_col in [
        (catalog.STG_MARKUP, "fetched_at"),
        (catalog.STG_PLAN_DETAIL.history, "valid_from"),
    ]:
        _, expected = run_sql(
            crosscheck.render_query(f"SELECT id, {timestamp_col} FROM {table.name}"),
            sample,
        )
        assert to_multiset(store.read(table), "id", timestamp_col) == to_multiset(
            expected
        )


def test_pointer_file_references_latest_export(store, tmp_path):
    for _ in range(2):
        path = write_export(
            str(tmp_path), catalog.CDM_PLANS, store.read(catalog.CDM_PLANS)
        )
        assert (tmp_path / "cdm_plans" / POINTER_FILE).read_text() == Path(path).name


def test_stored_result_deletes_intermediates_and_keeps_result(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    intermediate_dfs = []

    @stored_result
    def run_step(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0]

    with short_lived():
        result_df = run_step(spark.range(3))
        assert (exists_on_disk(intermediate_dfs[0]), result_df.count()) == (False, 3)
    assert not exists_on_disk(result_df)
