import random

import pytest

from syllabase import catalog
from syllabase.operators import merge
from syllabase.operators.keyed import get_latest_records, least
from syllabase.plans.staging.histories import load_unit_lists, merge_into_history
from syllabase.sources.feeds import UNIT_LISTINGS
from tests.support import at, to_multiset

STORED_ROWS = [(1, "a", 0), (2, "b", 1), (3, None, 2), (4, "d", 3), (None, "n", 4)]
BATCH_ROWS = [(1, "a", 5), (2, None, 6), (3, "c", 7), (5, "e", 8), (None, "n", 9)]
DIMENSION_SCHEMA = "id int, code string, name string"


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(rows, "key int, value string, turn int")


def test_upsert_overwrites_with_nulls_and_keeps_null_keys(table):
    merged_df = merge.upsert(table(STORED_ROWS), table(BATCH_ROWS), ["key"])
    assert to_multiset(merged_df) == to_multiset(BATCH_ROWS + STORED_ROWS[3:])


def test_late_and_duplicate_rows_do_not_overwrite_newer_rows(table):
    batch_df = table(
        [*STORED_ROWS, *STORED_ROWS, *BATCH_ROWS, (2, "new", 20), (2, None, 21)]
    )
    upserts_df = merge.get_rows_to_upsert(
        table(BATCH_ROWS), batch_df, ["key"], ["turn"]
    )
    assert to_multiset(upserts_df) == to_multiset([*STORED_ROWS[3:], (2, None, 21)])


def test_insert_skips_existing_keys_and_keeps_first_row_per_new_key(table):
    batch_df = table([(5, "later", 10), *BATCH_ROWS, *BATCH_ROWS, *STORED_ROWS])
    assert to_multiset(
        merge.get_rows_to_insert(table(STORED_ROWS), batch_df, ["key"], ["turn"])
    ) == to_multiset(BATCH_ROWS[3:])


def test_deduplication_keeps_whole_rows_and_ranks_nulls_last(table):
    df = table(
        [(1, None, 9), (1, "b", None), (1, "a", 2), (None, "z", 1), (None, "y", 0)]
    )
    assert to_multiset(least(df, ["key"], ["value"])) == to_multiset(
        [(1, "a", 2), (None, "y", 0)]
    )
    assert to_multiset(get_latest_records(df, ["key"], ["turn"])) == to_multiset(
        [(1, None, 9), (None, "z", 1)]
    )
    assert merge.enforce_unique_key(df, ["key"], ["value"]).count() == 3


def test_upsert_dimension_preserves_surrogate_keys(spark):
    stored_df = spark.createDataFrame(
        [(7, "m", "old"), (3, "gone", "x"), (4, None, "p")], DIMENSION_SCHEMA
    )
    batch_rows = [
        ("m", None),
        ("a", "z"),
        ("a", "y"),
        (None, "p"),
        (None, "q"),
        (None, "q"),
    ]
    merged_df = merge.upsert_dimension(
        stored_df, spark.createDataFrame(batch_rows, ["code", "name"]), "code"
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            (7, "m", None),
            (3, "gone", "x"),
            (4, None, "p"),
            (8, None, "q"),
            (9, "a", "y"),
        ]
    )


def merge_titles(spark, store, snapshots):
    rows = [(key, title, None, at(day), day, 1) for key, day, title in snapshots]
    schema = """id bigint, title string, description string, fetched_at timestamp_ntz,
        response_id bigint, position int"""
    batch_df = spark.createDataFrame(rows, schema).select(
        "*", catalog.STG_PRACTICE.rules.digest()
    )
    history_df = merge_into_history(store, catalog.STG_PRACTICE, batch_df)
    return to_multiset(
        history_df, "id", "version", "response_id", "title", "is_current"
    )


def test_late_arriving_snapshot_turns_later_unchanged_snapshot_into_new_version(
    spark, store
):
    on_time_snapshots = [
        (1, 1, "A"),
        (1, 3, "A"),
        (2, 1, None),
        (2, 2, None),
        (2, 3, ""),
    ]
    other_key_versions = [(2, 1, 1, None, False), (2, 2, 3, "", True)]
    assert merge_titles(spark, store, on_time_snapshots) == to_multiset(
        [(1, 1, 1, "A", True), *other_key_versions]
    )
    assert merge_titles(spark, store, [(1, 2, "B")]) == to_multiset(
        [
            (1, 1, 1, "A", False),
            (1, 2, 2, "B", False),
            (1, 3, 3, "A", True),
            *other_key_versions,
        ]
    )


def test_history_is_independent_of_arrival_order(spark, store):
    rng = random.Random(3)
    snapshots = [
        (key, day, rng.choice("AAB")) for key in range(30) for day in range(1, 12)
    ]
    expected_versions = []
    for key in range(30):
        timeline = [
            (day, title)
            for snapshot_key, day, title in snapshots
            if snapshot_key == key
        ]
        changes = [
            entry
            for n, entry in enumerate(timeline)
            if n == 0 or entry[1] != timeline[n - 1][1]
        ]
        expected_versions += [
            (key, n, *entry, n == len(changes)) for n, entry in enumerate(changes, 1)
        ]

    rng.shuffle(snapshots)
    for offset in range(3):
        history = merge_titles(spark, store, snapshots[offset::3] + snapshots[:10])
    assert history == to_multiset(expected_versions)
    assert store.read(catalog.STG_PRACTICE.ledger).count() == len(snapshots)


def test_new_version_rewrites_only_the_expired_version(spark, store):
    merge_titles(spark, store, [(1, 1, "A"), (1, 2, "B"), (1, 3, "C"), (2, 1, "A")])
    assert merge_titles(spark, store, [(1, 4, "D"), (2, 4, "A")]).total() == 5
    written_df = spark.read.parquet(f"{store.folder}/stg_practice/000002-added")
    assert to_multiset(written_df, "title", "is_current") == to_multiset(
        [("C", "false"), ("D", "true")]
    )


def test_version_is_removed_when_completed_snapshot_matches_previous_version(
    spark, store
):
    first_snapshot = [(7, None, "a", at(1)), (7, None, "b", at(1))]
    second_snapshot = [(7, None, "a", at(2)), (7, None, "b", at(2))]
    for rows, expected_versions in [
        (first_snapshot + second_snapshot[:1], {1: False, 2: True}),
        (second_snapshot, {1: True}),
    ]:
        history_df = load_unit_lists(
            store, spark.createDataFrame(rows, UNIT_LISTINGS.columns)
        )
        assert (
            dict(history_df.select("version", "is_current").collect())
            == expected_versions
        )


def test_group_change_detection_counts_duplicates_and_ignores_row_order(spark, store):
    items_by_day = {1: "ab", 2: "ba", 3: "aab", 4: "abb", 5: [None], 6: "ab"}
    for days in ([1, 2, 6], [3, 4, 5]):
        rows = [(7, None, item, at(day)) for day in days for item in items_by_day[day]]
        history_df = load_unit_lists(
            store, spark.createDataFrame(rows, UNIT_LISTINGS.columns)
        )
    assert to_multiset(
        history_df, "version", "valid_from", "wp_list", "is_current"
    ) == to_multiset(
        (version, at(day), item, day == 6)
        for version, day in enumerate([1, 3, 4, 5, 6], 1)
        for item in items_by_day[day]
    )
