import json
import random
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id, upper

from syllabase import catalog, scratch
from syllabase.plans.staging.plan_exports import stg_plan_blocks, stg_plan_description
from syllabase.plans.staging.quarantine import quarantine
from syllabase.sources import feeds
from syllabase.sources.database import Database
from syllabase.sources.delimited import read_export, write_export
from syllabase.sources.landing import Landing
from syllabase.sources.unit_lists import list_unit_disciplines
from syllabase.sources.warehouse import Table
from tests.support import (
    at,
    to_multiset,
    get_executed_plan,
    write_landing_tables,
    make_page,
    plan,
    make_response,
)

NOTES_TABLE = Table("notes", "id bigint, note string", ("id",))
EDGE_CASE_TEXTS = [
    None,
    "",
    " a ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "#x",
    "007",
    "ёж😀",
    "\t",
]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\r", "\r", "\n", "\n\n a", "﻿a", "a\x00b"]


def notes(spark, *rows):
    return spark.createDataFrame(list(rows), NOTES_TABLE.columns)


def test_single_file_load_is_split_across_partitions(spark, tmp_path):
    # Use random synthetic bodies so that they do not compress.
    rng = random.Random(1)
    rows = [
        make_response(n, rng.randbytes(10_000).hex(), at(1 + n // 300))
        for n in range(330)
    ]
    landing = Landing(spark, write_landing_tables(tmp_path, plan_pages=rows + rows[:1]))
    load_df = landing.read(feeds.PLAN_PAGES, at(1).date())
    actual = load_df.select("*", spark_partition_id().alias("task")).collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(rows[:300] + rows[:1])
    assert len({row.task for row in actual}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_quarantine_stores_invalid_responses_once_and_returns_valid_ones(spark, store):
    # The invalid bodies are synthetic test data.
    cases = [
        (None, None, "no_answer"),
        (500, '{"results": []}', "http_error"),
        (200, " \n", "empty"),
        (200, '{"results": [{"id": 1}', "malformed"),
        (200, '{"detail": "Not found."}', "not_found"),
        (200, '{"count": 3}', "missing_key"),
        (200, "[]", "missing_key"),
        (200, '{"results": []}', None),
    ]
    rows = [
        make_response(n, body, at(1), status=status)
        for n, (status, body, _) in enumerate(cases)
    ]
    responses_df = spark.createDataFrame(rows + rows[:2], feeds.PLAN_PAGES.columns)
    quarantine(store, feeds.PLAN_PAGES, responses_df)
    valid_df = quarantine(store, feeds.PLAN_PAGES, responses_df)
    assert to_multiset(valid_df) == to_multiset(rows[-1:])
    quarantined_df = store.read(catalog.get_quarantine_table(feeds.PLAN_PAGES))
    assert to_multiset(quarantined_df, "status_code", "body", "reason") == to_multiset(
        cases[:-1]
    )


def test_load_date_filter_is_pushed_down_to_scan(spark, sample):
    df = (
        Landing(spark, sample)
        .read(feeds.PLAN_PAGES, date(2024, 2, 27))
        .select("response_id")
    )
    assert "GreaterThanOrEqual(fetched_at" in get_executed_plan(df)
    assert "body" not in get_executed_plan(df)


def test_raw_plan_files_prefer_old_export_even_if_unreadable(spark, store, tmp_path):
    source = write_landing_tables(
        tmp_path / "landing",
        plan_pages=[make_page(1, at(1), plan(1, [7, 8, 9, 10, 11]))],
    )

    def make_export(external_id, lang):
        return json.dumps({"result": [{"id": external_id, "lang": lang}]}, indent=2)

    files = {
        "7_old.json": make_export(7, "old"),
        "7.json": make_export(7, "new"),
        "8.json": make_export(8, "new"),
        "9 +copy%.json": make_export(9, "stray"),
        "10_old.json": "",
        "10.json": make_export(10, "new"),
        "11.json": make_export(11, "cut")[:-1],
        "12.json": make_export(12, "unlisted"),
    }
    (folder := Path(source) / "plan_files").mkdir()
    for name, body in files.items():
        (folder / name).write_text(body)

    descriptions_df = stg_plan_description(spark, source, store.folder)
    assert to_multiset(descriptions_df, "id", "lang") == to_multiset(
        [(7, "old"), (8, "new")]
    )
    assert to_multiset(store.read(catalog.REJECTED_PLAN_FILES)) == to_multiset(
        [
            (9, None, "no_file"),
            (10, "10_old.json", "unreadable"),
            (11, "11.json", "unreadable"),
        ]
    )
    for _ in range(2):
        assert stg_plan_blocks(spark, source, store.folder).count() == 2
    assert store.read(catalog.STG_PLAN_BLOCKS).count() == 4


def test_unit_lists_flatten_to_one_row_per_unit_and_discipline(spark, tmp_path):
    disciplines = [
        {"id": "5", "title": "", "discipline_code": 7, "editors": [{}, {}]},
        {"id": 6},
    ]
    units = [
        {"fak_id": 1, "fak_title": "a\nb", "work_programs": disciplines},
        {"fak_id": 2, "work_programs": []},
    ]
    (folder := tmp_path / "fetched_at=2024-03-10 02%3A30%3A00").mkdir()
    (folder / "units.json").write_text(json.dumps(units, indent=1))
    assert to_multiset(list_unit_disciplines(spark, str(tmp_path))) == to_multiset(
        [
            (at(10, 2.5), 1, "a\nb", 5, "", "7", 2),
            (at(10, 2.5), 1, "a\nb", 6, None, None, None),
        ]
    )


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, store):
    assert store.read(NOTES_TABLE).dtypes == [("id", "bigint"), ("note", "string")]
    store.append(NOTES_TABLE, notes(spark, (1, "a")))
    store.replace(
        NOTES_TABLE, store.read(NOTES_TABLE).select(upper("note").alias("note"), "id")
    )
    store.append(NOTES_TABLE, notes(spark, (2, "b")))
    assert to_multiset(store.read(NOTES_TABLE)) == to_multiset([(1, "A"), (2, "b")])
    (superseded_path,) = store.superseded(NOTES_TABLE)
    assert to_multiset(spark.read.parquet(superseded_path)) == to_multiset([(1, "a")])


def test_upsert_writes_only_updated_keys_until_compaction(spark, store):
    table = Table("notes", NOTES_TABLE.columns, updated_by="id")
    store.append(
        table, notes(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")).coalesce(1)
    )
    store.append(table, notes(spark, (1, "e"), (None, "f")).coalesce(1))
    assert to_multiset(store.read(table)) == to_multiset(
        [(1, "e"), (2, "c"), (None, "d"), (None, "f")]
    )
    store.append(table, notes(spark, (1, "g")).coalesce(1))
    assert store.superseded(table) == []
    store.append(table, notes(spark, (2, None)))
    assert len(store.superseded(table)) == 3
    assert to_multiset(store.read(table)) == to_multiset(
        [(1, "g"), (2, None), (None, "d"), (None, "f")]
    )


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(NOTES_TABLE, notes(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped"):
        store.replace(
            NOTES_TABLE,
            notes(spark, (2, "b")).withColumn("note", raise_error("stopped")),
        )
    assert to_multiset(store.read(NOTES_TABLE)) == to_multiset([(1, "a")])
    assert to_multiset(
        store.replace(NOTES_TABLE, notes(spark, (3, "c")))
    ) == to_multiset([(3, "c")])


def test_empty_and_repeated_appends_write_nothing(spark, store):
    store.append(NOTES_TABLE, notes(spark))
    assert not list(Path(store.folder).glob("notes/*"))
    for _ in range(2):
        assert (
            store.append(
                NOTES_TABLE, notes(spark, (1, "a")), once_for="batch-1"
            ).count()
            == 1
        )
    assert store.read(NOTES_TABLE).count() == 1


def test_export_round_trips_and_supersedes_previous_export(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS + LINE_BREAKS),
        (None, None),
        (-(2**63), "x" * 100_000),
    ]
    write_export(str(tmp_path), NOTES_TABLE, notes(spark, (1, "earlier")))
    write_export(str(tmp_path), NOTES_TABLE, notes(spark, *rows))
    assert to_multiset(read_export(spark, str(tmp_path), NOTES_TABLE)) == to_multiset(
        rows
    )


def test_published_table_round_trips_with_partitioned_read(spark):
    database = Database.of_session(spark)
    rows = [*enumerate(EDGE_CASE_TEXTS + LINE_BREAKS), (None, None), (None, None)]
    database.publish(NOTES_TABLE, notes(spark, (99, "earlier")))
    database.publish(NOTES_TABLE, notes(spark, *rows))
    assert to_multiset(database.read(NOTES_TABLE)) == to_multiset(rows)
    assert f"numPartitions={database.connections}" in get_executed_plan(
        database.read(NOTES_TABLE)
    )


@pytest.mark.parametrize(("doubled_uploads", "survivor"), [(1, "new"), (99, "old")])
def test_duplicate_uploads_are_never_published(
    spark, monkeypatch, doubled_uploads, survivor
):
    database = Database.of_session(spark)
    original_upload = Database._upload
    pending_faults = [1] * doubled_uploads
    database.publish(NOTES_TABLE, notes(spark, (1, "old")))

    def upload_twice(self, df, name, mode):
        original_upload(self, df, name, mode)
        if mode == "append" and pending_faults and pending_faults.pop():
            original_upload(self, df, name, mode)

    monkeypatch.setattr(Database, "_upload", upload_twice)
    with pytest.raises(RuntimeError) if survivor == "old" else nullcontext():
        database.publish(NOTES_TABLE, notes(spark, (1, "new")))
    assert to_multiset(database.read(NOTES_TABLE)) == to_multiset([(1, survivor)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in file for file in files
    )


def test_local_fallbacks_are_rejected_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_temp_path(cluster_session, "rows")
    with pytest.raises(RuntimeError, match="all executors"):
        Database.of_session(cluster_session)
