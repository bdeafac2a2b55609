from collections import defaultdict

import pytest

from syllabase.llm import mixing, queries
from syllabase.llm.mixing import (
    assign_cyclic_weights,
    plan_mixture,
    repeat_documents,
    water_fill,
)
from tests.llm.support import collect_by_id, create_df, read_texts, words
from tests.support import to_multiset, get_executed_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_water_fill_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [(10, 5.0), (60, 2.0), (500, 1.0), (900, 0.0), (0, 3.0)]
    sources_df = create_df(spark, rows, "source_size long, weight double")
    targets = dict(
        water_fill(sources_df, 240, 2).select("source_size", "target").collect()
    )
    assert targets == {10: 20, 60: 120, 500: 100, 900: 0, 0: 0}
    capped_targets = dict(
        water_fill(sources_df, 5000, 2).select("source_size", "target").collect()
    )
    assert capped_targets == {10: 20, 60: 120, 500: 1000, 900: 0, 0: 0}


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        [(0, "", name) for name in (None, "a", "", "B", "é", "a")],
        DOCUMENT_SCHEMA,
    )
    weights = dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "a": 1, "é": 5, None: 2}


def test_fractional_epoch_sampling_depends_only_on_seed(spark):
    rows = [(n, "two words", None if n < 1500 else "small") for n in range(1600)]
    docs_df = create_df(
        spark, [*rows, (-1, None, "small"), (-2, "x", "unweighted")], DOCUMENT_SCHEMA
    )
    weights_df = create_df(
        spark, [(None, 1.0), ("small", 1.0)], "source string, weight double"
    )

    def build_plan(df, seed):
        return plan_mixture(
            df, weights_df, budget=4500 / 3201, max_epochs=2.5, seed=seed
        )

    plan_df = build_plan(docs_df, 1)
    assert to_multiset(repeat_documents(plan_df), "source", "epoch") == {
        (None, 1): 1500,
        (None, 2): 500,
        ("small", 1): 100,
        ("small", 2): 100,
        ("small", 3): 50,
    }
    assert (
        to_multiset(build_plan(docs_df.repartition(5), 1))
        == to_multiset(plan_df)
        != to_multiset(build_plan(docs_df, 2))
    )


def test_mixture_is_independent_of_bucket_count_and_does_not_shuffle_text(
    spark, monkeypatch
):
    rows = [(n % 2900, "word " * (n % 29), "ab"[n % 10 == 0]) for n in range(3000)]
    docs_df = create_df(spark, [*rows, (0, " ", "wordless")], DOCUMENT_SCHEMA)
    plan_df = queries.plan_production_mixture(docs_df)
    monkeypatch.setattr(mixing, "LOT_BITS", 1)
    assert to_multiset(queries.plan_production_mixture(docs_df)) == to_multiset(plan_df)
    assert "hashpartitioning" not in get_executed_plan(plan_df)


def test_each_sample_source_is_within_half_a_document_of_its_target(spark, sample):
    rows_by_id = collect_by_id(queries.source_mixture(spark, sample))
    rows_by_source = defaultdict(list)
    for doc_id, text in read_texts(sample).items():
        row = rows_by_id[doc_id]
        assert row.size == len(words(text)) and row.taken <= 2 * row.size
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )
    total_size = sum(row.size for row in rows_by_id.values())
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(1.5 * total_size)
