"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import pytest

from syllabase.llm import decontamination, queries
from syllabase.llm.corpus import read_table
from tests.llm.support import (
    collect_by_id,
    documents,
    create_df,
    generate_text,
    read_texts,
)

format_question = (
    "{0} walks {2} {4} to the große market and then {3} {4} to see {1}. "
    "How far has {5} gone when {6} opens the door after those {7} {4}?"
).format
ORIGINAL_QUESTION = format_question("Tom", "Eve", 3, 5, "miles", "Tom", "Eve", 5)
SUM = "12 + 35 + 7 + 81 + 4 + 19 + 66 + 2 = 226"
SHORT = "what is the capital"


@pytest.mark.parametrize(
    "limits", [{}, {"BROADCAST_BYTES": 0}, {"BROADCAST_BYTES": 0, "FILTER_CELLS": 1}]
)
def test_flags_only_copies_and_consistent_variants(
    spark, monkeypatch, configure, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(decontamination, name, value)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected_leaks = {
        f"{generate_text(1, 50)} {ORIGINAL_QUESTION}\n{generate_text(2, 50)}": [
            (1, 29, False)
        ],
        ORIGINAL_QUESTION.upper(): [(1, 29, False)],
        ORIGINAL_QUESTION.lower().replace(" ", " | "): [(1, 29, False)],
        format_question(
            "Mary Ann", "Олег", "1,200", 7.5, "km", "Mary Ann", "Олег", 7.5
        ): [(1, 29, True)],
        format_question("Ann", "Bob", "two", "forty", "km", "Ann", "Bob", "forty"): [
            (1, 29, True)
        ],
        format_question("Ann", "Bob", 1, 2, "feet", "Cid", "Dan", 9): [],
        " ".join(ORIGINAL_QUESTION.split()[:13]): [(1, 13, False)],
        " ".join(ORIGINAL_QUESTION.split()[:12]): [],
        f"so {SUM}": [(None, 9, False)],
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14": [],
        SHORT: [(3, 4, False)],
        None: [],
    }
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, SUM),
        (3, SHORT),
        (4, None),
        (5, ""),
    ]
    benchmark_df = create_df(spark, items, "item_id long, text string")
    actual = decontamination.flag_contamination(
        documents(spark, expected_leaks), benchmark_df
    ).collect()
    assert {row.text: row.leaks for row in actual} == expected_leaks
    assert all(row.contaminated == bool(row.leaks) for row in actual)


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_item_shorter_than_window_requires_full_match(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    question = "In which year was Martin Luther King Junior born?"
    cjk_question = "世界上最高的山是哪一座"
    expected_leaks = {
        question: [(1, 9, False)],
        question.lower(): [(1, 9, False)],
        f"{generate_text(1, 50_000)} Pub Quiz {question} {question}": [(1, 9, False)],
        question.replace("born", "shot"): [],
        question.replace("Martin", "Mary"): [],
        f"{question.replace('born', 'shot')} {question.replace('In', 'By')}": [],
        f"请问{cjk_question}呢": [(2, 11, False)],
        cjk_question[:-1]: [],
        "Who painted Guernica Pablo Picasso, and 7 * 8 = 56": [
            (3, 3, False),
            (4, 2, False),
        ],
        "17 * 8": [],
        "on photosynthesis.": [(None, 1, False)],
        "nonphotosynthesis": [],
        None: [],
    }
    items = [
        (1, question),
        (1, question),
        (2, cjk_question),
        (3, "Who painted Guernica"),
        (4, "7 * 8 = ?"),
    ]
    items += [(None, "Photosynthesis"), (5, "?")]
    benchmark_df = create_df(spark, items, "item_id long, text string")
    docs_df = documents(spark, [*expected_leaks, (0, question)])
    actual = decontamination.flag_contamination(docs_df, benchmark_df).collect()
    assert len(actual) == len(expected_leaks) + 1
    assert {row.text: row.leaks for row in actual} == expected_leaks


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", 1 << 12)
    benchmark_df, unrelated_df = (
        spark.range(start, start + 20_000).selectExpr("xxhash64(id) AS hash")
        for start in (0, 20_000)
    )
    assert (
        decontamination._apply_bloom_filter(benchmark_df, benchmark_df).count()
        == 20_000
    )
    assert decontamination._apply_bloom_filter(unrelated_df, benchmark_df).count() < 300


def test_query_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample
):
    items = [
        row.text.upper() for row in read_table(spark, sample, "benchmark").collect()
    ]
    texts = {doc_id: text.upper() for doc_id, text in read_texts(sample).items()}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(queries.benchmark_leaks(spark, sample), "contaminated")
        == expected
    )
