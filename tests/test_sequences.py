"""Test that ordered operations return the same result with and without splitting large groups."""

import random
import statistics

import pytest
from pyspark.sql.functions import col

from syllabase.operators.quantiles import exact_median
from syllabase.operators.sequences import SMALL_GROUP_ROWS, Sequences
from syllabase.scratch import materialize
from tests.support import to_multiset, get_executed_plan

SIZES = {"small": 60, "split": 4 * SMALL_GROUP_ROWS}


@pytest.fixture(params=SIZES)
def readings(request, configure):
    """Return skewed (key, place, value) rows with long runs of nulls; about half have key 3."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, size = random.Random(5), SIZES[request.param]
    keys = [rng.choice([3, 3, 3, 3, None, 1, 4, 9]) for _ in range(size)]
    values = [
        None if 0.3 < n / size < 0.8 else rng.choice([None, 1, 2, 7])
        for n in range(size)
    ]
    return rng.sample(list(zip(keys, range(size), values)), size)


@pytest.fixture(autouse=True)
def only_equality_joins(monkeypatch):
    def materialize_with_plan_check(df):
        assert "NestedLoop" not in get_executed_plan(df)
        return materialize(df)

    monkeypatch.setattr(
        "syllabase.operators.sequences.materialize", materialize_with_plan_check
    )


def group_readings(readings, by_key):
    groups = {}
    for row in sorted(readings, key=lambda row: row[1]):
        groups.setdefault(row[0] if by_key else 0, []).append(row)
    return groups


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_window_operations_match_python_reference(spark, readings, keys):
    expected = []
    for rows in group_readings(readings, keys).values():
        non_null = [
            (position, value) for _, position, value in rows if value is not None
        ]
        for row_number, (key, position, value) in enumerate(rows, 1):
            preceding = [v for pos, v in non_null if pos < position]
            next_value = next((v for pos, v in non_null if pos > position), None)
            total = sum(preceding) + (value or 0) or None
            prev_value = preceding[-1] if preceding else None
            prev_max = max(preceding, default=None)
            expected.append(
                (
                    key,
                    position,
                    value,
                    prev_value,
                    next_value,
                    prev_max,
                    total,
                    row_number,
                )
            )

    rows, value = spark.createDataFrame(readings, "key int, place int, value int"), col(
        "value"
    )
    sequences = Sequences.of(rows, keys, ["place"]).previous(a=value).following(b=value)
    result_df = (
        sequences.greatest_before(c=value).running_total(d=value).numbered("e").rows()
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert ("_range" in get_executed_plan(result_df)) == (
        len(readings) == SIZES["split"]
    )


def test_changes_are_numbered_after_dropping_consecutive_duplicates(spark, readings):
    expected = []
    for rows in group_readings(readings, True).values():
        changes = [
            row for n, row in enumerate(rows) if n == 0 or row[2] != rows[n - 1][2]
        ]
        expected += [(*row, row_number) for row_number, row in enumerate(changes, 1)]
    rows = spark.createDataFrame(readings, "key int, place int, value int")
    changes = Sequences.of(rows, ["key"], ["place"]).changes("value").numbered("number")
    assert to_multiset(changes.rows()) == to_multiset(expected)


def test_exact_median_matches_python_reference(spark, readings):
    samples = [
        (key, None if value == 7 else position // 2 * 0.5)
        for key, position, value in readings
    ]
    samples += [(3, n / 7) for n in range(len(readings) // 2)] + [
        (20, 1.0),
        (20, 2.0),
        (21, None),
    ]
    expected = [
        (key, statistics.median(v for k, v in samples if k == key and v is not None))
        for key in (1, 3, 4, 9, 20)
    ]
    df = spark.createDataFrame(samples, "key int, value double")
    assert to_multiset(exact_median(df, "key", "value", "median")) == to_multiset(
        expected
    )
