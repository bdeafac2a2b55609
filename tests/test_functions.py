from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, parse_json

from syllabase.functions import payload, rules, text, time
from syllabase.functions.payload import BIGINT, BOOLEAN, INT, TEXT


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def decode_and_cross_check(spark, schema, json_strings):
    """Parse each JSON string and assert that the slower VARIANT decoding gives the same result."""
    df = spark.createDataFrame([(body,) for body in json_strings], "body string")
    parsed = dict(
        df.select("body", payload.parse("body", schema)).drop("well_formed").collect()
    )
    decoded_df = df.select("body", payload.decode(parse_json("body"), schema))
    assert dict(decoded_df.collect()) == parsed
    return parsed


def test_well_formed_requires_exactly_one_standard_json_value(spark):
    # The malformed inputs are synthetic.
    malformed = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
        '"\t"',
    ]
    malformed += [
        "{}]}",
        "{},null",
        '{"b": "\\x"}',
        '{"b": "\t"}',
        '{"b": [Infinity]}',
        '{"b": 1.}',
    ]
    valid = ["{}", " [1]\n", "null", "7", '"a"', '{"a": 1, "a": 2}']
    df = spark.createDataFrame(
        [(body,) for body in [None, *malformed, *valid]], "body string"
    )
    parsed_df = df.select(
        "body", payload.parse("body", payload.object_schema(a=BIGINT))
    )
    assert [row.body for row in parsed_df.collect() if row.well_formed] == valid


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            BIGINT,
            {
                "7": 7,
                '"-007"': -7,
                str(2**63 - 1): 2**63 - 1,
                f'"{"9" * 18}"': 10**18 - 1,
            },
        ),
        (
            BIGINT,
            dict.fromkeys(
                ["7.0", "1e2", '" 7"', '"7\\n"', '"+7"', '"７"', "true", "[7]"]
            ),
        ),
        (BIGINT, dict.fromkeys([str(2**63), f'"{"1" * 19}"', '""', "null"])),
        (INT, {"2023": 2023, '"2023"': 2023, str(2**31): None}),
        (
            TEXT,
            {
                '"\\u044f"': "я",
                '""': "",
                "42": "42",
                "1" * 25: "1" * 25,
                '"true"': "true",
            },
        ),
        (
            TEXT,
            dict.fromkeys(
                ["true", "1.5", "2.0", "1e2", "-1E-9", "1e999", "{}", "[]", "null"]
            ),
        ),
        (
            TEXT,
            {
                '"1.5"': "1.5",
                '"[a]"': "[a]",
                '"01.03.02"': "01.03.02",
                "-0": "0",
                '"-0"': "-0",
            },
        ),
        (BOOLEAN, {"true": True, "false": False, '"true"': None, "1": None}),
    ],
)
def test_scalar_decodes_to_null_on_type_mismatch(spark, kind, cases):
    assert decode_and_cross_check(spark, kind, cases) == cases


def test_invalid_array_element_gets_null_fields_without_affecting_others(spark):
    cases = {
        '[{"id": "1"}, 5, null, {"ID": 2}]': [(1,), (None,), (None,), (None,)],
        '[{"id": 1, "id": 2}]': [(2,)],
        "[]": [],
        '{"id": 1}': None,
    }
    assert (
        decode_and_cross_check(spark, payload.array_schema(id=BIGINT), cases) == cases
    )


def test_prune_schema_keeps_only_requested_paths():
    schema = payload.object_schema(
        a=TEXT, b=payload.array_schema(c=TEXT, d=INT), e=TEXT
    )
    expected = payload.object_schema(b=payload.array_schema(d=INT), e=TEXT)
    assert payload.prune_schema(schema, ["b.d", "e"]) == expected
    with pytest.raises(KeyError):
        payload.prune_schema(schema, ["b.x"])


def test_first_digits_returns_ascii_digits_or_null(spark):
    cases = {
        "x12345678": "12345678",
        "0042, 7": "0042",
        "abc": None,
        "１２": None,
        None: None,
    }
    assert evaluate(spark, text.first_digits, cases) == cases


def test_is_filled_is_true_for_whitespace(spark):
    cases = {None: False, "": False, " ": True, "a": True}
    assert evaluate(spark, text.is_filled, cases) == cases


def test_full_name_keeps_separator_when_parts_are_null(spark):
    cases = {"a": "a ", None: " "}
    assert (
        evaluate(spark, lambda first_name: text.full_name(first_name, lit(None)), cases)
        == cases
    )


def test_concat_sorted_keeps_duplicates_and_returns_null_for_all_null_group(spark):
    df = spark.createDataFrame(
        [(1, 10), (1, 9), (1, 9), (1, None), (2, None)], "k int, v int"
    )
    result_df = df.groupBy("k").agg(text.concat_sorted(col("v"), ","))
    assert dict(result_df.collect()) == {1: "9,9,10", 2: None}


def test_iso_week_uses_iso_year(spark):
    cases = {
        datetime(2024, 12, 30): "2025-01",
        datetime(2021, 1, 3): "2020-53",
        None: None,
    }
    assert evaluate(spark, time.iso_week, cases, "timestamp_ntz") == cases


def test_labels_and_durations_ignore_daylight_saving(spark):
    dst_gap_ts = lit("2024-03-10 02:30:59.5").cast("timestamp_ntz")
    labels = [
        time.interval_label(dst_gap_ts, grain) for grain in (*time.GRAINS, "fortnight")
    ]
    elapsed = time.seconds_between(
        lit("2024-03-10 01:30:59").cast("timestamp_ntz"), dst_gap_ts
    )
    actual = spark.range(1).select(*labels, elapsed).first()
    assert actual == (
        "2024-03-10 02:30",
        "2024-03-10 02",
        "2024-03-10",
        "2024-10",
        None,
        3600.5,
    )


def test_has_wrong_credits_flags_unknown_levels_and_missing_credits(spark):
    plans = [
        ("bachelor", 240),
        ("master", 120),
        ("master", 240),
        ("specialist", 300),
        (None, None),
    ]
    df = spark.createDataFrame(plans, "qualification string, laboriousness int")
    flags_df = df.select(
        rules.has_wrong_credits(), rules.has_wrong_credits({"specialist": 300})
    )
    assert [row[0] for row in flags_df.collect()] == [False, False, True, True, True]
    assert [row[1] for row in flags_df.collect()] == [True, True, True, False, True]
