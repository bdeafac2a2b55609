"""Fuzz test payload decoding against Python's JSON parser on thousands of corrupted documents.

The documents and their corruptions are synthetic.
"""

import json
import random
import re

from pyspark.sql.types import ArrayType, StructType

from syllabase.functions import payload
from syllabase.functions.payload import (
    BIGINT,
    BOOLEAN,
    INT,
    TEXT,
    array_schema,
    object_schema,
)

SCHEMA = object_schema(
    id=BIGINT,
    year=INT,
    flag=BOOLEAN,
    unit=object_schema(name=TEXT),
    items=array_schema(id=BIGINT, n=TEXT),
)
EDGE_CASE_VALUES = [
    None,
    True,
    1.5,
    1e30,
    -0.0,
    2**63 - 1,
    2**63,
    str(10**18),
    "",
    "true",
    "1.5",
    [],
    {},
]
CORRUPTION_TOKENS = [*"{}[]\",:\\\t\n 0-.eE+/'x\x00﻿", "null", "NaN", "\\u00", ""]


def make_corrupted_document(rng):
    def maybe_mutate(value):
        return rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.06 else value

    items = [
        maybe_mutate({"id": maybe_mutate("7"), "n": maybe_mutate(12)})
        for _ in range(rng.randrange(3))
    ]
    document = {
        "id": maybe_mutate(-5),
        "year": maybe_mutate(2023),
        "extra": [{"skipped": "a\nb"}, 10.5],
        "flag": maybe_mutate(False),
        "unit": maybe_mutate({"name": maybe_mutate('я"')}),
        "items": maybe_mutate(items),
    }
    text = json.dumps(maybe_mutate(document), ensure_ascii=rng.random() < 0.5)
    for _ in range(rng.randrange(3)):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(CORRUPTION_TOKENS)
            + text[offset + rng.choice([0, 0, 1, 1, 9, 999]) :]
        )
    return text


def coerce_to_schema(value, schema):
    if isinstance(schema, StructType):
        is_object = isinstance(value, dict)
        return (
            tuple(coerce_to_schema(value.get(f.name), f.dataType) for f in schema)
            if is_object
            else None
        )
    if isinstance(schema, ArrayType):
        if not isinstance(value, list):
            return None
        return [
            coerce_to_schema(item if isinstance(item, dict) else {}, schema.elementType)
            for item in value
        ]
    if schema == TEXT:
        return str(value) if type(value) in (str, int) else None
    if schema == BOOLEAN:
        return value if type(value) is bool else None
    if isinstance(value, str) and re.fullmatch("-?[0-9]{1,18}", value):
        value = int(value)
    limit = 2**31 if schema == INT else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def parse_in_python(text):
    try:
        return True, coerce_to_schema(json.loads(text, parse_constant=int), SCHEMA)
    except ValueError:
        return False, None


def test_parse_matches_python_json_on_corrupted_documents(spark):
    rng = random.Random(8)
    df = spark.createDataFrame(
        [(make_corrupted_document(rng),) for _ in range(20_000)], "body string"
    )
    parsed_rows = df.select("body", payload.parse("body", SCHEMA)).collect()
    assert 0.3 < sum(row.well_formed for row in parsed_rows) / len(parsed_rows) < 0.7
    assert [row for row in parsed_rows if row[1:] != parse_in_python(row.body)] == []
