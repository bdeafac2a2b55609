"""Strict JSON decoding against a declared schema, using only built-in expressions.

Missing keys and values of the wrong type decode to null. Integer fields accept quoted integers,
and string fields accept unquoted integers. A non-object array element decodes to all-null fields.

`from_json` is fast but cannot enforce these rules alone: it does not distinguish `true` from
`"true"`, and one mismatched element nulls the whole array. Parsing as a variant enforces them at
twice the cost. Each document is therefore parsed with `from_json` first, falling back to a variant
only if the result is ambiguous.
"""

import uuid
from collections.abc import Callable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from syllabase.functions.text import MAX_INTEGER_DIGITS, parse_integer

TEXT = StringType()
BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()

# Schemaless containers whose contents are passed through unchanged.
ANY_ARRAY = ArrayType(VariantType())
ANY_OBJECT = MapType(TEXT, VariantType())

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# Matches `from_json` output for an object, array, boolean or non-integer number in a string field.
_MAYBE_NON_STRING_PATTERN = (
    r'\A(?:[\[{]|(?:true|false|-0|"-?Infinity"|-?[0-9]++[.eE][-+eE0-9]+)\z)'
)
_BIGINT_OVERFLOW_PATTERN = r"^DECIMAL\((19|[23][0-9]),0\)$"
# Marks the end of the wrapped input. Randomized per process so it cannot collide with the data.
_END_SENTINEL = f"end{uuid.uuid4().hex}"

# Spark's JSON parser rejects 1,000 levels of nesting, and the wrapper uses one level.
MAX_DEPTH = 999


def object_schema(**fields: DataType) -> StructType:
    """Build the schema of a JSON object with the given fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_schema(**fields: DataType) -> ArrayType:
    """Build the schema of a JSON array of objects with the given fields."""
    return ArrayType(object_schema(**fields))


def prune_schema(schema: DataType, paths: list[str]) -> DataType:
    """Prune a schema to the given dotted paths. Pruned fields are skipped during decoding."""
    if "" in paths:
        return schema
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    subpaths: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths.setdefault(name, []).append(subpath)
    return object_schema(
        **{
            name: prune_schema(schema[name].dataType, subpaths[name])
            for name in subpaths
        }
    )


@cache
def parse(column: str, schema: DataType) -> Column:
    """Parse a JSON column into two columns: `well_formed` and the typed `document`.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input
    is wrapped in an array followed by a sentinel, which is the second element only if the input is
    exactly one value. The columns come from a single-row generator, which stops the optimizer from
    repeating the parse in every filter and join condition that references them.
    """
    attempts = [_parse_as_variant(col(column), schema)]
    schema_string = schema.simpleString()
    if (
        schema_string.startswith(("struct<", "array<struct<"))
        and "map<" not in schema_string
    ):
        attempts.insert(0, _parse_fast_path(col(column), schema))
    return inline(array(coalesce(*attempts)))


def decode(value: Column, schema: DataType) -> Column:
    """Decode a variant, such as an element of an `ANY_ARRAY`, to the given schema."""
    return _decode_at_path(value, "$", schema)


def to_json_column(name: str) -> Column:
    """Serialize a nested column to JSON under the same name, with null fields; null stays null."""
    return to_json(name, {"ignoreNullFields": "false"}).alias(name)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    # Check for containers first, because inferring their schema would traverse all their contents.
    variant_type = schema_of_variant(value)
    return (
        when(try_variant_get(value, "$", "struct<>").isNotNull(), "object")
        .when(try_variant_get(value, "$", "array<struct<>>").isNotNull(), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def exceeds_max_depth(text: Column) -> Column:
    """Return whether JSON text nests deeper than `MAX_DEPTH`, ignoring brackets inside strings."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    without_escapes = regexp_replace(text, r"\\.", "")
    brackets = split(regexp_replace(without_escapes, r'"[^"]*+"?|[^"\[\]{}]++', ""), "")
    return aggregate(brackets, lit([0, 0]), update_depth)[1] > MAX_DEPTH


def _parse_fast_path(text: Column, schema: DataType) -> Column:
    """Parse with `from_json`, returning null if the document needs the variant fallback."""

    def build_result(parsed: Column) -> Column:
        document = get(parsed[_END_SENTINEL], 0)
        sentinel = get(parsed[_END_SENTINEL], 1)
        is_well_formed = (
            parsed["misfit"].isNull()
            & (get(sentinel, 0) if is_array else sentinel)[_END_SENTINEL]
        )
        is_unambiguous = ~_has_ambiguous_leaf(document, schema).eqNullSafe(True)
        return when(
            is_well_formed & is_unambiguous,
            _parse_result(
                lit(True), _convert_leaves(document, schema, _cast_text_leaf)
            ),
        )

    is_array = isinstance(schema, ArrayType)
    record_schema = schema.elementType if is_array else schema
    schema_with_sentinel = StructType(
        [*record_schema, StructField(_END_SENTINEL, BOOLEAN)]
    )
    item_ddl = _ddl_with_leaf_type(
        schema_with_sentinel,
        lambda kind: "string" if kind in (BIGINT, INT) else kind.simpleString(),
    )
    sentinel_json = f'{{"{_END_SENTINEL}":true}}'
    if is_array:
        item_ddl = f"array<{item_ddl}>"
        sentinel_json = f"[{sentinel_json}]"
    wrapped = concat(lit(f'{{"{_END_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    return _evaluate_once(
        from_json(
            wrapped,
            f"{_END_SENTINEL} array<{item_ddl}>, misfit string",
            _STRICT_JSON_OPTIONS,
        ),
        build_result,
    )


def _parse_as_variant(text: Column, schema: DataType) -> Column:
    def build_result(parsed: Column) -> Column:
        is_well_formed = try_variant_get(parsed, "$[1]", "string").eqNullSafe(
            _END_SENTINEL
        )
        return _parse_result(
            is_well_formed,
            when(is_well_formed, _decode_at_path(parsed, "$[0]", schema)),
        )

    return _evaluate_once(
        try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))),
        build_result,
    )


def _decode_at_path(value: Column, path: str, schema: DataType) -> Column:
    extracted = try_variant_get(
        value, path, _ddl_with_leaf_type(schema, lambda _: "variant")
    )
    return _evaluate_once(
        extracted, lambda x: _convert_leaves(x, schema, _cast_variant_leaf)
    )


def _has_ambiguous_leaf(value: Column, schema: DataType) -> Column:
    """Return whether any leaf read as a string could decode differently depending on quoting."""
    match schema:
        case StringType():
            return value.rlike(_MAYBE_NON_STRING_PATTERN)
        case LongType():
            return octet_length(value) > MAX_INTEGER_DIGITS
        case StructType():
            field_checks = (
                _has_ambiguous_leaf(value[field.name], field.dataType)
                for field in schema
            )
            return reduce(or_, field_checks, lit(False))
        case ArrayType(elementType=StructType() as element_schema):
            return exists(value, lambda item: _has_ambiguous_leaf(item, element_schema))
        case _:
            return lit(False)


def _cast_text_leaf(leaf: Column, kind: DataType) -> Column:
    return parse_integer(leaf).try_cast(kind) if kind in (BIGINT, INT) else leaf


def _cast_variant_leaf(leaf: Column, kind: DataType) -> Column:
    variant_type = schema_of_variant(leaf)
    text = leaf.try_cast("string")
    if kind == TEXT:
        return when(
            variant_type.isin("STRING", "BIGINT")
            | variant_type.rlike(_BIGINT_OVERFLOW_PATTERN),
            text,
        )
    if kind in (BIGINT, INT):
        unquoted_integer = when(variant_type == "BIGINT", leaf.try_cast("bigint"))
        return unquoted_integer.when(
            variant_type == "STRING", parse_integer(text)
        ).try_cast(kind)
    if kind == BOOLEAN:
        return when(variant_type == "BOOLEAN", leaf.try_cast("boolean"))
    return leaf


def _convert_leaves(
    value: Column, schema: DataType, convert: Callable[[Column, DataType], Column]
) -> Column:
    """Recursively apply `convert` to every leaf of a value, preserving its structure."""

    def convert_struct(struct_col: Column, struct_schema: StructType) -> Column:
        return struct(
            *[
                _convert_leaves(struct_col[f.name], f.dataType, convert).alias(f.name)
                for f in struct_schema
            ]
        )

    match schema:
        case StructType():
            return when(value.isNotNull(), convert_struct(value, schema))
        case ArrayType(elementType=StructType() as element_schema):
            return transform(value, lambda item: convert_struct(item, element_schema))
        case _:
            return convert(value, schema)


def _ddl_with_leaf_type(schema: DataType, leaf_type: Callable[[DataType], str]) -> str:
    """Render the schema as DDL, mapping each leaf type through `leaf_type`."""
    match schema:
        case StructType():
            field_ddls = (
                f"`{field.name}`:{_ddl_with_leaf_type(field.dataType, leaf_type)}"
                for field in schema
            )
            return f"struct<{','.join(field_ddls)}>"
        case ArrayType():
            return f"array<{_ddl_with_leaf_type(schema.elementType, leaf_type)}>"
        case MapType():
            return schema.simpleString()
        case _:
            return leaf_type(schema)


def _parse_result(well_formed: Column, document: Column) -> Column:
    return struct(well_formed.alias("well_formed"), document.alias("document"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]
