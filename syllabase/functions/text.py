"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    count,
    lit,
    regexp_substr,
    sort_array,
    when,
)

MAX_INTEGER_DIGITS = 18
INTEGER_PATTERN = rf"\A-?[0-9]{{1,{MAX_INTEGER_DIGITS}}}\z"


def parse_integer(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits with an optional minus sign as a bigint; otherwise return null."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def first_digits(text: Column) -> Column:
    """Extract the first sequence of ASCII digits, or null if there is none."""
    return regexp_substr(text, lit("[0-9]+"))


def is_filled(text: Column) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join first and last name with a space. A null name is treated as empty; the space is kept."""
    return concat_ws("", first_name, lit(" "), last_name)


def concat_sorted(values: Column, separator: str) -> Column:
    """Aggregate non-null values into a sorted, delimited string, or null if there are none.

    Duplicates are kept and every value is collected into a single cell, so reduce the input to one
    row per list item first.
    """
    sorted_values = sort_array(collect_list(values)).cast("array<string>")
    return when(count(values) > 0, array_join(sorted_values, separator))
