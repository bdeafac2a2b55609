"""Generator expressions that expand one row into multiple rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def unpivot_columns(columns_by_label: Mapping[str | int, Column]) -> Column:
    """Unpivot columns into one (label, value) row each. Use `alias` to name the two outputs."""
    pairs = [
        struct(lit(label).alias("label"), value.alias("value"))
        for label, value in columns_by_label.items()
    ]
    return inline(array(*pairs))
