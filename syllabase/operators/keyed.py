"""Helpers for selecting one row per key.

These use aggregations rather than windows: each task aggregates its own rows before the shuffle,
so a hot key shuffles at most one row per task. Null is treated as a regular key value.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, min_by, struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest `order_by` for each key. Nulls count as oldest."""
    return _pick_row_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def least(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first full row for each key, sorted by `order_by` ascending with nulls last."""
    sort_key = struct(
        *[part for name in order_by for part in (isnull(name), col(name))]
    )
    return _pick_row_per_key(df, keys, min_by(_non_key_struct(df, keys), sort_key))


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def compute_row_deltas(
    before_df: DataFrame, after_df: DataFrame, before_weight: Column | int = 1
) -> DataFrame:
    """Return the rows whose occurrence count changed, with the difference as `delta`.

    Rows are compared on the columns of `after_df`. Each row of `before_df` is counted
    `before_weight` times.
    """
    negated_df = before_df.select(
        *after_df.columns, (-lit(before_weight)).alias("delta")
    )
    signed_df = negated_df.union(after_df.withColumn("delta", lit(1)))
    return (
        signed_df.groupBy(after_df.columns)
        .agg(F.sum("delta").alias("delta"))
        .filter("delta != 0")
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[name for name in df.columns if name not in keys])


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    aggregated_df = df.groupBy(*keys).agg(agg_expr.alias("_row"))
    return aggregated_df.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )
