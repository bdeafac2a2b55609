"""Joins that tolerate skewed join keys.

No broadcast hints are used; Spark chooses between a broadcast and a shuffle from measured sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from syllabase.scratch import materialize
from syllabase.session import get_shuffle_partitions

# In a many-to-many join, a key's rows on each side are split into salt buckets of about this size.
ROWS_PER_SALT_BUCKET = 1_000

_MAX_PARTITIONS = 2**31 - 1


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join `df`, which may be skewed, to a `lookup_df` with few rows per key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a
    shuffle, which is not true of a table just aggregated by the join key. The `coalesce` merges no
    partitions; it discards the lookup table's known partitioning so the skew split can still apply.
    """
    on = on if isinstance(on, str | Column) else list(on)
    return df.join(lookup_df.coalesce(_MAX_PARTITIONS), on, how)


def semi_join(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key exists in `other`. Null keys never match."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, other: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose join key is not in `other`, like NOT EXISTS. Null keys are kept."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_anti").select(
        df.columns
    )


def not_in(df: DataFrame, other: DataFrame, on: str) -> DataFrame:
    """Apply SQL NOT IN: a null in `other` drops all rows, and null keys pass only if it is empty.

    Unlike Spark's built-in NOT IN, this does not force a broadcast of `other` regardless of size.
    """
    has_null = other.agg(bool_or(isnull(on))).scalar()
    passes_null_check = has_null.isNull() | (~has_null & col(on).isNotNull())
    return anti_join(df, other, on).filter(passes_null_check)


def salted_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Inner join with salting, for keys that may have many rows on both sides.

    Such keys skew the join output, which AQE cannot detect. Their rows are split into salt buckets,
    and each pair of left and right buckets is joined independently. Both inputs are read twice, so
    they should be materialized or cheap to compute.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    num_buckets = least(ceil(count("*") / ROWS_PER_SALT_BUCKET), lit(num_partitions))
    left_buckets = left.groupBy(*on).agg(num_buckets.alias("_across"))
    right_buckets = right.groupBy(*on).agg(num_buckets.alias("_down"))
    skewed_keys = materialize(
        left_buckets.join(right_buckets, list(on)).filter(
            col("_across") * col("_down") > 1
        )
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(on))
    salted_key = [*on, "_across", "_down"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        # Include the partition id in the salt so that identical rows also spread across buckets.
        salted = df.withColumn("_salt", xxhash64(*df.columns, spark_partition_id()))
        with_bucket_counts = lookup_join(salted, skewed_keys, on).fillna(
            1, [salt_col, replica_col]
        )
        return with_bucket_counts.select(
            *df.columns,
            pmod("_salt", col(salt_col)).alias(salt_col),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        ).repartition(num_partitions, *salted_key)

    joined = salt_and_replicate(left, "_across", "_down").join(
        salt_and_replicate(right, "_down", "_across"), salted_key
    )
    return joined.drop("_across", "_down")


def diff_by_key(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys that were 'added', 'dropped' or 'changed' between two tables with unique keys.

    `changed_columns` lists the columns that differ in a changed row. Value comparison is null-safe.
    """
    old, new = col("_old"), col("_new")
    joined = before.select(*keys, struct(*compare_cols).alias("_old")).join(
        after.select(*keys, struct(*compare_cols).alias("_new")), list(keys), "full"
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("changed")
    )
    changed_cols = [
        when(~old[name].eqNullSafe(new[name]), name) for name in compare_cols
    ]
    return joined.filter(~old.eqNullSafe(new)).select(
        *keys,
        change_type.alias("change"),
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )
