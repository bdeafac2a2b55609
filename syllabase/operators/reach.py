"""Exact distinct counts over a many-to-many join, without expanding the pairs of hot join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    struct,
)
from pyspark.sql.types import ArrayType

from syllabase.operators.joins import lookup_join, salted_join
from syllabase.scratch import materialize_all

# A join key is a hub (hot key) if it has more than this many rows on both sides. Any other key
# produces at most this many pairs per input row.
HUB_ROW_THRESHOLD = 32
# Sets of hubs are encoded as a bitmask in one signed 64-bit integer.
_HUB_BITS = 63


def count_reachable_targets(
    sources_df: DataFrame,
    targets_df: DataFrame,
    join_key: str,
    target_col: str,
    output_col: str,
) -> DataFrame:
    """Count the distinct `target_col` values that share a `join_key` value with each source.

    A source is identified by all its other columns, including nulls. Any additional columns of
    `targets_df` are target attributes, and the counts are grouped by them. Null join keys and null
    targets are ignored, and sources with no matches are omitted.

    The hottest keys (hubs) are not joined row by row. Sources and targets are grouped by their set
    of hubs, and the groups are joined instead. All other keys are joined row by row and contribute
    only the targets not already reached through a hub.
    """
    source_struct = struct(*sources_df.drop(join_key).columns).alias("_source")
    group_cols = targets_df.drop(join_key, target_col).columns
    left_df, right_df = materialize_all(
        sources_df.select(join_key, source_struct).dropna().distinct(),
        targets_df.dropna(subset=[join_key, target_col])
        .withColumnRenamed(target_col, "_target")
        .distinct(),
    )

    if hubs := _find_hubs(left_df, right_df, join_key):
        counts_df = _count_targets_with_hubs(
            left_df, right_df, join_key, group_cols, hubs
        )
    else:
        counts_df = _count_distinct_targets(
            left_df.join(right_df, join_key), group_cols
        )
    return counts_df.select("_source.*", *group_cols, col("_reached").alias(output_col))


def _find_hubs(left_df: DataFrame, right_df: DataFrame, join_key: str) -> list:
    def find_hot_keys(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.groupBy(join_key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > HUB_ROW_THRESHOLD)
        )

    pair_count = col("_left").cast("double") * col("_right")
    ranked_df = (
        find_hot_keys(left_df, "_left")
        .join(find_hot_keys(right_df, "_right"), join_key)
        .orderBy(pair_count.desc(), join_key)
    )
    return [row[join_key] for row in ranked_df.take(_HUB_BITS)]


def _count_targets_with_hubs(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    group_cols: list[str],
    hubs: list,
) -> DataFrame:
    bits = lit([1 << index for index in range(len(hubs))]).cast("array<bigint>")
    # A map lookup casts the join key to the map's key type, so that type must fit both sides' keys.
    key_type = (
        left_df.select(join_key).union(right_df.select(join_key)).schema[0].dataType
    )
    hub_to_bit = map_from_arrays(lit(hubs).cast(ArrayType(key_type)), bits)
    hub_bit = coalesce(hub_to_bit[col(join_key)], lit(0))
    source_masks_df, target_masks_df = materialize_all(
        left_df.groupBy("_source").agg(bit_or(hub_bit).alias("_source_hubs")),
        right_df.groupBy("_target", *group_cols).agg(
            bit_or(hub_bit).alias("_target_hubs")
        ),
    )
    shared_mask = col("_source_hubs").bitwiseAND(col("_target_hubs"))

    source_groups_df = source_masks_df.select("_source_hubs").distinct()
    target_groups_df = target_masks_df.groupBy("_target_hubs", *group_cols).count()
    group_pairs_df = salted_join(
        source_groups_df.withColumn(
            "_bit", _explode_bitmask(col("_source_hubs"), bits)
        ),
        target_groups_df.withColumn(
            "_bit", _explode_bitmask(col("_target_hubs"), bits)
        ),
        "_bit",
    )
    # Two groups match once per shared hub; keep only the lowest set bit to avoid double counting.
    unique_pairs_df = group_pairs_df.filter(
        col("_bit") == shared_mask.bitwiseAND(-shared_mask)
    )
    group_counts_df = unique_pairs_df.groupBy("_source_hubs", *group_cols).agg(
        F.sum("count").alias("_reached")
    )
    hub_counts_df = lookup_join(
        source_masks_df, group_counts_df, "_source_hubs", "inner"
    )

    non_hub_pairs_df = salted_join(
        lookup_join(left_df.filter(hub_bit == 0), source_masks_df, "_source"),
        lookup_join(
            right_df.filter(hub_bit == 0), target_masks_df.drop(*group_cols), "_target"
        ),
        join_key,
    )
    non_hub_counts_df = _count_distinct_targets(
        non_hub_pairs_df.filter(shared_mask == 0), group_cols
    )
    all_counts_df = hub_counts_df.select(non_hub_counts_df.columns).unionByName(
        non_hub_counts_df
    )
    return all_counts_df.groupBy("_source", *group_cols).agg(
        F.sum("_reached").alias("_reached")
    )


def _explode_bitmask(mask: Column, bits: Column) -> Column:
    return explode(F.filter(bits, lambda bit: bit.bitwiseAND(mask) != 0))


def _count_distinct_targets(pairs_df: DataFrame, group_cols: list[str]) -> DataFrame:
    return pairs_df.groupBy("_source", *group_cols).agg(
        count_distinct("_target").alias("_reached")
    )
