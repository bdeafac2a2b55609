"""Exact set similarity self-join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from syllabase.operators.joins import lookup_join, salted_join
from syllabase.scratch import materialize

MAX_PAIR_SIGNATURE_SET_SIZE = 100


def find_similar_pairs(
    df: DataFrame, key: str, items_col: str, threshold: Fraction
) -> DataFrame:
    """Find all pairs of rows whose sets have a Jaccard similarity of at least `threshold` (> 0).

    `items_col` must be an array of distinct non-null values; empty sets match nothing. Returns
    `key_a` < `key_b`, with the intersection size as `shared` and the union size as `combined`.

    Identical sets are deduplicated before comparison. With each set's items sorted by ascending
    frequency, two similar sets must share an item in their prefixes (prefix filtering; Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Frequent items sort last, so
    they generate no candidates, but they still count when candidates are verified on the full sets.
    """
    non_empty_df = df.filter(array_size(items_col) > 0)
    keyed_sets_df = materialize(
        non_empty_df.select(key, sort_array(items_col).alias("items"))
    )
    sets_df = materialize(keyed_sets_df.groupBy("items").agg(F.min(key).alias("set")))
    set_keys_df = materialize(
        lookup_join(keyed_sets_df, sets_df, "items", "inner").select("set", key)
    )

    size = array_size("items")
    self_pairs_df = sets_df.select(
        col("set").alias("set_a"),
        col("set").alias("set_b"),
        size.alias("shared"),
        size.alias("combined"),
    )
    verified_df = _verify_candidates(
        _generate_candidate_pairs(sets_df, threshold), sets_df, threshold
    )
    left_expanded_df = lookup_join(
        set_keys_df.toDF("set_a", "one"),
        self_pairs_df.unionByName(verified_df),
        "set_a",
        "inner",
    )
    pairs_df = salted_join(
        materialize(left_expanded_df), set_keys_df.toDF("set_b", "other"), "set_b"
    )
    return pairs_df.filter("set_a != set_b OR one < other").select(
        least("one", "other").alias("key_a"),
        greatest("one", "other").alias("key_b"),
        col("shared").cast("bigint"),
        col("combined").cast("bigint"),
    )


def _generate_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of distinct sets that could meet the threshold, with the smaller set first."""
    exploded_df = sets_df.select("set", explode("items").alias("item"))
    frequencies_df = lookup_join(
        exploded_df, exploded_df.groupBy("item").count(), "item", "inner"
    )
    items_by_frequency = sort_array(collect_list(struct("count", "item")))["item"]
    sorted_sets_df = frequencies_df.groupBy("set").agg(
        items_by_frequency.alias("items")
    )
    signatures_df = materialize(_build_signatures(sorted_sets_df, threshold))

    overlap_bound, size = col("rest"), col("size")
    smaller_side_df = signatures_df.filter(
        _meets_threshold(overlap_bound, 2 * size - overlap_bound, threshold)
    )
    matches_df = salted_join(
        smaller_side_df.toDF("signature", "set_a", "size_a", "rest_a"),
        signatures_df.toDF("signature", "set_b", "size_b", "rest_b"),
        "signature",
    )
    max_overlap = least("rest_a", "rest_b")
    is_ordered = expr("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
    can_meet_threshold = _meets_threshold(
        max_overlap, col("size_a") + col("size_b") - max_overlap, threshold
    )
    return (
        matches_df.filter(is_ordered & can_meet_threshold)
        .select("set_a", "set_b")
        .distinct()
    )


def _build_signatures(sorted_sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's prefix signatures, with an upper bound on the overlap as `rest`.

    A signature hashes the first two items that a set could share with a similar one, which is
    selective even if each item is frequent. Single-item signatures are used where an overlap of
    one item could be enough, and for large sets, which would generate too many item pairs.
    """
    size, item = col("size"), col("item")
    exploded_df = sorted_sets_df.select(
        "*", array_size("items").alias("size"), posexplode("items").alias("at", "item")
    )
    suffix_size = size - col("at")
    min_match_size = floor(size * float(threshold))
    small_set_limit = int(1 / threshold)
    single_items_df = exploded_df.filter(
        (min_match_size <= small_set_limit) | (size > MAX_PAIR_SIGNATURE_SET_SIZE)
    )
    item_pairs_df = exploded_df.filter(
        (size > small_set_limit) & (min_match_size <= MAX_PAIR_SIGNATURE_SET_SIZE)
    )
    item_pairs_df = item_pairs_df.withColumn(
        "earlier", explode(F.slice("items", 1, "at"))
    )
    hashed_df = single_items_df.select(xxhash64(item), "set", size, suffix_size).union(
        item_pairs_df.select(xxhash64("earlier", item), "set", size, suffix_size + 1)
    )
    signatures_df = hashed_df.toDF("signature", "set", "size", "rest")
    return signatures_df.filter(_meets_threshold(col("rest"), size, threshold))


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in ("a", "b"):
        side_df = sets_df.select(
            col("set").alias(f"set_{side}"), col("items").alias(side)
        )
        candidates_df = lookup_join(candidates_df, side_df, f"set_{side}", "inner")
    intersection_size = array_size(array_intersect("a", "b"))
    union_size = array_size("a") + array_size("b") - intersection_size
    overlaps_df = candidates_df.withColumns(
        {"shared": intersection_size, "combined": union_size}
    ).drop("a", "b")
    return overlaps_df.filter(
        _meets_threshold(col("shared"), col("combined"), threshold)
    )


def _meets_threshold(
    intersection_size: Column, union_size: Column, threshold: Fraction
) -> Column:
    return intersection_size * threshold.denominator >= union_size * threshold.numerator
