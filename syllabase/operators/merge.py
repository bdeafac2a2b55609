"""Merge a batch into a target table. As in SQL, keys containing a null never conflict."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from syllabase.operators.joins import lookup_join, anti_join
from syllabase.operators.keyed import any_null, get_latest_records, least, union_by_name
from syllabase.operators.sequences import Sequences
from syllabase.scratch import materialize


def enforce_unique_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key (the first by `order_by`, if given) and all rows with a null key."""
    has_null_key = any_null(keys)
    keyed_df = df.filter(~has_null_key)
    deduped_df = (
        least(keyed_df, keys, order_by)
        if order_by
        else keyed_df.dropDuplicates(list(keys))
    )
    return deduped_df.unionByName(df.filter(has_null_key))


def upsert(target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target with the batch upserted, replacing matched rows in full.

    The batch must have at most one row per key.
    """
    row_struct = struct(*target_df.columns)
    old_df = target_df.select(*keys, row_struct.alias("_old"))
    new_df = batch_df.select(*keys, row_struct.alias("_new"))
    joined_df = old_df.join(new_df, list(keys), "full")
    return joined_df.select(coalesce("_new", "_old").alias("_row")).select("_row.*")


def merge_layers(
    layers: Sequence[DataFrame], key: str, cutoff_col: str | None = None
) -> DataFrame:
    """Union layers so that a key's rows in one layer override its rows in all earlier layers.

    With `cutoff_col`, a layer only overrides rows at or above its minimum value of that column for
    the key. Only the later layers' keys are aggregated, so the first layer is not shuffled as long
    as those keys are few.
    """
    indexed_layers = [
        df.withColumn("_layer", lit(index)) for index, df in enumerate(layers)
    ]
    position = col(cutoff_col) if cutoff_col else lit(0)
    overrides_df = (
        union_by_name(indexed_layers[1:]).groupBy(key, "_layer").agg(F.min(position))
    )
    is_overridden = expr(f"{key} = _key AND _layer < _by") & (position >= col("_from"))
    merged_df = lookup_join(
        union_by_name(indexed_layers),
        overrides_df.toDF("_key", "_by", "_from"),
        is_overridden,
        "left_anti",
    )
    return merged_df.drop("_layer")


def get_rows_to_upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest batch row for each key, if the key is new or its target row is older.

    `order_by` must identify a delivered row and determines which row is newer. Late, duplicate and
    replayed rows therefore have no effect, and batches can be applied in any order.
    """
    merge_keys = [*keys, "_keyless"]
    version = struct(*order_by)
    latest_df = get_latest_records(
        _with_null_key_identity(batch_df.select(target_df.columns), keys, order_by),
        merge_keys,
        order_by,
    )
    existing_df = _with_null_key_identity(target_df, keys, order_by).select(
        struct(*merge_keys).alias("_known"), version.alias("_known_place")
    )
    is_outdated = (struct(*merge_keys) == col("_known")) & (
        version <= col("_known_place")
    )
    return latest_df.join(existing_df, is_outdated, "left_anti").drop("_keyless")


def deduplicate_keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by `order_by`, and one copy of each row with a null key."""
    return get_latest_records(
        _with_null_key_identity(df, keys, order_by), [*keys, "_keyless"], order_by
    ).drop("_keyless")


def get_rows_to_insert(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first batch row for each key that is not already in the target.

    `order_by` must identify a delivered row, so that a row with a null key is inserted only once.
    """
    batch_df = _with_null_key_identity(
        batch_df.select(target_df.columns), keys, order_by
    )
    deduped_df = least(batch_df, [*keys, "_keyless"], order_by)
    return null_safe_anti_join(
        deduped_df,
        _with_null_key_identity(target_df, keys, order_by),
        [*keys, "_keyless"],
    ).drop("_keyless")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_cols: Sequence[str]
) -> DataFrame:
    """Return the left rows with no match in `right_df` on `join_cols`, treating nulls as equal."""
    join_key = struct(*join_cols).alias("_values")
    return anti_join(
        left_df.select("*", join_key), right_df.select(join_key), "_values"
    ).drop("_values")


def continue_numbering(
    target_df: DataFrame,
    new_df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    start: int = 1,
) -> DataFrame:
    """Assign consecutive ids in `id_col`, after the target's maximum and no lower than `start`."""
    max_id = target_df.agg(greatest(F.max(id_col), lit(start - 1))).scalar()
    numbered_df = Sequences.of(new_df, [], order_by).numbered(id_col).rows()
    return numbered_df.withColumn(id_col, col(id_col) + max_id)


def upsert_dimension(
    target_df: DataFrame,
    batch_df: DataFrame,
    natural_key: str,
    surrogate_key: str = "id",
) -> DataFrame:
    """Upsert a batch into a dimension table, preserving existing surrogate keys.

    Batch rows that share a natural key are deduplicated to the first when sorted by the attribute
    columns. Each distinct row with a null natural key is a separate dimension member.
    """
    attribute_cols = [
        name for name in target_df.columns if name not in (natural_key, surrogate_key)
    ]
    deduped_df = least(
        _with_null_key_identity(batch_df, [natural_key], attribute_cols),
        [natural_key, "_keyless"],
        attribute_cols,
    )
    existing_df = _with_null_key_identity(target_df, [natural_key], attribute_cols)
    merged_df = (
        existing_df.unionByName(deduped_df, allowMissingColumns=True)
        .groupBy(natural_key, "_keyless")
        .agg(
            F.max(surrogate_key).alias(surrogate_key),
            max_by(struct(*attribute_cols), isnull(surrogate_key)).alias("_newest"),
        )
    )
    merged_df = materialize(merged_df.select(surrogate_key, natural_key, "_newest.*"))
    new_df = merged_df.filter(isnull(surrogate_key)).drop(surrogate_key)
    numbered_df = continue_numbering(
        target_df, new_df, surrogate_key, [natural_key, *attribute_cols]
    )
    return merged_df.filter(isnotnull(surrogate_key)).unionByName(numbered_df)


def _with_null_key_identity(
    df: DataFrame, keys: Sequence[str], identity_cols: Sequence[str]
) -> DataFrame:
    """Add `_keyless`, a fallback key for rows with a null key. It is null for all other rows."""
    return df.withColumn("_keyless", when(any_null(keys), struct(*identity_cols)))
