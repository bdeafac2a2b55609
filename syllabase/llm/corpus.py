"""Shared helpers for corpus operators: table loading, word tokenization and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    count,
    crc32,
    get,
    least,
    lit,
    replace,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from syllabase.operators.joins import lookup_join
from syllabase.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite document key: the id plus a text hash, which distinguishes texts that share an id.
KEY_COLUMNS = ("id", "variant")
# Replaces a null `doc_id` in the key so that the document can be joined and sorts last.
NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on whitespace. Equivalent to matching `WORD_PATTERN`, without the regex cost."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def window_starts(items: Column, length: int | Column) -> Column:
    """Return the 1-based start positions of all sliding windows of `length` array elements."""
    last_start = size(items) - length + 1
    return when(last_start > 0, sequence(lit(1), last_start)).otherwise(array())


def count_covered_positions(starts: Column, length: int) -> Column:
    """Count the positions covered by windows of `length`, given their `starts` in ascending order."""

    def coverage_increments(positions: Column) -> Column:
        return transform(
            positions, lambda x, i: least(x - get(positions, i - 1), lit(length))
        )

    return aggregate(
        evaluate_once(starts, coverage_increments), lit(0), lambda acc, x: acc + x
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split whose labels are reserved for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def key_columns() -> list[Column]:
    """Return the expressions that compute `KEY_COLUMNS` from a document row."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("id"), xxhash64(col("text").cast("string")).alias("variant")]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document key and the text, replacing null text with an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the key and nest each row in a `doc` struct to avoid intermediate column name clashes."""
    return docs.select(*key_columns(), struct("*").alias("doc"))


def unpack_rows(rows: DataFrame, *kept: str, **computed: Column) -> DataFrame:
    """Flatten the `doc` struct, then add or overwrite the `kept` and `computed` columns."""
    result_columns = {name: col(name) for name in kept} | computed
    doc_columns = [
        (
            result_columns.pop(name.lower()).alias(name.lower())
            if name.lower() in result_columns
            else col("doc")[name].alias(name)
        )
        for name in rows.schema["doc"].dataType.names
    ]
    return rows.select(
        *doc_columns, *[column.alias(name) for name, column in result_columns.items()]
    )


def join_results(packed: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` on the document key. `results` must have at most one row per key."""
    return lookup_join(packed, results, KEY_COLUMNS)


def deduplicate_by_key(packed: DataFrame) -> DataFrame:
    """Keep the first row per key, ordered by non-text columns. Duplicates are pruned pre-shuffle."""
    tiebreaker = to_json(col("doc").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(tiebreaker)
    )
    return packed.withColumn("place", row_number).filter("place = 1").drop("place")


def filter_duplicate_keys(
    rows: DataFrame, key: str, **aggregations: Column
) -> DataFrame:
    """Keep the rows whose `key` occurs more than once, and add the per-key `aggregations`.

    The input is scanned twice, so pass a materialized DataFrame.
    """
    agg_columns = [column.alias(name) for name, column in aggregations.items()]
    key_stats = rows.groupBy(key).agg(count("*").alias("_rows"), *agg_columns)
    return lookup_join(
        rows, materialize(key_stats.filter("_rows > 1").drop("_rows")), key, "inner"
    )


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows uniformly and deterministically, using a hash of all columns."""
    unit_hash = shiftrightunsigned(xxhash64(*rows.columns), 11) / 2.0**53
    # Pre-filter so that the final selection, which runs in a single task, scales with `max_rows`.
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return rows.filter(unit_hash < fraction).orderBy(unit_hash).limit(max_rows)
