"""Exact medians computed without collecting all of a key's values in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from syllabase.operators.joins import lookup_join
from syllabase.operators.sequences import Sequences


def exact_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Compute the exact median per key, ignoring null keys and values.

    For an even count, the result is the mean of the two middle values.

    Spark's built-in `median` holds all values of a key in one task's memory. This instead counts
    each distinct value and uses cumulative counts to locate the middle. The input is scanned
    several times.
    """
    counts_df = df.dropna(subset=[key, value_col]).groupBy(key, value_col).count()
    totals_df = counts_df.groupBy(key).agg(F.sum("count").alias("total"))
    cumulative_df = (
        Sequences.of(counts_df, [key], [value_col])
        .running_total(upto=col("count"))
        .rows()
    )
    middle_values_df = lookup_join(cumulative_df, totals_df, key).filter(
        "total BETWEEN 2 * (upto - count) AND 2 * upto"
    )
    return middle_values_df.groupBy(key).agg(avg(value_col).alias(output_col))
