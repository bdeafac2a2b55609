"""Compare plan contents: year-over-year changes, pairwise overlap and common disciplines."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, lit

from syllabase.functions.text import parse_integer
from syllabase.operators.joins import lookup_join
from syllabase.operators.sequences import Sequences
from syllabase.operators.similarity import find_similar_pairs
from syllabase.plans import landed
from syllabase.plans.detail.entities import plan_links
from syllabase.scratch import materialize
from syllabase.sources.feeds import DISCIPLINES, FIELDS_OF_STUDY
from syllabase.sources.landing import Landing

SIMILARITY_THRESHOLD = Fraction(4, 5)
COMMON_SHARE = Fraction(2, 100)


def programme_year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Count the disciplines each programme intake kept, added and dropped from the previous one."""
    landing = Landing(spark, source)
    intake_keys = ["edu_program_id", "selection_year"]
    year = parse_integer(col("selection_year")).alias("selection_year")
    listing_df = materialize(
        landed.read_plan_records(
            landing, FIELDS_OF_STUDY, *landed.get_entry_field_paths("id")
        )
    )
    descriptions_df = landed.read_current_descriptions(
        landing, *intake_keys, listing=listing_df
    ).select(col("id").alias("up_id"), "edu_program_id", year)
    descriptions_df = materialize(descriptions_df.dropna(subset=intake_keys))
    intake_sequences = Sequences.of(
        descriptions_df.select(intake_keys).distinct(), intake_keys[:1], intake_keys[1:]
    )
    year_pairs_df = (
        intake_sequences.previous(previous_year=col("selection_year")).rows().dropna()
    )

    plan_disciplines_df = lookup_join(
        plan_links(landed.get_latest_plans(listing_df)).dropna(),
        descriptions_df,
        "up_id",
        "inner",
    )
    current_df = materialize(
        plan_disciplines_df.select(*intake_keys, "wp_id").distinct()
    )
    renamed_df = current_df.withColumnRenamed("selection_year", "previous_year")
    previous_df = lookup_join(
        renamed_df, year_pairs_df, ["edu_program_id", "previous_year"], "inner"
    )

    in_current = isnotnull("now")
    in_previous = isnotnull("previous_year")
    joined_df = current_df.withColumn("now", lit(True)).join(
        previous_df, current_df.columns, "full"
    )
    counts_df = joined_df.groupBy(intake_keys).agg(
        count_if(in_current & in_previous).alias("kept"),
        count_if(~in_previous).alias("added"),
        count_if(~in_current).alias("dropped"),
    )
    return year_pairs_df.join(counts_df, intake_keys, "left").fillna(0)


def overlapping_plans(
    spark: SparkSession, source: str, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find pairs of current plans whose discipline sets have Jaccard similarity >= `threshold`."""
    plans_df = landed.read_current_plans(
        Landing(spark, source), *landed.get_entry_field_paths("id")
    )
    discipline_sets_df = plans_df.select(
        "id", landed.distinct_ids(DISCIPLINES).alias("wp_ids")
    )
    pairs_df = find_similar_pairs(discipline_sets_df, "id", "wp_ids", threshold)
    plan_pairs_df = pairs_df.withColumnsRenamed({"key_a": "plan_a", "key_b": "plan_b"})
    return plan_pairs_df.withColumn("overlap", col("shared") / col("combined"))


def approx_common_disciplines(
    spark: SparkSession, source: str, share: Fraction = COMMON_SHARE
) -> DataFrame:
    """Find the disciplines that appear in at least `share` of all plan records.

    Changing one of them rewrites every record that contains it. An estimate would be sufficient,
    but the counts are exact because they are cheap compared with parsing the pages.
    """
    plans_df = landed.read_plan_records(
        Landing(spark, source), *landed.get_entry_field_paths("id")
    )
    wp_ids = landed.distinct_ids(DISCIPLINES).alias("wp_ids")
    records_df = materialize(
        plans_df.select("response_id", "position", wp_ids).distinct()
    )
    by_discipline = records_df.select(explode("wp_ids").alias("wp_id")).groupBy("wp_id")
    is_common = (
        col("records") * share.denominator >= records_df.count() * share.numerator
    )
    return by_discipline.agg(count("*").alias("records")).filter(is_common)
