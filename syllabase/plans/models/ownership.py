"""Predict a discipline's owning unit from its title.

The model is a table with one rule per word: the unit that uses the word most, weighted by its
share of the word's occurrences. A title is classified by a weighted vote of its words. The number
of units and the vocabulary both grow with the university, so training and inference use joins and
the model never has to fit in one process. One rule per word also avoids join fan-out for words
that are common to all units.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from syllabase.catalog import UNIT_MODEL, UNIT_MODEL_ACCURACY
from syllabase.operators.joins import lookup_join
from syllabase.plans import landed
from syllabase.scratch import materialize
from syllabase.sources.landing import Landing
from syllabase.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Cross-validation: disciplines are hashed into folds by id, and each fold is held out in turn.
NUM_FOLDS = 10
# Fold number of the rules trained on all data, used for disciplines that no unit lists.
NO_FOLD = NUM_FOLDS

# Added to every title. Its zero-weight rule predicts the largest unit when no other word matches.
_FALLBACK_TOKEN = ""


def train_rules(unit_rows: DataFrame) -> DataFrame:
    """Learn a `unit_id` and `weight` per `fold` and `word` from `wp_id`, `wp_title`, `fak_id`."""
    examples = unit_rows.select("wp_id", "wp_title", "fak_id").distinct()
    words = examples.select(
        "fak_id", _assign_fold("wp_id").alias("own_fold"), _explode_words("wp_title")
    )
    out_of_fold_counts = array(
        *[count_if(col("own_fold") != fold) for fold in range(NUM_FOLDS + 1)]
    )
    counts = words.groupBy("word", "fak_id").agg(out_of_fold_counts.alias("without"))
    counts = counts.select(
        "word", "fak_id", posexplode("without").alias("fold", "uses")
    )
    top_unit_share = F.max("uses") / (F.sum("uses") + 1)
    return (
        counts.filter("uses > 0")
        .groupBy("fold", "word")
        .agg(
            min_by("fak_id", struct(-col("uses"), "fak_id")).alias("unit_id"),
            when(col("word") == _FALLBACK_TOKEN, 0)
            .otherwise(top_unit_share**2)
            .alias("weight"),
        )
    )


def predict_units(rules: DataFrame, disciplines: DataFrame) -> DataFrame:
    """Add `suggested_unit_id` to rows of `wp_id`, `title` and `listed_unit_id`.

    A discipline with a listed unit gets an out-of-fold prediction. The suggestion is null if there
    is no training data outside the discipline's own fold.
    """
    fold = when(isnull("listed_unit_id"), NO_FOLD).otherwise(_assign_fold("wp_id"))
    words = disciplines.select("wp_id", fold.alias("fold"), _explode_words("title"))
    matched_rules = lookup_join(words, rules, ["fold", "word"], "inner")
    votes = matched_rules.groupBy("wp_id", "unit_id").agg(
        F.sum("weight").alias("votes")
    )
    top_unit = min_by("unit_id", struct(-col("votes"), "unit_id")).alias(
        "suggested_unit_id"
    )
    return disciplines.join(votes.groupBy("wp_id").agg(top_unit), "wp_id", "left")


def suggest_discipline_unit(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Return the suggested unit and the listed unit for every discipline in the current plans.

    The model and its cross-validated accuracy are written to the warehouse.
    """
    landing = Landing(spark, source)
    store = Warehouse.at(spark, warehouse)
    unit_rows = materialize(
        landed.current_unit_rows(landing, "title").drop("fak_title")
    )
    rules = store.replace(UNIT_MODEL, train_rules(unit_rows))

    entries = landed.current_entries(landing, "title").filter(isnotnull("wp_id"))
    titles = entries.groupBy("wp_id").agg(F.min("title").alias("title"))
    owners = unit_rows.groupBy("wp_id").agg(F.min("fak_id").alias("listed_unit_id"))
    suggestions = predict_units(
        rules, materialize(titles.join(owners, "wp_id", "left"))
    )
    unit_or_fallback = coalesce("suggested_unit_id", _get_fallback_unit(unit_rows))
    suggestions = materialize(
        suggestions.withColumn("suggested_unit_id", unit_or_fallback)
    )

    is_correct = col("suggested_unit_id").eqNullSafe(col("listed_unit_id")).cast("int")
    labeled = suggestions.filter(isnotnull("listed_unit_id"))
    accuracy = labeled.agg(
        count("*").alias("judged"), avg(is_correct).alias("accuracy")
    )
    metrics = store.replace(UNIT_MODEL_ACCURACY, accuracy).first()
    log.info("accuracy on %s disciplines left out of training: %s", *metrics)
    return suggestions


def _get_fallback_unit(unit_rows: DataFrame) -> Column:
    """Return another discipline's unit, for datasets so small that they fall into a single fold."""
    owner_pair = struct("wp_id", "fak_id")
    min_max = unit_rows.agg(array(F.min(owner_pair), F.max(owner_pair))).scalar()
    candidates = [
        when(~min_max[i]["wp_id"].eqNullSafe(col("wp_id")), min_max[i]) for i in (0, 1)
    ]
    return coalesce(*candidates)["fak_id"]


def _assign_fold(id_col: str) -> Column:
    return pmod(xxhash64(id_col), lit(NUM_FOLDS)).cast("int")


def _explode_words(title_col: str) -> Column:
    words = split(lower(coalesce(title_col, lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return explode(array_union(words, lit([_FALLBACK_TOKEN]))).alias("word")
