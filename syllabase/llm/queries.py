"""Jobs that run each corpus operator on a full table with production parameters.

Each job returns one row per document. `folder` contains the Parquet tables `documents`, `labels`
and `benchmark`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from syllabase.llm import (
    decontamination,
    jaccard,
    line_dedup,
    mixing,
    personal_data,
    quality,
    substring_dedup,
    token_counts,
    toxicity,
)
from syllabase.llm.corpus import is_held_out, read_table
from syllabase.scratch import materialize

SURROGATE_SECRET_SETTING = "spark.syllabase.surrogates.secret"
TOXICITY_THRESHOLD = 0.5

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training labels, excluding the 20% holdout set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def plan_production_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture of 150% of the corpus, with source weights 5, 2, 1 and at most two epochs."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mixture(docs, weights, MIX_BUDGET, MAX_EPOCHS)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with its PII replaced, plus the number and kinds of replaced mentions."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, None)
    docs = personal_data.replace_personal_data(_read_documents(spark, folder), secret)
    n_replaced = size("replaced").cast("long").alias("n_replaced")
    return docs.select(
        "doc_id", "text", n_replaced, array_join("replaced", ",").alias("kinds")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the holdout set."""
    docs = _read_documents(spark, folder)
    model = toxicity.ToxicityModel.train(docs, training_labels(spark, folder))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and largest token overlap."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contamination(
        _read_documents(spark, folder), benchmark
    ).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        zeroifnull(array_max("leaks.matched_tokens"))
        .cast("long")
        .alias("matched_tokens"),
        array_contains("leaks.reparameterised", True).alias("reparameterised"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the training mixture, along with its source's target."""
    plan = plan_production_mixture(_read_documents(spark, folder, "source"))
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows; return word counts and a digest of the remaining text."""
    docs = substring_dedup.remove_duplicate_substrings(
        _read_documents(spark, folder), window=35
    )
    normalized_text = trim(regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return docs.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each text the lines that are within one word edit of an earlier line."""
    return line_dedup.dedup_lines(_read_documents(spark, folder), max_edits=1)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    docs = jaccard.assign_similarity_groups(
        _read_documents(spark, folder), words=3, percent=90
    )
    return docs.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document against the fixed rules and those calibrated for its language."""
    metrics = materialize(
        quality.compute_quality_metrics(_read_documents(spark, folder, "lang")).drop(
            "text"
        )
    )
    cutoffs = quality.calibrate(metrics, training_labels(spark, folder))
    results = quality.apply_rules(metrics, cutoffs)
    return results.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length.

    `tokenizers` is the directory containing the tokenizer file; it defaults to `$TOKENIZER_DIR`.
    """
    path = Path(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = token_counts.count_tokens(
        _read_documents(spark, folder), token_counts.Vocabulary.load(path)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def _read_documents(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *more)
