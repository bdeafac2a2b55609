"""Pipeline that builds a training mix from a raw corpus: four cleaning stages, then source mixing.

Each stage takes the session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last preserve the input columns.
Texts are never truncated, other columns pass through regardless of name, and empty input produces
empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from syllabase.llm import decontamination, jaccard, line_dedup, mixing, toxicity
from syllabase.llm.corpus import WORD_PATTERN, read_table, unpack_rows
from syllabase.llm.queries import (
    TOXICITY_THRESHOLD,
    plan_production_mixture,
    training_labels,
)
from syllabase.scratch import stored_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels.

    Null and empty texts are kept, and duplicate rows get the same result. If there are no labels,
    nothing is dropped.
    """
    model = toxicity.ToxicityModel.train(docs, training_labels(spark, sf_dir))
    scored_df = toxicity.score_toxicity(_pack_with_inputs(docs), model)
    return unpack_rows(scored_df.filter(col("score") < TOXICITY_THRESHOLD), "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line, and drop documents left without words.

    Texts that were null or had no words to begin with are kept. Among identical lines, the one with
    the smallest id is kept; among duplicate rows, one is kept. `n_chars` is updated to match the
    new text.
    """
    text = col("text")
    is_changed = col("n_removed") > 0
    deduped_df = line_dedup.dedup_lines(_pack_with_inputs(docs)).filter(
        ~is_changed | text.rlike(WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return unpack_rows(deduped_df, "text")
    n_chars = when(is_changed, length(text).cast(docs.schema["n_chars"].dataType))
    return unpack_rows(
        deduped_df, "text", n_chars=n_chars.otherwise(col("doc.n_chars"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking documents with word 5-gram Jaccard similarity >= 0.8.

    The smallest id is kept, with nulls last. Texts without words are always kept; other duplicate
    rows are reduced to one.
    """
    return jaccard.deduplicate_by_similarity(docs, words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with different parameters.

    Null and empty texts are kept, and duplicate rows get the same result. If the benchmark is
    empty, nothing is dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; `epoch` numbers the copies.

    Texts without words are dropped, null is treated as a separate source, and duplicate rows are
    sampled together.
    """
    mixed_df = mixing.repeat_documents(
        plan_production_mixture(_pack_with_inputs(docs, "source"))
    )
    return unpack_rows(mixed_df, "text", "epoch")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from `documents`, materializing each stage before the next runs."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


@stored_result
def _run_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def _pack_with_inputs(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and pack the rest into `doc`, so outputs cannot overwrite it."""
    doc_struct = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", *extra_cols, doc_struct.alias("doc"))
