"""Mix sources to target weights by capped water-filling. Only built-in expressions are used.

Each source is allocated a share of a word budget in proportion to its weight. Sources that would be
repeated more than `max_epochs` times are capped, and the excess is redistributed to the others by
weight until no source exceeds its cap. A source then contributes all its documents once per full
epoch, plus a seeded sample for the fractional epoch.

The sample is a prefix of a seeded ordering, so one row per source defines the cutoff and documents
can be selected map-side. The ordering is split into hash buckets (the `lot` column) whose word
counts are summed; only the bucket that contains the cutoff is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from syllabase.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    key_columns,
    pack_rows,
    text_or_empty,
    unpack_rows,
    split_words,
)
from syllabase.operators.joins import lookup_join
from syllabase.operators.sequences import Sequences
from syllabase.scratch import materialize, stored_result

# Each source's documents are hashed into 2 ** LOT_BITS buckets.
LOT_BITS = 10

_SAMPLING_ORDER = ("draw", *KEY_COLUMNS)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, ordering sources by code point, nulls last."""
    sources = docs.select(isnull("source").alias("is_null"), "source").distinct()
    ranked = (
        Sequences.of(materialize(sources), [], ["is_null", "source"])
        .numbered("rank")
        .rows()
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("rank") - 1) % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mixture. `docs` needs a `source` column.

    `weights` has `source` and `weight` columns. Weights of duplicate sources are summed, and sources
    without a positive weight are excluded. Null is treated as a regular source. `budget` is the
    mixture size as a multiple of the corpus size; if it is unreachable, each source stops at its cap.

    Adds the document's `size` in words, its source's `source_size` and `target`, and `repeats`.
    Documents are never split, so a source misses its target by at most half a document. Documents
    without words are never sampled. Rows with the same source, id and text are sampled as one unit.
    The result depends on `seed` but not on row order or partitioning.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget cannot be negative and max_epochs must be positive."
        )
    rows = _with_sampling_keys(pack_rows(docs), seed).withColumn(
        "origin", _source_join_key("doc.source")
    )
    rows = lookup_join(
        rows, _compute_quotas(docs, weights, budget, max_epochs, seed), "origin"
    )
    text = text_or_empty("doc.text")
    is_sampled = (col("lot") < col("last_lot")) | (
        struct(*_SAMPLING_ORDER) <= col("last")
    )
    repeats = when(
        text.rlike(WORD_PATTERN), col("epochs") + when(is_sampled, 1).otherwise(0)
    )
    rows = rows.withColumns(
        {"size": _word_count(text), "repeats": repeats.otherwise(0)}
    )
    return unpack_rows(rows, "size", "source_size", "target", "repeats")


def repeat_documents(plan: DataFrame) -> DataFrame:
    """Build the mixture by exploding each plan row `repeats` times, with a 1-based `epoch`."""
    selected = plan.filter(col("repeats") > 0)
    return selected.withColumn("epoch", explode(sequence(lit(1), col("repeats"))))


def water_fill(sources: DataFrame, words: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` share of `words`, given its `source_size` and `weight`.

    The water level is the number of words per unit of weight. Each iteration caps the sources that
    reach their limit and raises the level by their excess; it needs only two sums over the sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (level * weight >= cap)
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)), F.sum(when(~is_capped, weight))
        ).first()
        if not uncapped_weight or (words - capped_words) / uncapped_weight <= level:
            return sources.withColumn("target", least(level * weight, cap))
        level = (words - capped_words) / uncapped_weight


@stored_result
def _compute_quotas(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return one row per source with its size, `target`, full `epochs` and sample cutoff."""
    source_key = _source_join_key("source").alias("origin")
    total_words = F.sum("words")
    doc_sizes = _with_sampling_keys(
        materialize(
            docs.select(source_key, *key_columns(), _word_count(text_or_empty()))
        ),
        seed,
    )
    buckets = materialize(
        doc_sizes.groupBy("origin", "lot").agg(total_words.alias("words"))
    )

    source_weights = weights.filter(col("weight") > 0).groupBy(source_key)
    source_weights = source_weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = buckets.groupBy("origin").agg(total_words.alias("source_size"))
    sources = materialize(
        sources.join(source_weights, "origin", "left").fillna(0.0, ["weight"])
    )
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = water_fill(sources, budget * corpus_size, max_epochs)

    sample_size = try_mod("target", "source_size")
    epochs = F.round(try_divide(col("target") - sample_size, "source_size")).cast("int")
    quotas = targets.withColumns({"sample": sample_size, "epochs": epochs})
    return quotas.join(
        _find_sample_cutoffs(doc_sizes, lookup_join(buckets, quotas, "origin")),
        "origin",
        "left",
    )


def _find_sample_cutoffs(doc_sizes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each source's cutoff bucket (`last_lot`) and the last sort key sampled (`last`)."""
    words = col("words")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("origin").orderBy("lot")) - words
    )
    buckets = buckets.withColumn("lacking", col("sample") - preceding_words)
    cutoff_buckets = buckets.filter("lacking >= 0 AND lacking < words").select(
        "origin", "lot", "lacking"
    )
    rows = lookup_join(
        doc_sizes, materialize(cutoff_buckets), ["origin", "lot"], "inner"
    )
    sampling_units = rows.groupBy(*cutoff_buckets.columns, *_SAMPLING_ORDER).agg(
        F.sum(words).alias("words")
    )
    running_totals = Sequences.of(
        materialize(sampling_units), ["origin"], _SAMPLING_ORDER
    ).running_total(drawn=words)
    sampled_key = when(
        col("drawn") - words / 2 < col("lacking"), struct(*_SAMPLING_ORDER)
    )
    by_source = running_totals.rows().groupBy("origin", col("lot").alias("last_lot"))
    return by_source.agg(F.max(sampled_key).alias("last"))


def _with_sampling_keys(rows: DataFrame, seed: int) -> DataFrame:
    """Add each document's seeded hash (`draw`) and its bucket (`lot`), the hash's leading bits."""
    sampling_hash = xxhash64(lit(seed), *KEY_COLUMNS)
    return rows.withColumns(
        {"draw": sampling_hash, "lot": shiftright(sampling_hash, 64 - LOT_BITS)}
    )


def _word_count(text: Column) -> Column:
    return size(split_words(text)).cast("long").alias("words")


def _source_join_key(source: str) -> Column:
    """Encode the source column as a non-null join key."""
    return coalesce(concat(lit("="), col(source).cast("string")), lit(""))
