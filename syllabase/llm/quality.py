"""Quality filters calibrated to bound the false rejection rate. Only built-in expressions are used.

A rule rejects a document whose signal exceeds a cutoff. Cutoffs are calibrated per stratum, such as
a language, on labelled documents, as in Angelopoulos et al., "Learn then Test" (2021): a cutoff is
certified if an exact binomial test shows that its rejection rate on good documents is within the
rule's share of `risk`. The tests for one rule are nested and need no multiple-testing correction;
the Bonferroni correction is applied across rules and strata.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    length,
    lit,
    log,
    map_from_entries,
    max_by,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from syllabase.llm.corpus import (
    WORD_PATTERN,
    count_covered_positions,
    evaluate_once,
    pack_rows,
    text_or_empty,
    unpack_rows,
    split_words,
)
from syllabase.operators.joins import lookup_join
from syllabase.scratch import materialize, stored_result

# Parameters of the fixed rules, which apply regardless of the labels.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each calibrated rule's signal is the ratio of two counts, in thousandths rounded up.
SIGNALS = {
    "symbols": ("n_symbols", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "duplicate_words": ("n_dup_words", "n_words"),
}
_QUANTIZATION_STEPS = 1000


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`, `signals` and `text_hash`, so downstream steps do not need the text.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    the words covered by repeated 8-word windows. All metrics are zero for a null or empty text.
    """
    text = text_or_empty("doc.text")
    words = col("words")
    lines = col("lines")
    special_chars = col("marks")
    rows = pack_rows(docs).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            # Strip the common, uncounted characters first so the full text is scanned only once.
            "marks": regexp_replace(text, f"[ {string.ascii_lowercase}]+", ""),
        }
    )
    rows = rows.withColumn("hashes", transform(words, lambda word: xxhash64(word)))
    rows = _with_window_hashes(rows)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": length(regexp_replace(special_chars, "[^#*$%&|<>]+", "")),
        "n_capitals": length(regexp_replace(special_chars, r"\P{Lu}+", "")),
        "n_non_letters": length(
            regexp_replace(special_chars, r"[\p{L}\p{M}\x09-\x0D]+", "")
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_dup_words": size(words) - size(array_distinct("hashes")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    rows = rows.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return unpack_rows(
        rows, *COUNT_COLUMNS, signals=_build_signals(), text_hash=col("variant")
    )


@stored_result
def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate cutoffs on the measured documents that have a `quality` in `labels`: 1 good, 0 bad.

    With probability `confidence`, the calibrated rules jointly reject at most `risk` of the good
    documents in all strata simultaneously, provided the labelled texts are a random sample.
    Duplicate texts count as one trial, and a text with conflicting labels counts as good. Null
    labels and ids are ignored; null is treated as a regular stratum.

    For each rule, the certified cutoff with the fewest errors is selected, with ties going to the
    highest. A rule is omitted unless a certified cutoff rejects more bad documents than good ones.
    Returns `stratum`, `rule`, `cutoff`, and the counts `n_good`, `good_rejected` and `bad_rejected`.
    """
    doc_labels = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("quality").alias("good"))
    signals = measured.select(
        "doc_id", "text_hash", "signals", col(stratum).cast("string").alias("stratum")
    )
    trials = lookup_join(signals, doc_labels, "doc_id", "inner").groupBy(
        "stratum", "text_hash", "signals"
    )
    trials = trials.agg(F.max("good").alias("good")).select(
        "stratum", "good", inline("signals")
    )
    histogram = materialize(
        trials.groupBy("stratum", "rule", "signal").agg(
            count_if(col("good") == 1).alias("good"),
            count_if(col("good") == 0).alias("bad"),
        )
    )
    n_tests = max(histogram.select("stratum", "rule").distinct().count(), 1)

    # Each window partition has at most one row per quantized signal value.
    rule_window = Window.partitionBy("stratum", "rule")
    descending_window = rule_window.orderBy(desc("signal"))
    next_lower_signal = lead("signal").over(descending_window)
    cutoffs = histogram.select(
        "stratum",
        "rule",
        floor((col("signal") + next_lower_signal) / 2).cast("int").alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(descending_window).alias("good_rejected"),
        F.sum("bad").over(descending_window).alias("bad_rejected"),
    )
    sample_sizes = cutoffs.select(col("n_good").alias("trials")).distinct()
    failure_limits = compute_failure_limits(
        sample_sizes, risk / len(SIGNALS), (1 - confidence) / n_tests
    )
    gain = col("bad_rejected") - col("good_rejected")
    certified = lookup_join(
        cutoffs, failure_limits, col("n_good") == col("trials"), "inner"
    ).filter(
        isnotnull("cutoff") & (col("good_rejected") <= col("failures")) & (gain > 0)
    )
    best_cutoff = max_by(struct(*cutoffs.columns), struct(gain, "cutoff"))
    return (
        certified.groupBy("stratum", "rule")
        .agg(best_cutoff.alias("best"))
        .select("best.*")
    )


def compute_failure_limits(
    sample_sizes: DataFrame, rate: float, alpha: float
) -> DataFrame:
    """For each `trials` n, return the largest `failures` k with P(Bin(n, rate) <= k) <= alpha.

    No row is returned if even k = 0 exceeds `alpha`. Probabilities are computed from the ratios of
    consecutive terms; terms outside the summed range are negligible in double precision.
    """
    trials = col("trials")
    failures = col("failures")
    mean = trials * rate
    margin = 12 * sqrt(trials * rate) + 40
    failure_range = sequence(
        greatest(floor(mean - margin), lit(0)), least(ceil(mean + margin), trials)
    )
    full_window = Window.partitionBy("trials")
    cumulative_window = full_window.orderBy("failures")
    log_ratio = when(
        failures > 0, log((trials - failures + 1) / failures * rate / (1 - rate))
    )
    terms = sample_sizes.select("trials", explode(failure_range).alias("failures"))
    terms = terms.withColumn(
        "log", F.sum(coalesce(log_ratio, lit(0.0))).over(cumulative_window)
    )
    terms = terms.withColumn("mass", exp(col("log") - F.max("log").over(full_window)))
    terms = terms.withColumn(
        "tail", F.sum("mass").over(cumulative_window) / F.sum("mass").over(full_window)
    )
    lower_tail = terms.filter(col("tail") <= alpha)
    return lower_tail.groupBy("trials").agg(F.max("failures").alias("failures"))


def apply_rules(
    measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add `base_failed` (fixed rules), `failed_rules` (calibrated rules) and the `kept` flag.

    A null or empty text fails the fixed rules. A signal equal to its cutoff passes, as does any
    signal in a stratum that has no cutoff for it.
    """
    cutoff_map = map_from_entries(collect_list(struct("rule", "cutoff")))
    stratum_cutoffs = materialize(
        cutoffs.groupBy("stratum").agg(cutoff_map.alias("cutoffs"))
    )
    doc = col("doc")
    rows = measured.select(
        struct("*").alias("doc"), col(stratum).cast("string").alias("own")
    )
    rows = lookup_join(rows, stratum_cutoffs, col("own").eqNullSafe(col("stratum")))
    is_repetitive = 100 * doc.n_repeat_words > MAX_REPEAT_PERCENT * doc.n_words
    base_failed = (doc.n_words < MIN_WORDS) | is_repetitive
    failed_signals = F.filter(
        doc.signals, lambda entry: entry.signal > try_element_at("cutoffs", entry.rule)
    )
    passes_all_rules = ~base_failed & (size(failed_signals) == 0)
    return unpack_rows(
        rows,
        base_failed=base_failed,
        kept=passes_all_rules,
        failed_rules=failed_signals.rule,
    )


def _with_window_hashes(rows: DataFrame) -> DataFrame:
    """Add a hash of each sliding window, built from the word `hashes` by doubling the width."""

    def double_width(hashes: Column, width: int) -> Column:
        offset_hashes = F.slice(hashes, width + 1, size(hashes))
        return transform(
            offset_hashes, lambda x, i: shiftleft(hashes[i], width).bitwiseXOR(x)
        )

    rows = rows.withColumn("windows", col("hashes"))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        rows = rows.withColumn("windows", double_width(col("windows"), 2**power))
    return rows


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                get(sorted_windows, i - 1).hash, get(sorted_windows, i + 1).hash
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    indexed_windows = transform(
        windows, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    n_covered = count_covered_positions(
        evaluate_once(sort_array(indexed_windows), find_duplicate_starts), REPEAT_WINDOW
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)


def _build_signals() -> Column:
    def quantize_ratio(numerator: str, denominator: str) -> Column:
        return coalesce(
            ceil(try_divide(_QUANTIZATION_STEPS * col(numerator), denominator)), lit(0)
        ).cast("int")

    return array(
        [
            struct(lit(rule).alias("rule"), quantize_ratio(*columns).alias("signal"))
            for rule, columns in SIGNALS.items()
        ]
    )
