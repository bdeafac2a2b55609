import random
import re
from itertools import accumulate
from math import comb

from syllabase.llm import quality, queries
from syllabase.llm.corpus import is_held_out, read_table
from syllabase.scratch import materialize
from tests.llm.support import (
    collect_by_id,
    documents,
    create_df,
    get_non_duplicate_words,
    generate_text,
    read_texts,
    words,
)
from tests.support import to_multiset


def compute_text_stats(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = re.findall("[#*$%&|<>]", text or "")
    n_duplicate_words = len(tokens) - len(*get_non_duplicate_words([text], 8))
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        n_duplicate_words,
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=length)) for length in range(80)]
    texts += [
        None,
        "x " * 8,
        "x " * 9,
        "🙂\xa0<é>\v#\n\n \n \na\na\r\na",
        generate_text(1, 9) * 3,
    ]
    actual = collect_by_id(quality.compute_quality_metrics(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][name] for name in quality.COUNT_COLUMNS
        ) == compute_text_stats(text)


def test_failure_limits_match_exact_binomial_tail(spark):
    def compute_exact_limit(trials):
        tails = accumulate(
            comb(trials, k) * 49 ** (trials - k) for k in range(trials // 50 + 1)
        )
        return max(
            (k for k, tail in enumerate(tails) if 1000 * tail <= 50**trials),
            default=None,
        )

    sizes = [0, 1, 341, 342, 1000, 30_000]
    limits = quality.compute_failure_limits(
        create_df(spark, zip(sizes), "trials long"), 0.02, 0.001
    )
    actual = dict(limits.collect())
    assert [actual.get(size) for size in sizes] == list(map(compute_exact_limit, sizes))


def test_cutoff_requires_enough_good_documents_below_it_per_stratum(spark):
    # In 'loud', 10% of the good texts are also uppercase; 'rare' has too few labels.
    good_counts_by_lang = {None: (1500, 0), "loud": (1350, 150), "rare": (40, 0)}
    rows = [
        (
            (
                generate_text(f"{lang}{i}", 25).upper()
                if i >= n_lower
                else generate_text(f"{lang}{i}", 25)
            ),
            lang,
            label,
        )
        for lang, (n_lower, n_upper) in good_counts_by_lang.items()
        for i, label in enumerate([1] * (n_lower + n_upper) + [0] * 200)
    ]
    rows += [rows[-240]] * 2000
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    docs = create_df(
        spark, rows_with_ids, "doc_id long, text string, lang string, quality int"
    )
    metrics_df = materialize(quality.compute_quality_metrics(docs))
    cutoffs = quality.calibrate(metrics_df, docs)
    assert to_multiset(cutoffs) == to_multiset([(None, "capitals", 500, 1500, 0, 200)])
    rejected_df = quality.apply_rules(metrics_df, cutoffs).filter("NOT kept")
    assert to_multiset(rejected_df, "lang", "quality") == {(None, 0): 200}


def test_query_counts_match_reference_on_sample(spark, sample):
    actual = collect_by_id(queries.quality_verdicts(spark, sample))
    for doc_id, text in read_texts(sample).items():
        row = actual[doc_id]
        counts = compute_text_stats(text)
        assert row[1:7] == (*counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.kept and row.base_failed)


def test_keeps_good_and_rejects_bad_held_out_documents(spark, large_sample):
    labels = read_table(spark, large_sample, "labels").filter(is_held_out())
    verdicts = queries.quality_verdicts(spark, large_sample).filter("NOT base_failed")
    confusion_matrix = to_multiset(verdicts.join(labels, "doc_id"), "quality", "kept")
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]
