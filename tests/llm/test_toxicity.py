"""Tests for toxicity scoring. The toxic terms are made-up nonsense words."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from syllabase.llm import queries
from syllabase.llm.corpus import read_table
from syllabase.llm.toxicity import (
    Chance,
    ToxicityModel,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.support import to_multiset


def find_best_segments(scores, start, end):
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    best = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if (total := sum(scores[slice(*best)])) <= 0:
        return []
    before = find_best_segments(scores, start, best[0])
    after = find_best_segments(scores, best[1], end)
    return [*before, (*best, total), *after]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-5, 5), max_size=30))
def test_maximal_segments_match_brute_force_search(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_best_segments(
        scores, 0, len(scores)
    )


def test_segment_surprisal_decreases_with_text_length():
    rng = np.random.default_rng(1)
    null_model = Chance.fit(2 + rng.exponential(0.5, 5000), words=500_000)
    assert np.allclose([null_model.rate, null_model.decay], [0.01, 2], rtol=0.05)
    surprisals = Chance(0.01, 2).surprise(
        np.full(3, 7.0), np.array([100, 10_000, 10**7])
    )
    assert np.allclose(surprisals, [10, 10 - np.log(100), 0])


def test_finds_all_toxic_passages_and_near_duplicates_do_not_bias_model(spark):
    toxic_phrase = "zorgle xyphon zorgle"
    benign_text = generate_text("bystander", 30)
    texts = [f"{generate_text(n, 40, 1)} {toxic_phrase * (n < 40)}" for n in range(300)]
    texts += [
        f"{apply_random_edits(benign_text, 1, n)} {toxic_phrase}" for n in range(60)
    ]
    label_rows = [(n, int(toxic_phrase in text)) for n, text in enumerate(texts)]
    labels = create_df(
        spark, [*label_rows, (None, 1), (50, None), (0, 0)], "doc_id long, toxic int"
    )
    model = ToxicityModel.train(documents(spark, texts), labels)

    two_passage_text = (
        f"ZORGLE, ba xyphon! {generate_text('between', 5000, 1)} xyphons zorglish"
    )
    actual = collect_by_id(
        score_toxicity(
            documents(spark, [two_passage_text, benign_text, "", None]), model
        )
    )
    assert [(passage.start, passage.end) for passage in actual[0].passages] == [
        (0, 3),
        (5003, 5005),
    ]
    assert actual[0].score > 0.5 > actual[1].score == actual[2].score == actual[3].score


def test_predicts_held_out_labels_on_sample(spark, sample):
    scores = queries.toxicity_scores(spark, sample).filter("held_out")
    confusion_matrix = to_multiset(
        scores.join(read_table(spark, sample, "labels"), "doc_id"), "toxic", "predicted"
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
