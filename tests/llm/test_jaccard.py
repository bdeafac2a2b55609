import random

import pytest

from syllabase.llm import jaccard, queries
from tests.llm.support import (
    collect_by_id,
    find_connected_components,
    documents,
    apply_random_edits,
    generate_text,
    get_shingles,
    find_similar_pairs,
    read_texts,
)


def make_near_duplicate_texts():
    """Build near-duplicates above and below any threshold, transitive chains and partial overlaps."""
    rng, texts = random.Random(1), []
    for seed in range(12):
        original = generate_text(seed, rng.randint(20, 200), syllables=1 + seed % 2)
        texts += [
            apply_random_edits(original, rng.randint(0, 6), rng.random())
            for _ in range(8)
        ]
    cluster_base = generate_text("crowd", 120)
    shared_prefix = generate_text("passage", 60)
    chain_text = generate_text("chain", 150)
    texts += [
        apply_random_edits(cluster_base, rng.randint(1, 5), i) for i in range(150)
    ]
    texts += [
        f"{shared_prefix} {generate_text(f'tail{n}', rng.randint(1, 15))}"
        for n in range(60)
    ]
    for step in range(40):
        texts.append(chain_text := apply_random_edits(chain_text, 2, step))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    texts += [None, "", " \n", "Äb C", "äb c", "äb\tC", "x " * 50, "X X X X X"]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def small_blocks():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jaccard, "BLOCK_WEIGHT", 5_000)
        yield


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_similarity_groups_match_brute_force(
    spark, small_blocks, concurrently, length, percent
):
    @concurrently
    def check(length, percent):
        texts = make_near_duplicate_texts()
        actual = collect_by_id(
            jaccard.assign_similarity_groups(
                documents(spark, texts.items()), length, percent
            )
        )
        expected = find_connected_components(
            texts, find_similar_pairs(texts, length, percent)
        )
        assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
        assert all(
            row.n_shingles == len(get_shingles(row.text, length))
            for row in actual.values()
        )


def test_similar_pairs_match_brute_force_on_distinct_texts(spark, small_blocks):
    texts = make_near_duplicate_texts()
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    expected = find_similar_pairs(
        {doc_id: text for text, doc_id in first_id_by_text.items()}, 3, 85
    )
    docs_df = documents(spark, texts.items())
    for row in jaccard.with_representatives(docs_df).filter("text != ''").collect():
        assert row.representative_id == first_id_by_text[row.text]
    actual = jaccard.similar_pairs(docs_df, 3, 85).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_distinguished(spark):
    ten_words, nine_words, eight_words = [
        "a b c d e f g h i j"[: 2 * count] for count in (10, 9, 8)
    ]
    rows = [
        (7, ten_words),
        (None, nine_words),
        (3, eight_words),
        (7, "other"),
        (2, "other"),
        (None, "alone"),
    ]
    actual = jaccard.assign_similarity_groups(documents(spark, rows), 1, 90).collect()
    assert {(row.doc_id, row.text): row.component_id for row in actual} == dict(
        zip(rows, [7, 7, 3, 2, 2, None])
    )


def test_query_matches_brute_force_on_sample(spark, sample):
    texts = read_texts(sample)
    actual = collect_by_id(queries.jaccard_components(spark, sample), "component_id")
    assert actual == find_connected_components(texts, find_similar_pairs(texts, 3, 90))


def test_cost_is_linear_in_duplicate_group_size(spark, monkeypatch):
    tile_row_counts = []
    original_multiply = jaccard._Matrix.multiply

    def multiply_spy(matrix, tiles, **kwargs):
        tile_row_counts.append(tiles.count())
        return original_multiply(matrix, tiles, **kwargs)

    monkeypatch.setattr(jaccard._Matrix, "multiply", multiply_spy)
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 30_000)
    duplicate_text = generate_text(1, 100)
    near_duplicate_base = generate_text(2, 200)
    texts = [
        duplicate_text[:350],
        *[duplicate_text] * 1500,
        *[apply_random_edits(near_duplicate_base, 1, seed) for seed in range(1500)],
    ]
    actual = collect_by_id(
        jaccard.assign_similarity_groups(documents(spark, texts)), "component_id"
    )
    assert actual == dict(enumerate([0, *[1] * 1500, *[1501] * 1500]))
    assert sum(tile_row_counts) < 1.3 * len(texts)
