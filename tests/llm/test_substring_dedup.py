import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from syllabase import crosscheck
from syllabase.llm import queries, substring_dedup
from syllabase.llm.substring_dedup import ReferenceBlock, remove_duplicate_substrings
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    get_non_duplicate_words,
    generate_text,
    words,
)
from tests.support import to_multiset


def make_repetitive_texts():
    rng = random.Random(2)
    passage = generate_text("passage", 80)
    boilerplate = generate_text("slogan", 30)
    texts = [apply_random_edits(passage, rng.randint(0, 4), seed) for seed in range(30)]
    # A passage slightly shorter than a window, repeated in enough contexts to make its anchors hot keys.
    texts += [
        f"{generate_text(n % 250, 9, 1)} {boilerplate} {generate_text(f'end{n}', 9, 1)}"
        for n in range(300)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(40)]
    texts += ["x " * count for count in (34, 35)] + [
        "y " * 36,
        "p q r " * 13,
        None,
        "",
        " \t",
    ]
    return [
        *texts,
        f"{generate_text(1, 50)}\n{generate_text(2, 5)}\r\n{generate_text(1, 35)} x",
        generate_text(3, 200),
    ]


@pytest.mark.parametrize("window", [1, 2, 12, 35])
def test_removes_exactly_the_words_in_duplicate_windows(spark, concurrently, window):
    @concurrently
    def check(window):
        texts = make_repetitive_texts()
        assert len(texts) > substring_dedup.HOT_ANCHOR_THRESHOLD
        actual = collect_by_id(
            remove_duplicate_substrings(documents(spark, texts), window)
        )
        for doc_id, expected_words in enumerate(get_non_duplicate_words(texts, window)):
            row = actual[doc_id]
            n_words = len(words(texts[doc_id]))
            assert (words(row.text), row.n_words, row.n_removed) == (
                expected_words,
                n_words,
                n_words - len(expected_words),
            )


def test_preserves_whitespace_and_treats_identical_rows_as_duplicates(spark):
    rows = [
        (1, " one\ttwo\na b c  three\n"),
        (2, "a  b\nc"),
        (3, "d e f g"),
        (3, "d e f g"),
    ]
    actual = remove_duplicate_substrings(documents(spark, rows), 3).collect()
    assert sorted(
        (row.doc_id, row.text, list(map(tuple, row.spans))) for row in actual
    ) == [
        (1, " one\ttwo\nthree\n", [(2, 5)]),
        (2, "", [(0, 3)]),
        (3, "", [(0, 4)]),
        (3, "", [(0, 4)]),
    ]


def test_finds_duplicate_across_factor_boundary():
    block = ReferenceBlock(pa.array(["a b c d", "a b x", "b c d"]))
    assert block.longest_match(np.array([0, 2])).tolist() == [2, 2]
    starts = [
        start
        for _, factor_starts, _ in block.long_factors(np.array([0]), 3)
        for start in factor_starts
    ]
    assert starts == [1]


def test_query_matches_reference_sql_on_sample(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.execute(
            crosscheck.get_query("repeated_passages")
        ).fetchall()
    assert to_multiset(queries.repeated_passages(spark, sample)) == to_multiset(
        expected
    )
