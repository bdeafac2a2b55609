import random

import pytest

from syllabase.llm import line_dedup
from syllabase.llm.line_dedup import dedup_lines
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        previous_row, row = row, [i]
        for right_word, diagonal, above in zip(right, previous_row, previous_row[1:]):
            row.append(
                min(diagonal + (left_word != right_word), above + 1, row[-1] + 1)
            )
    return row[-1]


def brute_force_line_dedup(texts, max_edits, min_words=5):
    def is_near_duplicate(left, right):
        meets_min_length = min(len(left), len(right)) >= min_words
        is_candidate = meets_min_length and abs(len(left) - len(right)) <= max_edits
        return left == right or (
            is_candidate and edit_distance(left, right) <= max_edits
        )

    seen_lines = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            tokens = line.strip(" \t\v\f\r").split(" ")
            if tokens == [""] or not any(
                is_near_duplicate(tokens, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.append(tokens)
        yield "\n".join(retained_lines)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removes_exactly_the_near_duplicates_of_earlier_lines(
    spark, concurrently, edits
):
    @concurrently
    def check(edits):
        rng = random.Random(3)
        originals = [
            generate_text(length, length, syllables=1) for length in range(4, 27)
        ]
        lines = [
            apply_random_edits(rng.choice(originals), rng.randint(0, 3), n)
            for n in range(400)
        ]
        lines += [" ".join(rng.choices("ab", k=rng.randint(7, 17))) for _ in range(200)]
        lines += [f"\t{originals[0]} \r", "", " ", "", "z " * 15, "z " * 16, "z " * 18]
        rng.shuffle(lines)
        texts = [
            "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
        ]
        actual = collect_by_id(dedup_lines(documents(spark, texts), edits), "text")
        assert actual == dict(enumerate(brute_force_line_dedup(texts, edits)))


def test_removes_short_near_duplicate_lines_for_each_edit_type(spark):
    texts = []
    for length in (5, 6, 7):
        replaced, inserted, deleted = (
            generate_text(f"{kind}{length}", length) for kind in "rid"
        )
        texts.append(f"{replaced}\nnew {replaced.partition(' ')[2]}")
        texts.append(f"{inserted}\n{inserted.replace(' ', ' new ', 1)}")
        texts.append(f"{deleted} old\n{deleted}")
    unrelated = "Home\nContact\nand then it rained\nand then it stopped"
    actual = collect_by_id(dedup_lines(documents(spark, [*texts, unrelated])), "text")
    assert actual == dict(
        enumerate([*[text.partition("\n")[0] for text in texts], unrelated])
    )


@pytest.mark.parametrize("segment_words", [1, 6])
def test_compares_all_line_lengths_regardless_of_segment_size(
    spark, monkeypatch, segment_words
):
    monkeypatch.setattr(line_dedup, "SEGMENT_WORDS", segment_words)
    texts = [
        apply_random_edits(generate_text(n % 14, 1 + n % 14), n % 3, n)
        for n in range(200)
    ]
    actual = collect_by_id(dedup_lines(documents(spark, texts), min_words=1), "text")
    assert actual == dict(enumerate(brute_force_line_dedup(texts, 1, min_words=1)))


def test_keeps_line_in_lowest_doc_id_and_removes_duplicate_rows(spark):
    format_comment = "this comment was posted on a Monday by {}".format
    rows = [
        (None, format_comment("c")),
        (9, f"{format_comment('b')}\nown"),
        (4, format_comment("a")),
        (4, format_comment("a")),
    ]
    actual = dedup_lines(documents(spark, [*rows, (5, None)])).collect()
    assert len(actual) == 4
    assert set(actual) == {
        (4, format_comment("a"), 0),
        (9, "own", 1),
        (None, "", 1),
        (5, None, 0),
    }


def test_compares_very_long_lines_without_truncation(spark):
    line = generate_text(1, 60_000)
    repetitive_line = "again " * 60_000
    texts = [
        line,
        apply_random_edits(line, 1, 1),
        f"{line} two more",
        repetitive_line,
        f"{repetitive_line}again",
    ]
    actual = collect_by_id(dedup_lines(documents(spark, texts)), "n_removed")
    assert actual == {0: 0, 1: 1, 2: 0, 3: 0, 4: 1}
