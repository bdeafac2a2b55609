"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference and is split into blocks, each with a suffix array. Text is
greedily factorized into its longest matches within a block (Kuruppu et al., 2010), and factors at
least one window long are duplicate spans. A greedy parse can split a repeat, so windows that cross
a factor boundary are checked too. Matching compares words, not hashes, so the result is exact.

Factorizing every document against every block would be quadratic, so blocks are partitioned by
content. Each window has an anchor, its word n-gram with the minimum hash (Schleimer et al.,
"Winnowing", 2003), and consecutive windows with the same anchor form a phrase. A block holds all
phrases for its anchors, so no other block can contain a long factor for them. A phrase whose anchor
occurs only once has no long factor at all, so most of the corpus is never shuffled.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode_outer,
    get,
    isnotnull,
    lit,
    md5,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from syllabase.llm.batches import (
    Words,
    iter_chunks,
    concat_ranges,
    find_run_offsets,
    iter_group_chunks,
    window_hashes,
)
from syllabase.llm.corpus import (
    KEY_COLUMNS,
    join_results,
    select_key_and_text,
    pack_rows,
    filter_duplicate_keys,
    unpack_rows,
    window_starts,
)
from syllabase.llm.shipping import ship_library
from syllabase.operators.joins import lookup_join
from syllabase.scratch import materialize, stored_result

# Anchors with more distinct phrases than this (e.g. boilerplate) are split by window to avoid skew.
HOT_ANCHOR_THRESHOLD = 200

_PADDED_WORD_PATTERN = re.compile(rb"\s*+\S++\s*+")


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs at another position.

    All occurrences are removed, including those within one document, and duplicate rows count as
    repeats of each other. Each word is removed with its trailing whitespace. Adds `n_words`,
    `n_removed` and the disjoint removed `spans`, as zero-based word offsets `start` and exclusive
    `end`. Texts that are null, empty or shorter than a window are left unchanged.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    ship_library(docs.sparkSession)

    @arrow_udf("text string, n_words long")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = map(_cut, texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist())
        return pa.array(rows, pa.struct({"text": pa.string(), "n_words": pa.int64()}))

    spans = coalesce("spans", array())
    joined = join_results(pack_rows(docs), _find_duplicate_spans(docs, window))
    return unpack_rows(
        joined.withColumn(
            "cut", remove_spans_udf(col("doc.text").cast("string"), spans)
        ),
        text=col("cut.text"),
        n_words=col("cut.n_words"),
        n_removed=aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        spans=spans,
    )


class ReferenceBlock:
    """A block of phrases with a word-level suffix array, built by prefix doubling."""

    def __init__(self, phrases: pa.Array):
        words = Words.of(phrases)
        num_phrases = len(phrases)
        self.starts = words.bounds[:-1] + np.arange(num_phrases)
        self.sizes = words.sizes
        # A unique terminator after each phrase stops matches from crossing phrase boundaries.
        terminators = len(words.vocabulary) + np.arange(num_phrases)
        ranks = np.insert(words.codes.astype(np.int64), words.bounds[1:], terminators)
        self._ranks = [ranks]
        for power in range(int(self.sizes.max()).bit_length()):
            rank_pairs = ranks << 32 | np.roll(ranks, -(1 << power))
            self._suffixes = np.argsort(rank_pairs)
            ranks = np.empty_like(ranks)
            ranks[self._suffixes] = np.cumsum(
                np.diff(rank_pairs[self._suffixes], prepend=0) != 0
            )
            self._ranks.append(ranks)
        self._places = np.empty_like(ranks)
        self._places[self._suffixes] = np.arange(len(ranks))

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match elsewhere in the block."""
        neighbours = self._suffixes.take(
            self._places[positions] + [[-1], [1]], mode="wrap"
        )
        length = np.zeros_like(neighbours)
        for power, ranks in reversed(list(enumerate(self._ranks))):
            length += (ranks[positions + length] == ranks[neighbours + length]) * (
                1 << power
            )
        return length.max(axis=0)

    def long_factors(
        self, phrase_ids: np.ndarray, window: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (phrase id, start, length) for matches of at least `window` words, vectorized."""
        cursor = self.starts[phrase_ids]
        while len(phrase_ids):
            last_window = self.starts[phrase_ids] + self.sizes[phrase_ids] - window
            length = self.longest_match(cursor)
            is_long = length >= window
            yield phrase_ids[is_long], cursor[is_long], length[is_long]

            boundary = cursor + np.maximum(length, 1)
            first_crossing = np.maximum(cursor + 1, boundary - window + 1)
            num_crossing = np.maximum(
                np.minimum(boundary - 1, last_window) - first_crossing + 1, 0
            )
            crossing_starts = concat_ranges(first_crossing, num_crossing)
            is_duplicate = self.longest_match(crossing_starts) >= window
            yield np.repeat(phrase_ids, num_crossing)[is_duplicate], crossing_starts[
                is_duplicate
            ], window

            has_more = boundary <= last_window
            phrase_ids = phrase_ids[has_more]
            cursor = boundary[has_more]


@stored_result
def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    texts = select_key_and_text(docs)
    base_schema = "id long, variant long, first int, anchor long"
    anchors = materialize(
        texts.mapInArrow(
            partial(_compute_anchors, window=window), f"{base_schema}, size int"
        )
    )
    phrase_ranges = sort_array(collect_set(struct("first", "size", "anchor")))
    candidates = materialize(
        filter_duplicate_keys(anchors, "anchor")
        .groupBy(*KEY_COLUMNS)
        .agg(phrase_ranges.alias("wanted"))
    )
    phrases = lookup_join(texts, candidates, KEY_COLUMNS, "inner").mapInArrow(
        _extract_phrases, f"{base_schema}, text string"
    )
    phrases = _split_hot_anchors(materialize(phrases), window)

    digest = unhex(md5("text")).alias("digest")
    reference = phrases.groupBy("anchor", "text").count().select("*", digest)
    blocks = materialize(reference).repartition("anchor").sortWithinPartitions("anchor")
    match_spans = partial(_match_phrase_spans, window=window)
    phrase_spans = blocks.mapInArrow(match_spans, "digest binary, start long, end long")
    matches = lookup_join(
        phrases.select(*KEY_COLUMNS, "first", digest), phrase_spans, "digest", "inner"
    )
    span = struct(
        *[(col("first") + col(name)).alias(name) for name in ("start", "end")]
    )
    matches = matches.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set(span)).alias("parts")
    )

    # Spans that start later also end later, so merging overlaps only needs to compare neighbours.
    parts = col("parts")
    last_index = F.size("parts") - 1
    first_parts = F.filter(
        parts, lambda part, i: (i == 0) | (get(parts, i - 1).end < part.start)
    )
    last_parts = F.filter(
        parts, lambda part, i: (i == last_index) | (get(parts, i + 1).start > part.end)
    )
    spans = zip_with(
        first_parts, last_parts, lambda first, last: first.withField("end", last.end)
    )
    return matches.select(*KEY_COLUMNS, spans.alias("spans"))


def _compute_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each phrase's word offset, size and anchor. An anchor depends only on its window."""
    ngram_size = (window + 2) // 3
    ngrams_per_window = window - ngram_size + 1
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        hashes = window_hashes(words.hashes(), ngram_size).view(np.int64)
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes))
        width = 1
        while width < ngrams_per_window:
            shift = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min, np.roll(rolling_min, -shift))
            width = width + shift
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.sizes - window + 1, 0)
        )
        anchor_positions = rolling_min[starts] & 0xFFFFFFFF
        run_offsets = find_run_offsets(anchor_positions)
        phrase_starts = starts[run_offsets[:-1]]
        doc_indices = words.owners()[phrase_starts]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(doc_indices) for name in KEY_COLUMNS},
                "first": pa.array(
                    phrase_starts - words.bounds[doc_indices], pa.int32()
                ),
                "anchor": hashes[anchor_positions[run_offsets[:-1]]],
                "size": pa.array(np.diff(run_offsets) + window - 1, pa.int32()),
            }
        )


def _extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        doc_indices = np.repeat(np.arange(len(chunk)), chunk["wanted"].value_lengths())
        first, size, anchor = chunk["wanted"].flatten().flatten()
        text = words.phrases(
            words.bounds[doc_indices] + first.to_numpy(), size.to_numpy()
        )
        keys = {name: chunk[name].take(doc_indices) for name in KEY_COLUMNS}
        yield pa.record_batch({**keys, "first": first, "anchor": anchor, "text": text})


def _split_hot_anchors(phrases: DataFrame, window: int) -> DataFrame:
    """Explode the phrases of hot anchors into single windows, each anchored by its own hash."""
    phrase_counts = phrases.groupBy("anchor").agg(
        count_distinct(xxhash64("text")).alias("kinds")
    )
    df = lookup_join(
        phrases,
        materialize(phrase_counts.filter(col("kinds") > HOT_ANCHOR_THRESHOLD)),
        "anchor",
    )
    is_hot = isnotnull("kinds")
    words = col("words")
    df = df.withColumn("words", when(is_hot, split("text", " ")))
    df = df.withColumn("at", explode_outer(when(is_hot, window_starts(words, window))))
    window_text = concat_ws(" ", F.slice(words, col("at"), window))
    return df.select(
        *KEY_COLUMNS,
        (col("first") + coalesce(col("at") - 1, lit(0))).alias("first"),
        when(is_hot, xxhash64(window_text)).otherwise(col("anchor")).alias("anchor"),
        when(is_hot, window_text).otherwise(col("text")).alias("text"),
    )


def _match_phrase_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each phrase's duplicate span, if any. Its windows overlap, so there is at most one."""
    for chunk in iter_group_chunks(batches, "anchor"):
        block = ReferenceBlock(chunk["text"])
        # A repeated phrase is stored only once and is a duplicate in full, so it needs no parsing.
        is_repeated = chunk["count"].to_numpy() > 1
        start = np.where(is_repeated, 0, block.sizes)
        end = np.where(is_repeated, block.sizes, 0)
        for phrase_ids, positions, length in block.long_factors(
            np.flatnonzero(~is_repeated), window
        ):
            np.minimum.at(start, phrase_ids, positions - block.starts[phrase_ids])
            np.maximum.at(
                end, phrase_ids, positions - block.starts[phrase_ids] + length
            )
        spans = pa.record_batch({"digest": chunk["digest"], "start": start, "end": end})
        yield spans.filter(start < end)


def _cut(text: bytes | None, spans: list[dict]) -> tuple[bytes | None, int]:
    if not spans:
        return text, len(text.split()) if text else 0
    words = _PADDED_WORD_PATTERN.findall(text)
    starts = [0, *[span["end"] for span in spans]]
    ends = [*[span["start"] for span in spans], None]
    return b"".join(
        b"".join(words[start:end]) for start, end in zip(starts, ends)
    ), len(words)
