"""Build blocks of the document-by-n-gram incidence matrix and multiply them within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syllabase.llm.batches import (
    Words,
    sizes_to_offsets,
    iter_chunks,
    concat_ranges,
    find_run_offsets,
    window_hashes,
)

# Words and shingles are each counted in this many hash buckets, regardless of corpus size.
_NUM_BUCKETS = 1 << 20
# A column id packs a frequency level (less than 2 * _LEVELS) above this many bits of shingle hash.
_HASH_BITS = 56
_LEVELS = 64
# Number of columns multiplied at a time.
_PANEL_SIZE = 1024


@dataclass(frozen=True)
class Incidence:
    """Sparse binary matrix that stores each row's column ids in ascending order, row by row."""

    columns: np.ndarray
    sizes: np.ndarray

    def blocks(self, bounds: np.ndarray) -> Iterator[tuple[int, "Incidence"]]:
        """Yield the first row index and the submatrix for each pair of consecutive row bounds."""
        offsets = sizes_to_offsets(self.sizes)
        for start, stop in pairwise(bounds):
            columns = self.columns[offsets[start] : offsets[stop]]
            yield start, Incidence(columns, self.sizes[start:stop])

    def links(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> tuple[np.ndarray, ...]:
        """Return the `left`/`right` row pairs that meet the Jaccard threshold, with their overlaps.

        Self-pairs are excluded. Columns that cannot contribute to the product are dropped, and the
        rest are multiplied one panel at a time. A pair is pruned once its overlap so far plus its
        remaining columns cannot reach the minimum overlap for its row sizes. A row is pruned once
        all of its pairs are.
        """
        order = np.argsort(self.columns)
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        doc_freqs = np.diff(find_run_offsets(self.columns[order]))
        rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

        min_overlap = -(
            -percent
            * np.add.outer(self.sizes[left], self.sizes[right])
            // (100 + percent)
        )
        overlap = np.zeros_like(min_overlap)
        remaining = np.bincount(rows, minlength=len(self.sizes))
        is_candidate = np.not_equal.outer(left, right)
        for start, stop in pairwise(find_run_offsets(columns // _PANEL_SIZE)):
            is_candidate &= (
                overlap + np.minimum.outer(remaining[left], remaining[right])
                >= min_overlap
            )
            active_left = is_candidate.any(axis=1)
            active_right = is_candidate.any(axis=0)
            if not active_left.any():
                break
            panel = np.zeros((len(self.sizes), _PANEL_SIZE), np.float32)
            panel[rows[start:stop], columns[start:stop] % _PANEL_SIZE] = 1
            product = panel[left[active_left]] @ panel[right[active_right]].T
            overlap[np.ix_(active_left, active_right)] += product.astype(overlap.dtype)
            remaining -= np.bincount(rows[start:stop], minlength=len(remaining))
        active_left, active_right = np.nonzero(
            is_candidate & (overlap >= np.maximum(min_overlap, 1))
        )
        return (
            left[active_left],
            right[active_right],
            overlap[active_left, active_right],
        )


@dataclass(frozen=True)
class Shingler:
    """Converts texts to matrix rows whose columns are shingles of `length` words, rarest first.

    Column order affects only performance, not which pairs match. Shingles observed to recur sort
    last, and the rest are ranked by the frequency of their words.
    """

    length: int
    word_levels: np.ndarray
    shingle_levels: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, length: int) -> "Shingler":
        """Estimate frequency levels from corpus-wide word counts and per-chunk shingle repeats."""

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unranked_shingler = cls(length, *np.zeros((2, _NUM_BUCKETS), np.int8))
            counts = np.zeros((2, _NUM_BUCKETS), np.int64)
            for chunk in iter_chunks(batches):
                words = Words.of(pc.ascii_lower(chunk["text"]))
                hashes = words.hashes()
                np.add.at(counts[0], _bucket_index(hashes), 1)
                columns = np.sort(unranked_shingler._rows(words, hashes).columns)
                np.add.at(
                    counts[1],
                    _bucket_index(columns[1:][columns[1:] == columns[:-1]]),
                    1,
                )
            buckets = np.flatnonzero(counts)
            yield pa.record_batch({"cell": buckets, "count": counts.flat[buckets]})

        partial_counts = texts.select("text").mapInArrow(
            count_buckets, "cell long, count long"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.ones((2, _NUM_BUCKETS))
        counts.flat[totals["cell"].to_numpy()] += totals["count"].to_numpy()
        word_scores, shingle_scores = 3 * np.log2(
            counts / np.median(counts, axis=1, keepdims=True)
        )
        shingle_levels = np.where(
            shingle_scores >= 6, _LEVELS + shingle_scores.clip(0, _LEVELS - 1), 0
        )
        return cls(
            length,
            word_scores.clip(0, _LEVELS - 1).astype(np.int8),
            shingle_levels.astype(np.int8),
        )

    def rows(self, texts: pa.Array) -> Incidence:
        """Return each ASCII-lowercased text's distinct shingles; a text under `length` words has one."""
        words = Words.of(pc.ascii_lower(texts))
        return self._rows(words, words.hashes())

    def _rows(self, words: Words, hashes: np.ndarray) -> Incidence:
        spans = np.minimum(words.sizes, self.length)
        counts = np.where(spans > 0, words.sizes - spans + 1, 0)
        shingles = window_hashes(hashes, self.length)
        for span in range(1, self.length):
            short_starts = words.bounds[:-1][spans == span]
            short_hashes = hashes[
                concat_ranges(short_starts, np.full(len(short_starts), span))
            ]
            shingles[short_starts] = window_hashes(short_hashes, span)[::span]
        starts = concat_ranges(words.bounds[:-1], counts)
        spans = np.repeat(spans, counts)
        columns = shingles[starts].view(np.int64) & (1 << _HASH_BITS) - 1

        cumulative_levels = sizes_to_offsets(self.word_levels[_bucket_index(hashes)])
        mean_word_levels = (
            cumulative_levels[starts + spans] - cumulative_levels[starts]
        ) // self.length
        columns |= (
            np.maximum(mean_word_levels, self.shingle_levels[_bucket_index(columns)])
            << _HASH_BITS
        )
        for start, stop in pairwise(sizes_to_offsets(counts).tolist()):
            columns[start:stop].sort()
        row_ids = np.repeat(np.arange(len(counts)), counts)
        distinct_indices = find_run_offsets(row_ids, columns)[:-1]
        return Incidence(
            columns[distinct_indices],
            np.bincount(row_ids[distinct_indices], minlength=len(counts)),
        )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given `left`-`right` edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _bucket_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & _NUM_BUCKETS - 1
