"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds of toxic versus clean text, smoothed by a Dirichlet prior (Monroe
et al., "Fightin' Words", 2008). One linear scan finds all maximal segments (Ruzzo and Tompa, 1999).
In clean text, segment scores follow an extreme value distribution (Karlin and Altschul, 1990), which
gives each segment an E-value: the number of segments expected to score as high by chance. Segments
with an E-value below 1 determine the document's score.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, log, when, xxhash64

from syllabase.llm.batches import (
    Words,
    iter_chunks,
    combine_hashes,
    find_run_offsets,
    iter_text_chunks,
    window_hashes,
)
from syllabase.llm.corpus import bounded_sample, pack_rows, text_or_empty, unpack_rows
from syllabase.llm.shipping import share, ship_library
from syllabase.scratch import materialize, short_lived
from syllabase.session import get_shuffle_partitions

# Significance threshold on the expected number of equally strong passages in clean text of equal length.
MAX_E_VALUE = 0.01
# Out-of-vocabulary words fall back to progressively shorter prefixes, which covers inflections.
STEM_LENGTHS = (6, 5, 4, 3)
# Words below this get the background score, as they indicate topic or language rather than tone.
MIN_LOG_ODDS = 2.0

# A word's pseudocount is this fraction of its pooled count, plus one, split by class proportion.
_PRIOR_SHARE = 0.02
# Family-wise error rate: the probability that any word enters the lexicon by chance.
_FALSE_POSITIVE_RISK = 0.05
_PUNCTUATION = string.punctuation + "«»“”„‘’…–—¿¡"
_SKETCH_HASHES, _SKETCH_WORDS = 4, 5

_RESULT_DDL = "score double, passages array<struct<start int, end int, score double, e_value double>>"
_PASSAGE_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "score": pa.float64(),
    "e_value": pa.float64(),
}
_RESULT_ARROW_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(pa.struct(_PASSAGE_FIELDS))}
)


class Segment(NamedTuple):
    """A word range from `start` to exclusive `end`, with the sum of its word scores."""

    start: int
    end: int
    score: float


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find the top-scoring segment and, recursively, those to its left and right, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each entry is (start, end, index of the nearest earlier candidate starting at a lower prefix sum).
    candidates: list[tuple[int, int, int]] = []
    for start in np.flatnonzero(scores > 0).tolist():
        end, prev_index = start + 1, len(candidates) - 1
        while prev_index >= 0:
            prev_start, prev_end, earlier_index = candidates[prev_index]
            if prefix_sums[prev_start] < prefix_sums[start]:
                if prefix_sums[prev_end] >= prefix_sums[end]:
                    break
                start = prev_start
                del candidates[prev_index:]
            prev_index = earlier_index
        candidates.append((start, end, prev_index))
    return [
        Segment(start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in candidates
    ]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of each significant word or stem. The last entry is the score for all other words."""

    features: pa.Array
    log_odds: np.ndarray

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal segments of each text."""
        for chunk in iter_text_chunks(texts):
            words = Words.of(chunk)
            feature_indices = [
                pc.index_in(features, self.features)
                for features in _extract_features(words.vocabulary)
            ]
            scores = self.log_odds[pc.coalesce(*feature_indices, -1).to_numpy()][
                words.codes
            ]
            for doc_scores in np.split(scores, words.bounds[1:-1]):
                yield len(doc_scores), (
                    find_maximal_segments(doc_scores)
                    if doc_scores.max(initial=0) > 0
                    else []
                )


@dataclass(frozen=True)
class Chance:
    """Null model: clean text has `rate * exp(-decay * (s - MIN_LOG_ODDS))` segments per word scoring >= s."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, words: int) -> "Chance":
        """Fit by maximum likelihood, adding one pseudo-segment with the theoretical decay of 1."""
        count = len(scores) + 1
        return cls(count / (words + 1), count / (np.sum(scores - MIN_LOG_ODDS) + 1))

    def surprise(self, scores: np.ndarray, words: np.ndarray | int) -> np.ndarray:
        """Return the negative log E-value of each score, or 0 if the E-value is at least 1."""
        return np.maximum(
            self.decay * (scores - MIN_LOG_ODDS) - np.log(self.rate * words), 0.0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null model of segment scores, and logistic coefficients mapping surprise to score."""

    lexicon: Lexicon
    chance: Chance
    curve: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_documents: int = 100_000,
        lexicon_size: int = 100_000,
    ) -> "ToxicityModel":
        """Train on at most `sample_documents` ids whose `toxic` value in `labels` is 1 or 0.

        Null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
        Exact and near duplicates count once. The lexicon keeps the `lexicon_size` most significant
        features. If there are none, every text scores roughly the fraction of toxic labels, and
        always below 0.5 if no label is toxic.
        """
        ship_library(docs.sparkSession)
        with short_lived():
            examples = _sample_training_examples(docs, labels, sample_documents)
            lexicon = _learn_lexicon(examples, lexicon_size)
            scored = _score_examples(examples, lexicon)
        toxic = scored["toxic"].to_numpy()
        word_counts = scored["words"].to_numpy()
        segments = scored["scores"].combine_chunks()
        scores = segments.flatten().to_numpy()
        doc_indices = segments.value_parent_indices().to_numpy()
        null_model = Chance.fit(
            scores[toxic[doc_indices] == 0], word_counts[toxic == 0].sum()
        )
        surprise = np.bincount(
            doc_indices,
            null_model.surprise(scores, word_counts[doc_indices]),
            len(toxic),
        )
        return cls(
            lexicon, null_model, _fit_logistic_regression(np.sqrt(surprise), toxic)
        )

    def judge(self, words: int, segments: list[Segment]) -> tuple[float, list[tuple]]:
        """Return a text's toxicity score and its significant segments with their E-values."""
        surprises = self.chance.surprise(
            np.array([segment.score for segment in segments]), max(words, 1)
        )
        e_values = np.exp(-surprises)
        passages = [
            (*segments[i], e_values[i]) for i in np.flatnonzero(e_values <= MAX_E_VALUE)
        ]
        return _sigmoid(self.curve @ [1, np.sqrt(surprises.sum())]), passages


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and all its significant `passages`.

    Each passage has zero-based word offsets `start` and exclusive `end`, a `score` and an `e_value`.
    Only the `text` column is used. A null or empty text scores the same as one with no lexicon
    matches. Requires no shuffle, and the broadcast model is about the size of its lexicon.
    """
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf(_RESULT_DDL)
    def score_toxicity_udf(texts: pa.Array) -> pa.Array:
        scan_results = broadcast_model.value.lexicon.scan(texts)
        return pa.array(
            [broadcast_model.value.judge(*result) for result in scan_results],
            _RESULT_ARROW_TYPE,
        )

    scored = pack_rows(docs).withColumn(
        "verdict", score_toxicity_udf(text_or_empty("doc.text"))
    )
    return unpack_rows(
        scored, score=col("verdict.score"), passages=col("verdict.passages")
    )


def _extract_features(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, lowercased and trimmed of punctuation, then their hyphen-suffixed stems."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    yield normalized
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, stem_length), "-", ""
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(normalized), stem_length), stems, None
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts, keeping those first in all their MinHash buckets. `max_examples` caps the broadcasts."""

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            hashes = words.hashes()
            doc_ends = np.repeat(words.bounds[1:], words.sizes)
            is_full_shingle = np.arange(len(hashes)) + _SKETCH_WORDS <= doc_ends
            shingles = window_hashes(hashes, _SKETCH_WORDS)[is_full_shingle]
            doc_indices = words.owners()[is_full_shingle]
            signatures = np.tile(chunk["example"].to_numpy(), (_SKETCH_HASHES, 1))
            doc_starts = find_run_offsets(doc_indices)[:-1]
            for seed, minhashes in enumerate(signatures):
                permuted = combine_hashes(shingles, np.uint64(seed)).view(np.int64)
                minhashes[doc_indices[doc_starts]] = np.minimum.reduceat(
                    permuted, doc_starts
                )
                seeds = np.full(len(minhashes), seed)
                yield pa.record_batch(
                    {"example": chunk["example"], "seed": seeds, "least": minhashes}
                )

    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = bounded_sample(
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic")), max_examples
    )
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        sample.select(xxhash64("text").alias("example"), "text", "toxic")
    )
    sketches = sample.mapInArrow(
        compute_minhashes, "example long, seed long, least long"
    )
    first_per_bucket = sketches.groupBy("seed", "least").agg(
        F.min("example").alias("example")
    )
    representatives = (
        first_per_bucket.groupBy("example")
        .count()
        .filter(col("count") == _SKETCH_HASHES)
    )
    representatives = (
        representatives.select("example").orderBy("example").limit(max_examples)
    )
    examples = sample.join(broadcast(representatives), "example", "left_semi")
    examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return materialize(
        examples.repartition(get_shuffle_partitions(docs.sparkSession), "text")
    )


def _learn_lexicon(examples: DataFrame, max_features: int) -> Lexicon:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each word once per text, so repetition in one text cannot make it significant."""
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"])
            doc_word_pairs = np.sort(words.owners() << 32 | words.codes)
            doc_word_pairs = doc_word_pairs[find_run_offsets(doc_word_pairs)[:-1]]
            bins = (
                2 * (doc_word_pairs & 0xFFFFFFFF)
                + chunk["toxic"].to_numpy()[doc_word_pairs >> 32]
            )
            clean, toxic = (
                np.bincount(bins, minlength=2 * len(words.vocabulary)).reshape(-1, 2).T
            )
            for features in _extract_features(words.vocabulary):
                table = pa.table({"feature": features, "clean": clean, "toxic": toxic})
                by_feature = table.drop_null().group_by("feature", use_threads=False)
                sums = by_feature.aggregate([("clean", "sum"), ("toxic", "sum")])
                yield from sums.rename_columns(table.column_names).to_batches()

    counts = examples.mapInArrow(
        count_features, "feature string, clean long, toxic long"
    )
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = materialize(counts.groupBy("feature").agg(*sums))
    total_clean, total_toxic, num_tests = counts.agg(*sums, F.count("*")).first()
    if not (total_clean and total_toxic):
        return Lexicon(pa.array([], pa.string()), np.array([-1.0]))

    toxic_fraction = total_toxic / (total_toxic + total_clean)
    clean, toxic = col("clean"), col("toxic")
    prior = _PRIOR_SHARE * (clean + toxic) + 1
    log_odds = log(
        (toxic / toxic_fraction + prior) / (clean / (1 - toxic_fraction) + prior)
    )
    # Under the null hypothesis of equal usage in both classes, this exceeds x with probability < exp(-x).
    log_likelihood_ratio = sum(
        when(
            observed > 0,
            observed * log(observed / ((clean + toxic) * expected_fraction)),
        ).otherwise(0)
        for observed, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    significant = counts.withColumn("log_odds", log_odds).filter(
        (log_odds >= MIN_LOG_ODDS)
        & (log_likelihood_ratio > float(np.log(num_tests / _FALSE_POSITIVE_RISK)))
    )
    top_features = (
        significant.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
        .toArrow()
    )
    # All other words get the log-odds of their combined frequency, which is lower in toxic text.
    toxic_coverage = (top_features["toxic"].to_numpy().sum() + 1) / (total_toxic + 2)
    clean_coverage = top_features["clean"].to_numpy().sum() / (total_clean + 2)
    background = np.log((1 - toxic_coverage) / (1 - clean_coverage))
    return Lexicon(
        top_features["feature"].combine_chunks(),
        np.append(top_features["log_odds"], background),
    )


def _score_examples(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Collect the label, word count and segment scores of each sampled text."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            word_counts, segments = zip(*lexicon.scan(chunk["text"]))
            scores = pa.array(
                [[s.score for s in doc_segments] for doc_segments in segments],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {"toxic": chunk["toxic"], "words": word_counts, "scores": scores}
            )

    return examples.mapInArrow(
        score_batches, "toxic int, words long, scores array<double>"
    ).toArrow()


def _fit_logistic_regression(feature: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, with light L2 regularization and one synthetic empty, clean example."""
    inputs = np.column_stack([np.ones(len(labels) + 1), np.append(feature, 0)])
    targets = np.append(labels, 0)
    l2_penalty = 0.1
    coefficients = np.zeros(2)
    for _ in range(50):
        predictions = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (predictions - targets) + l2_penalty * coefficients
        hessian = inputs.T * predictions * (
            1 - predictions
        ) @ inputs + l2_penalty * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(value / 2)
