"""Array helpers for operators that process Arrow batches inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time. Intermediate arrays use about 20x as much memory.
CHUNK_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 64
# Constants from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        for start, stop in pairwise(find_run_offsets(cumulative_bytes // CHUNK_BYTES)):
            yield batch.slice(start, stop - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Like `iter_chunks` for rows sorted by a numeric `key_col`, but never splits a key's rows."""
    buffered: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches):
        keys = chunk[key_col].to_numpy()
        last_group_start = find_run_offsets(keys)[-2]
        if last_group_start or (
            buffered and buffered[-1][key_col][-1].as_py() != keys[0]
        ):
            yield pa.concat_batches([*buffered, chunk.slice(0, last_group_start)])
            buffered = []
        buffered.append(chunk.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Like `iter_chunks` for a standalone array of texts."""
    return (chunk["text"] for chunk in iter_chunks([pa.record_batch({"text": texts})]))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    is_start = np.ones(len(columns[0]) + 1, bool)
    is_start[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start, ..., start + size - 1` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive segments of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _HASH_MULTIPLIER + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= _HASH_MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window at each position. The last `window_size - 1` results are invalid."""
    width = 1
    while width < window_size:
        shift = min(width, window_size - width)
        hashes = combine_hashes(hashes, np.roll(hashes, -shift))
        width += shift
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as one flat, dictionary-encoded word sequence with text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The texts must not be null."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.codes]

    def phrases(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Decode the given word spans into space-separated strings."""
        tokens = self.vocabulary.take(self.codes[concat_ranges(starts, sizes)])
        return pc.binary_join(to_list_array(tokens, sizes), " ")
