"""Exact token counts for a byte-level BPE tokenizer, with a fast path for whole tokens.

BPE operates on pre-tokens: words, numbers and runs of punctuation or whitespace. Many pre-tokens
appear verbatim in the vocabulary, but that does not guarantee a single token, because the merge
rules may never produce them. Every vocabulary entry is therefore tokenized once up front. A
pre-token that matches a verified single-token entry counts as 1; only the rest go through BPE.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, models, pre_tokenizers

from syllabase.llm.batches import sizes_to_offsets, iter_text_chunks
from syllabase.llm.corpus import text_or_empty
from syllabase.llm.shipping import share

# Size of the per-task LRU cache of token counts for short pieces of text.
_MAX_CACHED_PIECES = 1 << 19
_SHORT_PIECE_LENGTH = 64
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the vocabulary entries verified to encode as a single token."""

    definition: str
    whole_tokens: frozenset[str]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizers` JSON file. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        tokenize = tokenizer.model.tokenize
        return cls(
            definition, frozenset(token for token in vocab if len(tokenize(token)) == 1)
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the full text, or 0 if the text is null or empty.

    No BOS or EOS token is added. A special token that appears in the text counts as one token.
    Requires no shuffle, and the broadcast is about the size of the tokenizer file.
    """
    broadcast_vocab = share(docs.sparkSession, vocabulary)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(broadcast_vocab.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [counter.count(chunk) for chunk in iter_text_chunks(texts)]
                )
            )

    return docs.withColumn("n_tokens", count_tokens_udf(text_or_empty()))


class TokenCounter:
    """Counts tokens in an array of texts, tokenizing each distinct piece only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._whole = vocabulary.whole_tokens
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = self._tokenizer.model.tokenize
        self._special = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._remembered = lru_cache(_MAX_CACHED_PIECES)(self._count_piece)
        self._opens_piece = np.arange(256) > ord(" ")
        self._opens_piece[
            _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in self._special]
        ] = False

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces, text_offsets = self._cut(texts)
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            (
                (
                    self._remembered(piece)
                    if len(piece) <= _SHORT_PIECE_LENGTH
                    else self._count_piece(piece)
                )
                for piece in distinct_pieces
            ),
            np.int64,
            len(distinct_pieces),
        )
        for special_token in self._special:
            for i in np.flatnonzero(
                pc.match_substring(pieces.dictionary, special_token)
            ):
                counts[i] = len(
                    self._tokenizer.encode(distinct_pieces[i], add_special_tokens=False)
                )
        return np.diff(
            sizes_to_offsets(counts[pieces.indices.to_numpy()])[text_offsets]
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split before each space followed by an ordinary character, always a pre-token boundary."""
        texts = texts.cast(pa.large_string())
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_piece[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )
        return pieces.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _count_piece(self, piece: str) -> int:
        count = 0
        for pre_token, _ in self._split(piece):
            count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return count


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
