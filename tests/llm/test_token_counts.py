import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from syllabase.llm import queries
from syllabase.llm.token_counts import TokenCounter, Vocabulary
from tests.llm.support import collect_by_id, read_texts

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'<é漢7!a",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_folder):
    return Tokenizer.from_file(str(tokenizer_folder / queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter(tokenizer_folder):
    return TokenCounter(Vocabulary.load(tokenizer_folder / queries.TOKENIZER_FILE))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_counts_match_tokenizer(tokenizer, counter, texts):
    column = pa.array(["skipped", *texts])[1:]
    assert counter.count(column).tolist() == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_whole_tokens_exclude_entries_unreachable_by_merges(tmp_path):
    tiny_tokenizer = Tokenizer(
        models.BPE({"a": 0, "b": 1, "c": 2, "ab": 3, "abc": 4}, [("a", "b")])
    )
    tiny_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tiny_tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = Vocabulary.load(tmp_path / "tiny.json")
    assert vocabulary.whole_tokens == {"a", "b", "c", "ab"}
    assert TokenCounter(vocabulary).count(pa.array(["abc", "ab"])).tolist() == [2, 1]


def test_rejects_unsupported_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError):
        Vocabulary.load(tokenizer_folder / "word_bpe_49k.json")


def test_query_matches_tokenizer_on_sample(spark, sample, tokenizer):
    actual = collect_by_id(queries.document_tokens(spark, sample))
    for doc_id, text in read_texts(sample).items():
        n_tokens = len(tokenizer.encode(text))
        assert actual[doc_id] == (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
