"""Synthetic corpus helpers and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def generate_text(seed, num_words, syllables=3):
    """Generate `num_words` random words. Texts with different seeds almost never share a passage."""
    rng = random.Random(seed)

    def generate_word():
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(syllables)
        )

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(text, num_edits, seed):
    """Apply `num_edits` random word substitutions, insertions or deletions to `text`."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[position : position + num_removed] = [
            generate_text(rng.random(), 1)
        ] * num_added
    return " ".join(tokens)


def documents(spark, texts):
    """Create a documents DataFrame from texts (numbered from 0) or `(doc_id, text)` pairs."""
    rows = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id long, text string")


def create_df(spark, rows, schema):
    """Create a DataFrame via Arrow, so that evaluating it needs no Python workers."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    records = [dict(zip(empty_table.column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, empty_table.schema)
    ).coalesce(3)


def write_tables(folder, **tables) -> str:
    """Write the given rows to a corpus folder and return its path. Omitted tables are empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def read_texts(folder):
    table = pq.read_table(Path(folder) / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df, column=None):
    return {row.doc_id: row[column] if column else row for row in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, length):
    return list(zip(*[items[start:] for start in range(length)]))


def get_non_duplicate_words(texts, window_size):
    """Yield each text's words that are not covered by any window occurring more than once."""
    tokenized_texts = [words(text) for text in texts]
    counts = Counter(
        window for tokens in tokenized_texts for window in windows(tokens, window_size)
    )
    for tokens in tokenized_texts:
        starts = [
            i
            for i, window in enumerate(windows(tokens, window_size))
            if counts[window] > 1
        ]
        covered = {start + offset for start in starts for offset in range(window_size)}
        yield [word for i, word in enumerate(tokens) if i not in covered]


def get_shingles(text, shingle_size):
    tokens = words((text or "").encode().lower().decode())
    return set(windows(tokens, min(shingle_size, len(tokens))))


def find_similar_pairs(texts, shingle_size, percent):
    """Return the Jaccard similarity of every pair of ids that is at least `percent` percent similar."""
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    similarities = {}
    for left, right in combinations(sorted(shingles), 2):
        sizes = len(shingles[left]), len(shingles[right])
        if min(sizes) and 100 * min(sizes) >= percent * max(sizes):
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= percent * (sum(sizes) - overlap):
                similarities[left, right] = overlap / (sum(sizes) - overlap)
    return similarities


def find_connected_components(ids, edges):
    """Map each id to the minimum id in its connected component."""
    adjacency, component_ids = defaultdict(list), {}
    for left, right in edges:
        adjacency[left].append(right)
        adjacency[right].append(left)
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids
