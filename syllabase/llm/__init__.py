"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, all operators follow these rules:

- The output has one row per input row: duplicates are preserved and empty input gives empty output.
- Other columns pass through. An input column with the same name as an output column is overwritten.
- Null text is treated as empty, and stays null when texts are returned.
- Texts are never truncated, regardless of length.
- `doc_id` may be null or non-unique. Where order matters, rows sort by id ascending with nulls
  last, and ties between different texts are broken deterministically by text hash.
"""
