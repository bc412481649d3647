"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame with an integer `doc_id` and a `text` column. All handle edge cases alike:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Rows with a null `doc_id` are dropped. Rows that share an id are deduplicated, keeping the
  lexicographically greatest text.
- Other columns are ignored regardless of name, and the `drop_` functions return them unchanged.
- Empty input produces an empty result.
"""
