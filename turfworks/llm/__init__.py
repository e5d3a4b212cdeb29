"""Operators that prepare a text corpus for training language models.

Each operator reads the ``doc_id`` (integer) and ``text`` columns of a DataFrame. Unless its
docstring says otherwise:

- Null text is treated as an empty string. Documents are processed in full, without truncation.
- A null ID is treated as a valid ID and sorts first.
- Reports have one row per input row, so duplicate rows are preserved.
- Other columns are never read, regardless of their names. Reports omit them, and the ``drop_``
  functions pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
