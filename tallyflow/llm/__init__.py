"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame with the columns ``doc_id`` (a 64-bit integer) and ``text``, and follows
these conventions unless documented otherwise:

- Null text is treated as empty. Text is never truncated, regardless of length.
- IDs may be null or duplicated. Each input row produces its own output.
- Empty input produces an empty result with the usual schema.
- Other columns may have any name. Filtering operators pass them through unchanged, and operators
  that add columns overwrite existing columns of the same name.

Nothing else in the library depends on this package.
"""
