"""Operators that turn a text corpus into training data for a language model.

Input documents have ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Each input row is evaluated on its own full text and produces one output row, even if its id is
  null or the row is a duplicate.
- Null text is treated as an empty string.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
retrying some tasks. Nothing else in the library depends on this package.
"""
