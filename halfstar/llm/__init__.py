"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text``, and share these guarantees:

- Texts are never truncated. Null text is treated as empty.
- Operators that add columns preserve all input rows, including duplicates and null ids, and all input columns,
  except that an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to the session's shared checkpoint directory and all sampling is hash-based, so
  failed tasks can be retried safely.
"""
