"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing and formatting.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty, and long texts are never truncated.
- A document is identified by its id and text together. Rows that match on both are the same document and are never
  treated as duplicates of each other. Null ids sort last.
- Other columns are ignored, regardless of name. The ``drop_*`` and ``redact_*`` functions pass them through.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""
