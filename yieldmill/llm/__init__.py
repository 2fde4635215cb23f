"""Prepare a text corpus for language-model training: filtering, deduplication, tokenization, packing and sharding.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and handle edge cases consistently:

- Null text is treated as an empty string, and input text is never truncated.
- A document is identified by its id and text together, so null or duplicate ids do not conflate documents.
  Duplicate rows each get a result.
- Empty input produces an empty result with the usual schema.
- Other columns are never read. An operator that adds columns overwrites those of the same name and keeps the rest.
"""
