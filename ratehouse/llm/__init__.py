"""Text corpus preparation for language model training: filtering, deduplication, scanning and tokenization.

A corpus is a DataFrame with `doc_id` and `text`. Throughout this package, null text is treated as an empty string,
texts are never truncated, and empty input gives an empty result. `with_...` functions add columns, overwriting any
with the same name; `drop_...` and `redact_...` functions preserve the input columns; all others return a fixed schema
and ignore extra columns.
"""
