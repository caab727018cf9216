"""Text preprocessing for LLM training: filtering, deduplication, scanning and tokenization.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column, and
handles edge cases as described in `documents`. Nothing else in the library depends on this package.
"""
