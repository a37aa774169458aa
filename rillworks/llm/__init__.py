"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame with `doc_id` and `text` columns and follows these conventions:

- Null text is treated as empty, invalid UTF-8 is decoded as U+FFFD, and text is never truncated.
- Other columns are ignored regardless of name. Functions that return documents pass them through unchanged.
- Rows with the same id and text are the same document and get the same result. Rows with the same id but
  different text are distinct documents.
- When order matters, documents are sorted by ascending id with nulls last, using a hash of the text as
  the tie-breaker.
- Empty input produces an empty result with the usual schema.
"""
