"""Text corpus preprocessing for LLM training: quality filtering, deduplication, licences, PII and tokenization.

Except for the embedding and conversation operators, every operator takes a DataFrame with an integer `doc_id` column
and a `text` column, and handles edge cases the same way:

- Each input row is one document and produces one output row, so an empty input gives an empty result.
- Null text is treated as an empty string. Text is never truncated.
- Other columns are never read, so their names and null values have no effect.
- Where order matters, documents are sorted by `doc_id`, nulls last, with ties broken by a hash of the text. Among
  identical rows, one is treated as the original and the rest as later duplicates.
"""
