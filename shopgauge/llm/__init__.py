"""Text corpus preprocessing for language model training.

Operators take documents as a DataFrame with `doc_id` and `text`, and follow these conventions:

- Null text is treated as empty. Other columns can hold any data and pass through unchanged.
- Every input row is processed, including duplicate rows and duplicate ids, unless the operator's
  purpose is deduplication.
- An output column overwrites any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""
