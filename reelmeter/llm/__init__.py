"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with `doc_id` (bigint) and `text` columns. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Every input row is a document, including duplicate rows and rows with a null `doc_id`.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
