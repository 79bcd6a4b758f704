"""Operators that prepare text corpora for training language models.

All operators take a DataFrame with ``doc_id`` (long) and ``text`` (string) and follow these rules:

- Null text is treated as an empty string. Text is never truncated.
- Extra columns are never read, so their names cannot collide with output columns.
- Row-level operators return a result for every row, regardless of its id.
- Cross-document operators require ids: they drop rows with a null id and deduplicate the rest by
  id (see ``corpus.deduplicate_documents``).
- Empty input produces empty output.
"""
