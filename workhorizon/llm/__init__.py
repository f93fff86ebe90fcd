"""Prepare text corpora for language model training: extract, filter, deduplicate and pack.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents have a ``text`` column, plus an integer ``doc_id`` where a row identifier is needed.
- Annotation operators return one row per input row, so duplicate rows produce duplicate results
  and an empty input produces an empty output.
- Other input columns pass through unchanged, regardless of name. A column is only overwritten
  if it has the same name as an output column.
- Null text is treated as an empty string, and input text is never truncated.
"""
