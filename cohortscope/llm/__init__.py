"""Text corpus preprocessing for language model training: filtering, deduplication, scanning and encoding.

All operators follow these conventions and document any additional behaviour individually.

- A document table has a ``text`` column, plus an integer ``doc_id`` when rows are matched or ranked.
- Texts are never truncated. Null text is treated as an empty string, and invalid UTF-8 bytes are
  treated as U+FFFD.
- Annotation operators return one row per input row, including duplicates and rows with null ids. Their
  output columns overwrite input columns of the same name; all other columns pass through.
- Filter operators return exactly the input columns, regardless of their names.
- Empty input produces an empty table with the normal output schema.
"""
