"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with at least `doc_id` and `text`. Unless its docstring
says otherwise, it handles edge cases as follows:

- Null text is treated as an empty string. Texts are processed whole, so task memory is
  proportional to the longest text.
- Annotation operators return one row per input row, including duplicates and rows with a null id.
  They read only the columns they name, so other columns cannot cause name collisions.
- Filtering operators return all input columns unchanged, regardless of their names.
- When ids determine which duplicate is retained, null ids have the lowest priority.
- Empty input produces an empty result with the usual schema.

`queries` applies each operator to the tables in a data directory.
"""
