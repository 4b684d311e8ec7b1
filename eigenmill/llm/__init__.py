"""Operators that turn a table of documents into training data for language models.

Each operator takes a DataFrame and the names of its integer id and text columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- null ids sort last;
- other columns do not affect the result, regardless of their names.

Nothing else in the library depends on this package.
"""
