"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Each id identifies one text. Rows with a null id cannot be referenced and are dropped.
- Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD.
- Texts are never truncated, regardless of length.
- Other columns are ignored, regardless of their names.
- Empty input produces empty output.

Each operator documents how it handles empty texts, ties and duplicate rows.
"""
