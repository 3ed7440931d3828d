"""Operators that prepare a text corpus for training language models.

All operators take documents with an integer `doc_id` and a `text` column, and follow these conventions:

- Null text is treated as an empty string, and empty input produces an empty result.
- Texts are always processed in full. Task memory is proportional to one Arrow batch and its longest text.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Rows with the same id and text are duplicates of one document and get the same result. Rows with the same id but
  different texts are distinct documents, ordered by a hash of the text. Null ids sort last.
"""
