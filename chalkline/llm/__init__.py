"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented
otherwise, all operators follow these conventions:

- Each row is a separate document, even if its id is null or the row is a duplicate.
- Null text is treated as empty, and empty input returns an empty result with the usual schema.
- Texts are never truncated. The two models process long texts in chunks and carry context across
  chunk boundaries, so memory stays at a few times the text size and chunking never affects results.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Offsets are zero-based and measured in code points. End offsets are exclusive.
"""
