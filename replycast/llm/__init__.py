"""Preprocess raw documents and web pages into training data for language models.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Null text is
treated as empty. Null and duplicate ``doc_id`` values are passed through, so every input row produces a result, and
empty input produces empty output. The rest of the library does not depend on this package.
"""
