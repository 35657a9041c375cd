"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as
empty, and words are delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""
