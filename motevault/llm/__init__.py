"""Prepare a text corpus for training a language model.

The operators take DataFrames of *documents* (``doc_id``, ``text`` and, for mixing, ``source``),
web pages or embeddings. Unless documented otherwise:

- each row is one document, so duplicate rows or IDs are processed once per occurrence;
- null text is treated as an empty string, and null IDs are passed through like any other value;
- texts are never truncated, regardless of length;
- empty input produces an empty result with the usual schema;
- reports ignore extra columns, and filters pass them through unchanged, regardless of name.

Nothing else in the library depends on this package.
"""
