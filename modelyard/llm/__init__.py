"""Operators that turn raw documents into training data for language models.

Cleaning: ``url_lists``, ``quality``, ``line_dedup``, ``periodic_runs``, ``simhash``, ``secret_scan`` and
``language``. Tokens: ``bpe``, ``packing`` and ``training_order``. Vectors: ``top_k`` and ``embedding_dedup``.
Provenance: ``manifest``. ``jobs`` applies them to stored tables.

Operators read only the specified columns, so an input table may have extra columns with any names. Reporting
operators return a fixed schema; operators that filter or rewrite documents preserve the input columns.
"""
