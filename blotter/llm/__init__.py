"""Text corpus preparation for language model training: scanning, scoring, filtering, deduplication and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Reporting operators return their own columns and
ignore any extra input columns. Filtering and rewriting operators (``drop_...``, ``redact_...``) preserve the input
columns, regardless of their names. ``queries`` applies each operator to the tables in a directory.

Nothing else in the library imports this package.
"""
