"""Operators for preparing text corpora and embeddings at scale.

Each module holds one operator with a general interface (any id and text
column) and a ``(spark, source_dir)`` job that applies it to a whole table.
"""
