"""Preparing text corpora for language-model training.

Each module holds one operator that works on a table of documents
(``doc_id``, ``text`` and any other columns) and a ready-made query
``(spark, data_dir) -> DataFrame`` that applies it to ``documents.parquet``.
"""
