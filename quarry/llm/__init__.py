"""Operators for preparing text corpora and vectors at scale.

Each module holds one operator on DataFrames of documents, pages or vectors, and a job function of
``(spark, data_dir)`` that applies it to a whole table of a data folder.
"""
