"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames in and out)
and one query function of ``(spark, data_dir)`` that applies it to a whole table.
Nothing else in the library imports this subpackage.
"""
