"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and a query function of
``(spark, folder)`` that applies it to a whole table with production settings.
"""
