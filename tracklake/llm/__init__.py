"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames, and one
query function ``(spark, folder) -> DataFrame`` that runs it with production
parameters over the whole ``documents``, ``pages`` or ``embeddings`` table.
Nothing outside this package depends on it.
"""
