"""Operators for preparing language-model training text: deduplication, filtering, tokenising.

Each module holds one operator with a general interface and a ``*_job(spark, folder)`` function
that applies it to the tables of a folder. The rest of the library does not use this package.
"""
