"""Preparing text corpora for training language models: de-duplication, filtering, scoring and packing.

Each module holds one operator with its own interface on any DataFrame of texts, and a query that
applies it to the ``documents`` table of a data folder.
"""
