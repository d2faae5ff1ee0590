"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, and one job that
applies it to a folder of input tables (``documents``, ``pages``, ``benchmark``, ``labels``,
``conversations``). The rest of the library does not depend on this subpackage.
"""
