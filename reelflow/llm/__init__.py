"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the ``documents``, ``pages`` and ``benchmark`` tables.
Executors import this package, so ship it with ``--py-files`` on a cluster.
"""
