"""Operators that prepare text collections for training language models.

Each module holds one operator over a ``documents``-like table (an integer id and a text) or a
``pages``-like table (an id and a URL). They share three rules: a NULL text counts as an empty
text unless a docstring says otherwise, columns an operator does not know are carried along or
ignored but never clash with its own, and intermediate tables go to the folder that the session
names in ``spark.checkpoint.dir``.
"""
