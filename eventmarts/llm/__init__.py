"""Preparing text corpora for training language models.

Every operator takes DataFrames and parameters.  A document table has an integer
``doc_id`` and a ``text``; a NULL text counts as empty.  Words are runs of ASCII
letters and digits and of characters outside ASCII; only A-Z are lower-cased.
"""
