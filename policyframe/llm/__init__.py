"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
binds them to folders of tables.  Documents are rows with ``doc_id`` and
``text``; a NULL text counts as empty everywhere.
"""
