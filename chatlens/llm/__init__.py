"""Preparing text for language-model training: tokenising, filtering, deduplicating, scoring.

Every operator takes and returns DataFrames of documents (``doc_id``, ``text`` and whatever other
columns the corpus carries). The ``*_job`` functions apply an operator to the ``documents`` table
of a dataset folder and reduce its output to one comparable row per document.
"""
