"""Preparation of text corpora for language-model training.

Filters, de-duplication, joins, mixing, packing and binary output over a table
of documents (``doc_id``, ``text`` and any other columns) or web pages.
"""
