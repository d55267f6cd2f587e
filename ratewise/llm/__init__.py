"""Preparing text corpora for language-model training.

Operators take and return DataFrames with the columns of a documents table
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and ignore any other
column. Nothing outside this subpackage imports it.
"""
