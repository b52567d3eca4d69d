"""Preparation of text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text``,
...); :mod:`commispark.llm.jobs` applies them to whole tables.
"""
