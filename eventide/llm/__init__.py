"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames: quality rules, line and document
near-duplicates, benchmark decontamination, source mixing, licence and secret
scans, token counts, chat formatting and main-text extraction from web pages.
``jobs`` applies them to the stored tables ``documents``, ``benchmark``,
``pages`` and ``conversations``.
"""
