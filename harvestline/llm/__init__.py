"""Operators that prepare text and web pages for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function:
licence notices, piece encoding, quality rules, URL filters, personal data,
page text, languages, repeated passages, near duplicates and benchmark
leakage. ``jobs`` applies them to the stored tables.
"""
