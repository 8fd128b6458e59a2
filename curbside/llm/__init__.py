"""Operators for preparing text corpora: filters, deduplication, tokenisation and archives.

Every operator takes a DataFrame and column names and returns a lazy
DataFrame. Only this package uses them; nothing else in the library does.
"""
