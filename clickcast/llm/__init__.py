"""Preparation of text corpora for language models.

Duplicate and contamination search, personal data, toxicity and quality
scores, main text of web pages, chat windows, web archives and byte-level
token ids.  Every operator takes and returns Spark DataFrames.
"""
