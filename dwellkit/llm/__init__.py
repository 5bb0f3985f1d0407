"""Operators that prepare text corpora for training language models.

They cover filtering, deduplication, decontamination, licence scans, language-model
scoring, vector search and tokenization of whole documents.
"""
