"""Operators that prepare text corpora for language-model training.

Cleaning and filtering (quality rules, quality and toxicity classifiers), deduplication
(suffix sorting, SimHash), tokenization, language-model scoring, vector search and
sequence packing. ``queries`` applies each of them to a folder of tables.
"""
