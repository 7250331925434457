"""Prepare training data for language models: filter, deduplicate, decontaminate, score, format and tokenize.

Nothing else in the library depends on this package.
"""
