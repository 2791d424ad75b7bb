"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, mix, convert and search.

Nothing else in the library depends on this package.
"""
