"""Preparation of text corpora for language-model training: archives, text
extraction, toxicity, near duplicates, surrogates for personal data, mixing,
packing, conversations and vector search.

Nothing else in the library imports this subpackage.
"""
