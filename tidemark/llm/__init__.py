"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (doc_id, text, source, ...):
quality and toxicity scores, personal data and secrets, exact and near duplicates,
fingerprints, source mixing, sequence packing and a keyed store of token ids.
"""
