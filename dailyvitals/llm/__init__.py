"""Preparation of text corpora for language-model training: quality rules,
line and near-duplicate removal, personal data, tokens, sequence packing,
web archives, vector search and conversation threading."""
