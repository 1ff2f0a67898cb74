"""Corpus deduplication for documents, passages and embedding vectors."""
