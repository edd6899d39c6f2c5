"""Preparation of text and embeddings for language-model training."""
