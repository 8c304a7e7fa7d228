"""Corpus preparation for language-model training: de-duplication, filtering,
mixing, sharding and formatting of documents, embeddings and conversations."""
