"""Preparation of text corpora for language-model training, as distributed Spark jobs."""
