"""Operators that turn raw text, pages and vectors into training data, and the jobs that run
them over the ``documents``, ``pages`` and ``embeddings`` tables."""
