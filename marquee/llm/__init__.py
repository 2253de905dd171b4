"""Preparation of text and vector tables for training language models.

Each module holds one operator that works on any DataFrame; ``jobs`` applies
the operators to the tables ``documents``, ``embeddings`` and ``pages``.
"""
