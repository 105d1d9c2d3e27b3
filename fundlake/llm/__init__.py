"""Preparation of text and vector corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
stored tables ``documents``, ``embeddings`` and ``labels``.
"""
