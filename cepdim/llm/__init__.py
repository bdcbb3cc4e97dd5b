"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator with its own general interface;
``cepdim.llm.jobs`` applies them to whole tables.
"""
