"""Preparing text for language-model training.

Operators over tables of documents, web pages, conversations and embeddings.
Each module holds one operator; ``queries`` applies them to a folder of tables.
"""
