"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, web pages or
embedding vectors; ``jobs`` applies them to a folder of tables.
"""
