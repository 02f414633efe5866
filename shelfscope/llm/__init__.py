"""Preparation of text corpora for language-model training.

Ten operators over documents, web pages, embeddings and benchmark items. Each
module holds one operator with a general interface; `jobs` applies them to the
tables of a folder.
"""
