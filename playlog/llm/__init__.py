"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, plus one
``run_*`` function that applies it to the tables of a folder.
"""
