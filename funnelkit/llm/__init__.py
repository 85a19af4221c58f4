"""Preparation of text corpora for language-model training: filtering, deduplication, redaction, tokens, shards.

Each module holds one operator with a general interface (DataFrame in, DataFrame out). ``queries`` applies them to the
tables of a folder and derives compact digest rows from their outputs.
"""
