"""Preparation of language-model training text: filtering, deduplication, packing and scoring.

Every operator takes DataFrames and returns DataFrames; the modules share
``words``, which hashes the words of whole Arrow batches at once.
"""
