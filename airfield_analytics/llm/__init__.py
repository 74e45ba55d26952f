"""Preparation of language-model training data: filtering, deduplication, packing.

Every module holds one operator that takes and returns DataFrames;
``queries`` applies each of them to the tables of a data folder.
"""
