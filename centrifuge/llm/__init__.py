"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, tokens and search.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies each of
them to the tables of a folder.
"""
