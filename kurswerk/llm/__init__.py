"""Operators for preparing text corpora: filtering, near duplicates, tokens, packing and archives.

Each module holds one operator and the job that applies it to the tables of a
data folder. Nothing outside this package imports it.
"""
