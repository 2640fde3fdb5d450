"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to the whole `documents` or `pages` table of a data folder.
"""
