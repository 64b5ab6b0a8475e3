"""Preparation of text corpora for training: filtering, deduplication, tokenising and search.

Each module holds one operator with a general interface and, at its end, the job
that applies it to a table folder.  Operators select the columns they need under
their own names, so extra columns never clash.
"""
