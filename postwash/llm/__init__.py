"""Preparing text corpora for training language models.

Each module holds one operator over DataFrames and the job that applies it to
the tables of a folder.
"""
