"""Operators that prepare text corpora for training language models.

Each module holds one operator: its general interface first, then the function of
``(spark, folder)`` that applies it to the tables of a folder.
"""
