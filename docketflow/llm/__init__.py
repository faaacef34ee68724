"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface;
``queries.py`` applies them to the tables of one folder.
"""
