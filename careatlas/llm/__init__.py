"""Preparation of text corpora for training language models.

Each module holds one operator over ``documents`` or ``pages``; ``jobs`` applies
them to the tables of a folder with production parameters.
"""
