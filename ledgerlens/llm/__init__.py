"""Preparation of text corpora for language-model training.

Each module holds one operation as functions from DataFrames to DataFrames;
``jobs`` runs them over the stored ``documents``, ``pages`` and ``benchmark``
tables.
"""
