"""Preparation of language-model training data: filters, near-duplicate search, mixing and token files.

Each module holds one operator over DataFrames and, beside it, a query that applies the operator to the
tables of an extract folder.
"""
