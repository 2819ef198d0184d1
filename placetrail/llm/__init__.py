"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; ``jobs`` applies
them to a folder of tables. Operators take the names of the id and text
columns, look at no other column, and return columns of their own, so extra
columns of any name do no harm.
"""
