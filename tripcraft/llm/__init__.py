"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with its own general interface, and a thin
query over the shared tables that applies it to a whole table.
"""
