"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator over plain DataFrames; ``queries`` applies them to
a folder of tables, and ``storage``, ``words``, ``tokens`` and ``components`` hold
what several of them share. Nothing else in the library imports this package.
"""
