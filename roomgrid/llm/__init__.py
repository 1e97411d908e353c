"""Operators that prepare text, vectors and web pages as language-model training data.

Each module holds one operator with its general interface and a thin job of
``(spark, root)`` that applies it to a whole landed table.
"""
