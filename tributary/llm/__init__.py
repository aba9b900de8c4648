"""Preparation of language-model training data, as Spark jobs.

Each module holds one operation with its own interface; ``jobs`` applies them
to the tables of a data folder. Nothing else in the library imports this
package.
"""
