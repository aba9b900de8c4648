"""Column expressions: tokenizers, post fields, hashing and time keys.

Each function returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation and works the same in batch and
streaming plans.
"""
