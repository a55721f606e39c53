"""Column expressions shared by the operators."""

from authorlens.functions.categories import category_column, language_category
from authorlens.functions.hashing import stable_hash

__all__ = [
    "category_column",
    "language_category",
    "stable_hash",
]
