"""Language categories as column expressions.

A language row's category comes from its lower-cased ``Language``: the 15
listed languages keep a category of their own, any other non-null value
(blank-padded and empty strings included) falls into ``other``, and NULL has
no category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from authorlens.defaults import CATEGORY_COLUMNS, LANGUAGE_COLUMN, LISTED_LANGUAGES, OTHER_COLUMN, OTHER_LABEL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_column(language, mapping: dict[str, str] = LANGUAGE_COLUMN,
                    other: str = OTHER_COLUMN) -> Column:
    """Feature column a language feeds: a canonical name, ``other`` or NULL."""
    lang = _col(language)
    lowered = F.lower(lang)
    expr = None
    for name, column in mapping.items():
        cond = lowered == F.lit(name)
        expr = F.when(cond, F.lit(column)) if expr is None else expr.when(cond, F.lit(column))
    return F.when(lang.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(other)))


def language_category(language, keep=LISTED_LANGUAGES, other: str = OTHER_LABEL) -> Column:
    """Category label keeping the original spelling of listed languages.

    ``PYTHON`` stays ``PYTHON``, ``Rust`` becomes ``Other``, NULL stays NULL.
    """
    lang = _col(language)
    return (F.when(lang.isNull(), F.lit(None).cast("string"))
            .when(F.lower(lang).isin(*keep), lang)
            .otherwise(F.lit(other)))


def category_bit(category, categories=CATEGORY_COLUMNS) -> Column:
    """The bit that stands for a category in a mask of several; NULL for none."""
    c = _col(category)
    expr = None
    for i, name in enumerate(categories):
        expr = F.when(c == name, 1 << i) if expr is None else expr.when(c == name, 1 << i)
    return expr


def mask_categories(mask, categories=CATEGORY_COLUMNS) -> Column:
    """The categories whose bits are set in ``mask``."""
    m = _col(mask)
    return F.array_compact(F.array(*[F.when(m.bitwiseAND(1 << i) != 0, name) for i, name in enumerate(categories)]))
