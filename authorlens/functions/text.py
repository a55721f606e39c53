"""Text helpers: Unicode white space classes and the author-name normal form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters with the Unicode White_Space property: the ASCII controls
# tab, line feed, vertical tab, form feed, carriage return, next line (U+0085),
# and every space, line and paragraph separator (general category Z).
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def is_blank(c: Column) -> Column:
    """Non-NULL and empty or only white space."""
    return c.isNotNull() & c.rlike(f"^{WHITE_SPACE_CLASS}*$")


def is_padded(c: Column) -> Column:
    """Not blank, with leading or trailing white space."""
    return (c.isNotNull() & ~c.rlike(f"^{WHITE_SPACE_CLASS}*$")
            & c.rlike(f"^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$"))


def normal_form_py(name: str | None) -> str | None:
    """NFKC, full case folding, NFKC again (folding may decompose), trimmed, inner white-space runs collapsed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name).casefold())
    return " ".join(folded.split())


def _normal_form_udf():
    # Built in a closure so the function ships to Python workers by value and
    # needs nothing but the standard library there.
    def normal_forms(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(name):
            return " ".join(ud.normalize("NFKC", ud.normalize("NFKC", name).casefold()).split())

        return names.map(one, na_action="ignore")

    return F.pandas_udf(normal_forms, T.StringType())


def author_normal_form(c: Column) -> Column:
    """Normal form of an author name.

    Spark has no built-in Unicode normalization, so this is an Arrow-batched
    pandas UDF. It can run on every commit row: that costs less than a shuffle
    by name to run it once for each.
    """
    return _normal_form_udf()(c)
