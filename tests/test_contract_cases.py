"""Hand-worked cases: padded, empty and multi-line names, authors without commits, reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from authorlens.functions.text import normal_form_py
from authorlens.operators.language_reports import ALPHABETICAL_CATEGORIES, author_primary_language


def test_primary_language_of_authors_without_commits(spark):
    zeros = {c: 0 for c in ALPHABETICAL_CATEGORIES}
    rows = [{"author": "none", "commits": 0, **zeros}, {"author": "other", "commits": 4, **zeros},
            {"author": "tie", "commits": 8, **zeros, "go": 2, "css": 2}]
    schema = "author string, commits long, " + ", ".join(f"{c} long" for c in ALPHABETICAL_CATEGORIES)
    got = {r.author: tuple(r)[1:] for r in author_primary_language(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"none": (None, 0, None), "other": (None, 0, 0.0), "tie": ("css", 2, 0.25)}


@pytest.mark.parametrize("name", ["\u0390", "\u03b0", "Stra\u00dfe", "\u212bngstr\u00f6m"])
def test_normal_form_ignores_case(name):
    assert normal_form_py(name) == normal_form_py(name.upper()) == normal_form_py(normal_form_py(name))
