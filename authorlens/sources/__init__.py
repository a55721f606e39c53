"""Readers with fixed schemas, and the table sinks the jobs write through."""

from authorlens.sources.tables import (
    COMMITS_SCHEMA,
    FEATURE_ROWS_SCHEMA,
    FEATURES_SCHEMA,
    LABELLED_SCHEMA,
    LANGUAGES_SCHEMA,
    read_commits,
    read_feature_rows,
    read_labelled,
    read_languages,
    table_path,
)

__all__ = [
    "COMMITS_SCHEMA",
    "FEATURE_ROWS_SCHEMA",
    "FEATURES_SCHEMA",
    "LABELLED_SCHEMA",
    "LANGUAGES_SCHEMA",
    "read_commits",
    "read_feature_rows",
    "read_labelled",
    "read_languages",
    "table_path",
]
