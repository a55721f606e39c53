"""Intermediate tables in the folder that the whole cluster shares."""

from authorlens.sources.sinks import SHUFFLE_CLEANUP, stored

__all__ = ["SHUFFLE_CLEANUP", "stored"]
