"""Stable, seeded hashing for reproducible choices.

``xxhash64`` is a fixed algorithm evaluated inside whole-stage codegen, so a
value depends only on the row's content, the seed and a purpose label. It
does not depend on partitioning, file order or task retries. Different
purposes (split, shard, salary) give independent choices from one seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_hash(seed: int, purpose: str, *cols) -> Column:
    """64-bit hash of ``cols`` salted with ``seed`` and ``purpose``."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), *parts)
