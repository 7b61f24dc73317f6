"""Seeded pseudo-random numbers that do not depend on partitioning.

Every random choice in the jobs (samples, splits, k-means++ seeds) is a pure
function of a seed, a purpose tag and the row's own values, so a rerun on a
different partitioning or cluster picks the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def seeded_hash(seed: int, tag: str, *cols) -> Column:
    """A 64-bit hash of (seed, tag, cols)."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *cols)


def seeded_uniform(seed: int, tag: str, *cols) -> Column:
    """A uniform double in the open interval (0, 1) from (seed, tag, cols)."""
    h = F.shiftrightunsigned(seeded_hash(seed, tag, *cols), 11)
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)
