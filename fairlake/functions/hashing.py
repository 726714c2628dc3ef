"""Stable per-row hashes for repeatable random choices.

A row's draw is ``md5('<seed>:<row_id>')``: it depends only on the seed and the key, never on partitioning or
row order, and any SQL engine with ``md5`` reproduces it. The first hex digits give a uniform bucket, used to
split large strata into many small, evenly sized pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_HEX_DIGITS = 4
BUCKETS = 16**BUCKET_HEX_DIGITS


def stable_hash(key, seed) -> Column:
    """Hex md5 of ``'<seed>:<key>'``; ``seed`` may carry a purpose prefix such as ``'split-42'``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_bucket(hash_col, digits: int = BUCKET_HEX_DIGITS) -> Column:
    """Integer bucket in ``[0, 16**digits)`` from the leading hex digits of a hash."""
    hash_col = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.conv(F.substring(hash_col, 1, digits), 16, 10).cast("long")
