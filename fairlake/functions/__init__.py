"""Column expressions shared by the operators; all are Spark built-ins, so they stay inside codegen."""

from fairlake.functions.labels import (
    exact_flag,
    normalized_label,
    repaired_label,
    strip_final_period,
    needs_repair,
)
from fairlake.functions.hashing import stable_hash, hash_bucket

__all__ = [
    "exact_flag",
    "hash_bucket",
    "needs_repair",
    "normalized_label",
    "repaired_label",
    "stable_hash",
    "strip_final_period",
]
