"""Readers for the raw deliveries and the layer catalog that stores bronze, silver and gold tables."""

from fairlake.sources.deliveries import (
    CODE_BOOK_SCHEMA,
    FEATURE_SCHEMA,
    LABEL_SCHEMA,
    SCORED_SCHEMA,
    TRIAL_SCHEMA,
    read_code_books,
    read_features,
    read_labels,
    read_scored_rows,
    read_trials,
)
from fairlake.sources.catalog import LayerCatalog, shared_dir

__all__ = [
    "CODE_BOOK_SCHEMA",
    "FEATURE_SCHEMA",
    "LABEL_SCHEMA",
    "SCORED_SCHEMA",
    "TRIAL_SCHEMA",
    "LayerCatalog",
    "read_code_books",
    "read_features",
    "read_labels",
    "read_scored_rows",
    "read_trials",
    "shared_dir",
]
