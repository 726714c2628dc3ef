"""Confidence intervals for differences between groups, by resampling counts instead of rows."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Random samples behind an interval.
SAMPLES = 10_000
#: Measures as (counted, among): labels and predictions of the rows, in the order of :func:`_cells`.
MEASURES = {
    "accuracy": ([1, 0, 0, 1], [1, 1, 1, 1]),
    "selection_rate": ([0, 1, 0, 1], [1, 1, 1, 1]),
    "tpr": ([0, 0, 0, 1], [0, 0, 1, 1]),
    "fpr": ([0, 1, 0, 0], [1, 1, 0, 0]),
}


def _cells(group: str) -> dict:
    """Counts of both groups' rows by label and prediction, and of all other rows."""
    same = {f"{g}{y}{p}": (F.col(group) == g) & (F.col("label") == y) & (F.col("prediction") == p) for g in (0, 1) for y in (0, 1) for p in (0, 1)}
    return same | {"other": F.col(group).isNull() | ~F.col(group).isin(0, 1)}


def _gaps(cells: np.ndarray, measure: str) -> np.ndarray:
    """The measure of group 0 minus that of group 1 for each row of counts; NaN where a group has none to measure."""
    counted, among = (np.array(m) for m in MEASURES[measure])
    with np.errstate(divide="ignore", invalid="ignore"):
        return (cells[:, :4] @ counted) / (cells[:, :4] @ among) - (cells[:, 4:8] @ counted) / (cells[:, 4:8] @ among)


def gap_intervals(scores: DataFrame, by: Sequence[str], group: str = "sex", share: float = 0.95) -> DataFrame:
    """Each measure's gap between group 0 and group 1, with the interval that holds ``share`` of its random resamples.

    Drawing as many rows as there are, with replacement, means drawing their counts by group, label and prediction from a
    multinomial distribution. So the rows are counted once and never drawn, however many there are. The draws depend on the
    names in ``by`` only. Without rows to measure in either group, all values are NULL.
    """
    by = list(by)
    counts = scores.groupBy(*by).agg(*(F.count_if(cond).alias(name) for name, cond in _cells(group).items()))

    def intervals(batches):
        for batch in batches:
            rows = []
            for record in batch.itertuples(index=False):
                names, cells = record[:len(by)], np.array(record[len(by):], np.int64)
                rng = np.random.default_rng(zlib.crc32(repr(names).encode()))
                drawn = rng.multinomial(cells.sum(), cells / cells.sum(), SAMPLES)
                for measure in MEASURES:
                    gap = _gaps(cells[None, :], measure)[0]
                    if np.isnan(gap):
                        rows.append((*names, measure, None, None, None, None))
                        continue
                    low, high = np.nanquantile(_gaps(drawn, measure), [(1 - share) / 2, (1 + share) / 2])
                    rows.append((*names, measure, gap, low, high, bool(low > 0 or high < 0)))
            yield pd.DataFrame(rows, columns=[*by, "measure", "gap", "low", "high", "clear"]).astype({"clear": object})

    types = ", ".join(f"{c} {scores.schema[c].dataType.simpleString()}" for c in by)
    return counts.mapInPandas(intervals, f"{types}, measure string, gap double, low double, high double, clear boolean")
