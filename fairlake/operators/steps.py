"""Ordered, named table-to-table steps.

A step is ``(name, fn, kwargs)`` with ``fn(df, **kwargs) -> DataFrame``. Steps are stateless and lazy, so a
chain of them collapses into one projection that Catalyst optimises as a whole: running the cleaning layer
is one scan, one project and one write, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Step = tuple[str, Callable[..., DataFrame], dict]


def run_named_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply each step in order, passing its keyword arguments."""
    names = [name for name, _, _ in steps]
    if len(set(names)) != len(names):
        raise ValueError(f"step names must be unique: {names}")
    return reduce(lambda acc, step: acc.transform(step[1], **step[2]), steps, df)


def run_steps_tracking_hits(
    df: DataFrame, steps: Sequence[Step], tracked: Sequence[str], compared: Sequence[str], prefix: str = "hit_"
) -> DataFrame:
    """Run the steps and add, for each tracked step, a 0/1 column saying whether it changed the row.

    A step hits a row when at least one of the ``compared`` columns differs (NULL-safe) after the step from
    the value the earlier steps left. The comparison is a projection beside the step, so no extra pass is made.
    """
    tracked = list(tracked)
    for name, fn, kwargs in steps:
        if name in tracked:
            present = [c for c in compared if c in df.columns]
            df = df.withColumns({f"__before_{c}": F.col(c) for c in present})
            df = fn(df, **kwargs)
            changed = [~F.col(c).eqNullSafe(F.col(f"__before_{c}")) for c in present if c in df.columns]
            flag = reduce(lambda a, b: a | b, changed) if changed else F.lit(False)
            df = df.withColumn(f"{prefix}{name}", flag.cast("long")).drop(*[f"__before_{c}" for c in present])
        else:
            df = fn(df, **kwargs)
    return df
