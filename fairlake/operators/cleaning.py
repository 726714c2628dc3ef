"""Rule-based cleaning operators.

Each operator is a general ``DataFrame -> DataFrame`` function whose columns and values are parameters; the
census rules are one preset of them (``fairlake.plans.census``). Matching is exact: case and spaces count, and
NULL never equals a value, so a NULL condition leaves the row unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairlake.functions.labels import exact_flag


def _is(c: str, value) -> F.Column:
    """Exact, NULL-safe equality that is never NULL."""
    return F.col(c).eqNullSafe(F.lit(value))


def binarize_target(df: DataFrame, target: str, positive: str) -> DataFrame:
    """Replace the label by 1 where it equals ``positive`` exactly, else 0 (NULL gives 0).

    Refuses a label that is already numeric, since applying the rule twice would turn every 1 into 0.
    """
    if not isinstance(df.schema[target].dataType, T.StringType):
        raise TypeError(f"column {target!r} is already encoded ({df.schema[target].dataType.simpleString()})")
    return df.withColumn(target, exact_flag(target, positive))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns; unknown names are an error rather than silently ignored."""
    unknown = sorted(set(columns) - set(df.columns))
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*dict.fromkeys(columns))


def impute_from_column(df: DataFrame, when_column: str, when_value, target: str, value) -> DataFrame:
    """Set ``target`` to ``value`` on rows where ``when_column`` equals ``when_value``, whatever it held."""
    return df.withColumn(target, F.when(_is(when_column, when_value), F.lit(value)).otherwise(F.col(target)))


def fill_jointly_missing(df: DataFrame, columns: Sequence[str], marker: str, value) -> DataFrame:
    """Fill all ``columns`` with ``value`` where all of them hold ``marker`` or all of them are NULL.

    The mask is computed once from the incoming values, so filling the first column cannot change the test
    for the second. A marker beside a NULL, or one missing value alone, stays as it is.
    """
    all_marker = reduce(lambda a, b: a & b, [_is(c, marker) for c in columns])
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])
    mask = all_marker | all_null
    return df.withColumns({c: F.when(mask, F.lit(value)).otherwise(F.col(c)) for c in columns})


def fill_missing(df: DataFrame, column: str, marker: str, value) -> DataFrame:
    """Fill ``column`` with ``value`` where it is NULL or equals ``marker``."""
    missing = F.col(column).isNull() | _is(column, marker)
    return df.withColumn(column, F.when(missing, F.lit(value)).otherwise(F.col(column)))


def recode_with_context(df: DataFrame, column: str, value, context_column: str, context_value, new_value) -> DataFrame:
    """Replace ``value`` by ``new_value`` in ``column`` only where ``context_column`` equals ``context_value``."""
    hit = _is(column, value) & _is(context_column, context_value)
    return df.withColumn(column, F.when(hit, F.lit(new_value)).otherwise(F.col(column)))


def exclude_cohort(df: DataFrame, conditions: dict) -> DataFrame:
    """Remove the rows matching every ``column = value`` condition, under SQL three-valued logic.

    ``WHERE NOT (a = x AND b = y)`` keeps a row only when the negation is true, so a row with a NULL in a
    compared column is dropped unless another comparison is already false.
    """
    cohort = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()])
    return df.where(~cohort)


def select_cohort(df: DataFrame, conditions: dict) -> DataFrame:
    """Keep the rows matching every ``column = value`` condition."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()]))
