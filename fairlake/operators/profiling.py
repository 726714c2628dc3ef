"""Imbalance profiling: counts, domains, rates, ordered reports and bounded-error estimates.

All of these are hash aggregations with map-side partial aggregation, so a hot group (one district holding a
tenth of the rows, or a label holding most of them) is pre-aggregated inside each task before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows() -> Column:
    return F.count(F.lit(1))


def value_counts(df: DataFrame, columns: Sequence[str], count_name: str = "total") -> DataFrame:
    """Rows per distinct combination of values; NULL is a group of its own, empty cells have no row."""
    return df.groupBy(*columns).agg(count_rows().alias(count_name))


def category_domains(df: DataFrame, columns: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Every distinct value (NULL and markers included) of each column with its row count, in one scan."""
    return (
        df.select(*[F.col(c).cast("string") for c in columns])
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count_rows().alias(count_name))
    )


def ordered_positions(df: DataFrame, group: str, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number rows 1..n in the order ``group`` ascending (NULL first), then ``order``.

    Rows are numbered inside each group in parallel; a group's offset is the number of rows of the groups
    before it, computed on the small per-group count table.
    """
    inner = df.withColumn("__pos", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    sizes = df.groupBy(group).agg(count_rows().alias("__size"))
    offsets = sizes.select(
        group,
        (F.sum("__size").over(Window.orderBy(F.col(group).asc_nulls_first())) - F.col("__size")).alias("__offset"),
    )
    return (
        inner.join(offsets, inner[group].eqNullSafe(offsets[group]))
        .drop(offsets[group])
        .withColumn(position, (F.col("__offset") + F.col("__pos")).cast("long"))
        .drop("__pos", "__offset")
    )


def rate_by_group(df: DataFrame, groups: Sequence[str], positive: Column) -> DataFrame:
    """Rows, positives and positive rate per group."""
    return (
        df.groupBy(*groups)
        .agg(count_rows().alias("rows"), F.count_if(positive).alias("positives"))
        .withColumn("rate", F.col("positives") / F.col("rows"))
    )


def percentage_by_group(df: DataFrame, group: str, positive: Column) -> DataFrame:
    """Rows per group and the percentage of them for which ``positive`` holds (NULL counts as not)."""
    return df.groupBy(group).agg(
        count_rows().alias("rows"),
        (F.lit(100.0) * F.count_if(positive) / count_rows()).alias("pct"),
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: table rows, NULLs and their share (0 for an empty table), in one scan."""
    wide = df.agg(count_rows().alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (
        wide.unpivot(["rows"], list(columns), "column_name", "nulls")
        .select(
            "column_name",
            "rows",
            "nulls",
            F.coalesce(F.try_divide(F.col("nulls").cast("double"), F.col("rows")), F.lit(0.0)).alias("share"),
        )
    )


def stats_by_label(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Count, mean, population deviation, minimum and maximum of each feature per label value."""
    long = df.select(label, *[F.col(c).cast("long") for c in features]).unpivot([label], list(features), "feature", "value")
    return long.groupBy("feature", label).agg(
        F.count("value").alias("n"),
        F.avg(F.col("value").cast("double")).alias("mean"),
        F.stddev_pop(F.col("value").cast("double")).alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def approx_distinct_by_group(df: DataFrame, group: str, column: str, rsd: float = 0.02) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate of distinct values per group; registers merge map-side."""
    return df.groupBy(group).agg(
        count_rows().alias("lines"),
        F.approx_count_distinct(column, rsd).alias("estimate"),
    )
