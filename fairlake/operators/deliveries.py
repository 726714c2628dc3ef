"""Reconciling repeated and corrected deliveries.

Deliveries repeat lines and send corrected versions of a record later. Every operator here aggregates by the
record key with hash aggregation, which combines rows map-side before the shuffle, so a record delivered many
times costs one partial aggregate per task rather than a sort of all its lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str = "row_id", order: str = "received_at", count_as: str | None = None) -> DataFrame:
    """One row per key: the line with the greatest ``order`` value, columns unchanged.

    Lines sharing key and order value must be identical, so the choice is unique. With ``count_as`` the
    number of input lines of the key is added under that name.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(*others), F.col(order)).alias("__latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs).select(key, "__latest.*", *([count_as] if count_as else []))
    return out


def one_line_per_key(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per key, for deliveries whose lines of a key are all identical."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.first(c).alias(c) for c in others]).select(*df.columns)


def align_deliveries(features: DataFrame, labels: DataFrame, key: str = "row_id", label: str = "income") -> DataFrame:
    """Full outer alignment of two deliveries with per-key presence and line counts."""
    per_version = features.groupBy(key, "received_at").agg(F.count(F.lit(1)).alias("n"))
    f = per_version.groupBy(key).agg(
        F.sum("n").alias("feature_lines"), F.count(F.lit(1)).alias("feature_versions")
    )
    lab = labels.groupBy(key).agg(
        F.count(F.lit(1)).alias("label_lines"), F.max(F.col(label).isNotNull()).alias("has_label")
    )
    j = f.join(lab, key, "full")
    return j.select(
        key,
        F.col("feature_lines").isNotNull().alias("has_features"),
        F.coalesce(F.col("has_label"), F.lit(False)).alias("has_label"),
        F.coalesce(F.col("feature_lines"), F.lit(0)).cast("long").alias("feature_lines"),
        F.coalesce(F.col("label_lines"), F.lit(0)).cast("long").alias("label_lines"),
        F.coalesce(F.col("feature_versions"), F.lit(0)).cast("long").alias("feature_versions"),
    )


def version_changes(df: DataFrame, compared: Sequence[str], key: str = "row_id", order: str = "received_at") -> DataFrame:
    """Keys delivered in two or more versions, with the columns that differ between first and latest.

    The comparison is NULL-safe; ``changed_columns`` is sorted by name. Keys with several versions are found from two
    narrow columns first, so the compared values of the others are never aggregated.
    """
    cols = sorted(compared)
    several = df.groupBy(key).agg(F.min(order).alias("__a"), F.max(order).alias("__z")).where("__a < __z").select(key)
    per_key = df.join(several, key, "left_semi").groupBy(key).agg(
        F.count_distinct(F.col(order)).alias("versions"),
        F.min(order).alias("first_received_at"),
        F.max(order).alias("last_received_at"),
        F.min_by(F.struct(*cols), F.col(order)).alias("__first"),
        F.max_by(F.struct(*cols), F.col(order)).alias("__last"),
    ).where(F.col("versions") >= 2)
    diffs = [F.when(~F.col(f"__first.{c}").eqNullSafe(F.col(f"__last.{c}")), F.lit(c)) for c in cols]
    return per_key.select(
        key,
        F.col("versions").cast("long").alias("versions"),
        "first_received_at",
        "last_received_at",
        F.array_compact(F.array(*diffs)).alias("changed_columns"),
    )


def wave_date(source_file: str = "source_file") -> F.Column:
    """The date after ``wave_date=`` in a delivery path."""
    return F.to_date(F.regexp_extract(F.col(source_file), r"wave_date=(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def lag_microseconds(received_at: str = "received_at", wave: F.Column | None = None) -> F.Column:
    """Time from the wave date at 00:00 to the landing time, both without zone."""
    wave = wave if wave is not None else wave_date()
    return F.timestamp_diff("MICROSECOND", wave.cast("timestamp_ntz"), F.col(received_at))


def late_lines(df: DataFrame, source: str, late_after_days: float = 2.0) -> DataFrame:
    """Lines per delivery file, those landing ``late_after_days`` or more after the wave date, and the largest lag."""
    limit_us = int(late_after_days * 86_400_000_000)
    lag = lag_microseconds()
    return (
        df.select("source_file", wave_date().alias("wave_date"), lag.alias("lag_us"))
        .groupBy("source_file", "wave_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag_us") >= F.lit(limit_us)).alias("late_rows"),
            (F.max("lag_us") / F.lit(3_600_000_000.0)).alias("max_lag_hours"),
        )
        .select(F.lit(source).alias("source"), "source_file", "wave_date", "rows", "late_rows", "max_lag_hours")
    )
