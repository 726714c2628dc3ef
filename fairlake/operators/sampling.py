"""Exact, repeatable sampling: stratified splits and folds, quota selection, class weights and resampling.

A row's random draw is the md5 of ``'<seed>:<key>'`` (see :mod:`fairlake.functions.hashing`), so a choice
depends only on the seed and the row key, never on partitioning or order, and exactly the requested number of
rows is chosen (``sampleBy`` only approximates it).

Ranking rows by their draw inside a stratum would put a whole stratum (half the table, for a binary label) in
one task. Instead the draw's leading hex digits split each stratum into 65,536 buckets:

* counts per (stratum, bucket) form a small table, and the cumulative count tells, per stratum, the one
  bucket in which the quota boundary falls;
* rows of lower buckets are selected and rows of higher buckets are not, by a map-side comparison;
* only the rows of the boundary bucket (about 1/65,536 of the stratum) are ranked, to find the exact cut-off.

Where every row needs its exact rank (folds), rows are ranked inside each (stratum, bucket) in parallel and the
bucket's offset comes from the small count table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairlake.functions.hashing import BUCKETS, hash_bucket, stable_hash

# Tables joined by broadcast must hold at most this many rows; larger ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 200_000


def small_join(big: DataFrame, small: DataFrame, on, how: str = "inner", rows_bound: int | None = None) -> DataFrame:
    """Join a small table to a big one.

    With a known bound on the small side's rows (for example strata × buckets) within
    :data:`BROADCAST_ROW_LIMIT`, the small side is broadcast. Without one, the join is left to adaptive
    execution, which broadcasts only when the side's measured size at run time is under its threshold.
    """
    fits = rows_bound is not None and rows_bound <= BROADCAST_ROW_LIMIT
    return big.join(F.broadcast(small) if fits else small, on, how)


def with_draw(df: DataFrame, key: str, seed) -> DataFrame:
    """Add the row's draw ``__h`` (hex md5 of seed and key) and its bucket ``__b``."""
    h = stable_hash(key, seed)
    return df.withColumn("__h", h).withColumn("__b", hash_bucket("__h"))


def _bucket_counts(drawn: DataFrame, strata: Sequence[str]) -> DataFrame:
    counts = drawn.groupBy(*strata, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*strata).orderBy("__b")
    return counts.withColumn("__before", F.sum("__n").over(before) - F.col("__n"))


def select_lowest(df: DataFrame, strata: Sequence[str], quotas: DataFrame, key: str, seed, flag: str = "selected",
                  n_strata: int | None = None) -> DataFrame:
    """Flag, in each stratum, the ``quota`` rows with the smallest draw (ties broken by key).

    ``quotas`` has the strata columns and ``quota``; a stratum missing from it gets quota 0. ``n_strata``, when
    known, bounds the per-stratum tables so they can be broadcast.
    """
    strata = list(strata)
    drawn = with_draw(df, key, seed)
    counts = _bucket_counts(drawn, strata)
    with_quota = small_join(counts, quotas, strata, "left", n_strata).withColumn(
        "quota", F.coalesce("quota", F.lit(0)))
    boundary = with_quota.where(
        (F.col("__before") < F.col("quota")) & (F.col("quota") < F.col("__before") + F.col("__n"))
    ).select(*strata, F.col("__b").alias("__cut_b"), (F.col("quota") - F.col("__before")).alias("__need"))
    # rank only the rows of each stratum's boundary bucket to find the cut-off draw
    at_boundary = small_join(drawn.select(*strata, key, "__h", "__b"), boundary, strata, "inner", n_strata).where(
        F.col("__b") == F.col("__cut_b"))
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy("__h", key))
    cutoffs = at_boundary.withColumn("__r", rank).where(F.col("__r") == F.col("__need")).select(
        *strata, "__cut_b", F.col("__h").alias("__cut_h"), F.col(key).alias("__cut_k"))
    # strata whose quota ends exactly on a bucket edge (or covers everything / nothing) need no cut-off row
    edges = with_quota.groupBy(*strata).agg(
        F.max(F.when(F.col("__before") + F.col("__n") <= F.col("quota"), F.col("__b"))).alias("__last_full"))
    plan = edges.join(cutoffs, strata, "left")
    marked = small_join(drawn, plan, strata, "left", n_strata)
    b = F.col("__b")
    below_cut = (b < F.col("__cut_b")) | (
        (b == F.col("__cut_b"))
        & ((F.col("__h") < F.col("__cut_h")) | ((F.col("__h") == F.col("__cut_h")) & (F.col(key) <= F.col("__cut_k"))))
    )
    chosen = F.when(F.col("__cut_b").isNotNull(), below_cut).otherwise(
        F.coalesce(b <= F.col("__last_full"), F.lit(False)))
    return marked.withColumn(flag, chosen).drop("__h", "__b", "__cut_b", "__cut_h", "__cut_k", "__last_full")


def rank_in_strata(df: DataFrame, strata: Sequence[str], key: str, seed, rank: str = "rank",
                   n_strata: int | None = None) -> DataFrame:
    """Each row's exact 1-based rank by draw within its stratum, computed bucket by bucket in parallel."""
    strata = list(strata)
    drawn = with_draw(df, key, seed)
    offsets = _bucket_counts(drawn, strata).select(*strata, "__b", "__before")
    within = F.row_number().over(Window.partitionBy(*strata, "__b").orderBy("__h", key))
    bound = n_strata * BUCKETS if n_strata is not None else None
    ranked = small_join(drawn.withColumn("__r", within), offsets, [*strata, "__b"], "inner", bound)
    return ranked.withColumn(rank, (F.col("__before") + F.col("__r")).cast("long")).drop("__h", "__b", "__r", "__before")


def largest_remainder_quotas(counts: dict, total_quota: int) -> dict:
    """Share ``total_quota`` among strata in proportion to their counts; leftovers to the largest remainders,
    ties to the smaller stratum value."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: total_quota * c // n for k, c in counts.items()}
    rem = {k: total_quota * c % n for k, c in counts.items()}
    left = total_quota - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rem[k], k))[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, label: str, key: str, test_fraction=Fraction(1, 5), seed=42,
                     split: str = "split") -> DataFrame:
    """Tag each row 'train' or 'test': ceil(fraction × n) test rows shared among labels by largest remainder."""
    spark = df.sparkSession
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    frac = test_fraction if isinstance(test_fraction, Fraction) else Fraction(str(test_fraction))
    t = math.ceil(frac * n)
    quotas = largest_remainder_quotas(counts, t)
    qdf = _quota_frame(spark, df, label, quotas)
    chosen = select_lowest(df, [label], qdf, key, f"split-{seed}", "__test", len(quotas))
    return chosen.withColumn(split, F.when(F.col("__test"), F.lit("test")).otherwise(F.lit("train"))).drop("__test")


def _quota_frame(spark: SparkSession, df: DataFrame, label: str, quotas: dict) -> DataFrame:
    dtype = df.schema[label].dataType.simpleString()
    return spark.createDataFrame([(k, int(v)) for k, v in quotas.items()], f"{label} {dtype}, quota long")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed=42, fold: str = "fold") -> DataFrame:
    """Assign rows to ``k`` folds so that each label's fold sizes differ by at most one.

    Rows take folds round-robin in draw order, starting at a label-specific fold drawn from the seed, so which
    folds receive the extra rows is random too, and repeatable.
    """
    ranked = rank_in_strata(df, [label], key, f"folds-{seed}", "__rank")
    start = F.pmod(F.conv(F.substring(F.md5(F.concat(F.lit(f"folds-{seed}-start:"), F.col(label).cast("string"))),
                                      1, 6), 16, 10).cast("long"), F.lit(k))
    return ranked.withColumn(fold, F.pmod(F.col("__rank") - 1 + start, F.lit(k)).cast("long")).drop("__rank")


def balanced_weights(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """One row per occurring cell: rows and weight n / (K × rows), so every cell carries n / K in total."""
    counts = df.groupBy(*cells).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.withColumn(
        "weight", F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows")))


def with_weights(df: DataFrame, cells: Sequence[str], weight: str = "weight", n_cells: int | None = None) -> DataFrame:
    """Attach balanced weights over ``cells`` to every row (the weight table has one row per cell)."""
    w = balanced_weights(df, cells).select(*cells, F.col("weight").alias(weight))
    return small_join(df, w, list(cells), "inner", n_cells)


def undersample(df: DataFrame, cohort: Column, keep_fraction: float, key: str, seed=42) -> DataFrame:
    """Keep all rows outside ``cohort`` and exactly round(keep_fraction × m) of its m rows (halves round up)."""
    spark = df.sparkSession
    flagged = df.withColumn("__cohort", F.coalesce(cohort, F.lit(False)))
    sizes = {r["__cohort"]: r["n"] for r in flagged.groupBy("__cohort").agg(F.count(F.lit(1)).alias("n")).collect()}
    m = sizes.get(True, 0)
    keep = math.floor(keep_fraction * m + 0.5)
    quotas = spark.createDataFrame([(True, keep), (False, sizes.get(False, 0))], "__cohort boolean, quota long")
    chosen = select_lowest(flagged, ["__cohort"], quotas, key, f"undersample-{seed}", "__keep", 2)
    return chosen.where("__keep").drop("__keep", "__cohort")


def oversample(df: DataFrame, cells: Sequence[str], key: str, seed=42, copy: str = "copy") -> DataFrame:
    """Grow every cell to the size M of the largest: each row repeats floor(M / s) times and M mod s of the
    cell's rows, chosen by draw, once more. ``copy`` numbers a row's appearances from 1."""
    cells = list(cells)
    sizes = df.groupBy(*cells).agg(F.count(F.lit(1)).alias("__s"))
    largest, n_cells = sizes.agg(F.max("__s"), F.count("*")).first()
    largest = largest or 0
    plan = sizes.select(*cells, "__s", (F.lit(largest) / F.col("__s")).cast("long").alias("__whole"),
                        F.pmod(F.lit(largest), F.col("__s")).alias("quota"))
    chosen = select_lowest(df, cells, plan.select(*cells, "quota"), key, f"oversample-{seed}", "__extra", n_cells)
    counted = small_join(chosen, plan.select(*cells, "__whole"), cells, "left", n_cells)
    copies = F.col("__whole") + F.col("__extra").cast("long")
    return counted.select(F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias(copy), *df.columns)
