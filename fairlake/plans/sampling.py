"""Sampling jobs over the gold table: the hold-out split, folds, class and cell weights, under- and oversampling,
and the feature views handed to training."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairlake.operators import sampling as S
from fairlake.operators.training import assemble_arrays, standardize_columns
from fairlake.plans.census import GOLD_BIASED_ROWS_SQL, GOLD_COLUMNS, GOLD_FEATURES, GOLD_ROWS_SQL, census_gold
from fairlake.sources.catalog import shared_dir

SEED = 42
TEST_FRACTION = Fraction(1, 5)
FOLDS = 5
KEEP_FRACTION = 0.25


def materialized_gold(spark: SparkSession, data_dir: str, variant: str = "full", columns=None) -> DataFrame:
    """Gold rows cut from their lineage (reliable checkpoint in the shared folder): the sampling jobs read
    their input in several passes, and this keeps each pass from redoing the deduplication shuffle."""
    shared_dir(spark)
    return census_gold(spark, data_dir, variant, columns).checkpoint(eager=True)


def high_income_women() -> F.Column:
    """The under-represented cohort in gold: sex 0 with income 1."""
    return (F.col("sex") == 0) & (F.col("income") == 1)


def holdout_split(gold: DataFrame, seed=SEED) -> DataFrame:
    return S.stratified_split(gold, "income", "row_id", TEST_FRACTION, seed)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split full gold once into 80% train and 20% test rows, keeping label proportions, repeatably."""
    return holdout_split(materialized_gold(spark, data_dir, columns=["row_id", "income"])).select("row_id", "income", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five label-stratified folds over the gold rows, repeatably."""
    return S.stratified_folds(materialized_gold(spark, data_dir, columns=["row_id", "income"]), "income", "row_id", FOLDS, SEED).select(
        "row_id", "income", "fold")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced label weights n / (K × rows of the label) over gold."""
    return S.balanced_weights(census_gold(spark, data_dir, columns=["income"]), ["income"]).select("income", "rows", "weight")


def sex_label_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights over the occurring (sex, label) cells of the biased gold table."""
    return S.balanced_weights(census_gold(spark, data_dir, "biased", ["sex", "income"]), ["sex", "income"]).select(
        "sex", "income", "rows", "weight")


def undersample_high_income_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep exactly round(0.25 m) of the m high-income women, chosen by seeded draw, and every other row."""
    return S.undersample(materialized_gold(spark, data_dir), high_income_women(), KEEP_FRACTION, "row_id", SEED).select(
        *GOLD_COLUMNS)


def oversample_sex_label_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rows until every (sex, label) cell has as many rows as the largest."""
    return S.oversample(materialized_gold(spark, data_dir), ["sex", "income"], "row_id", SEED).select(
        "row_id", "copy", *[c for c in GOLD_COLUMNS if c != "row_id"])


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten gold features as one array of doubles per row, and the label as a double; rows with a NULL
    feature are skipped."""
    return assemble_arrays(census_gold(spark, data_dir), GOLD_FEATURES, "income", handle_invalid="skip")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold feature centred and scaled to unit population deviation over the whole gold table."""
    return standardize_columns(census_gold(spark, data_dir), GOLD_FEATURES).select(*GOLD_COLUMNS)


# --- reference SQL (DuckDB) ------------------------------------------------------------------------------------

def _quota_sql(gold: str, strata: str, total: str) -> str:
    """Largest-remainder quotas per stratum of ``total`` rows; ties go to the smaller stratum."""
    return f"""(SELECT {strata}, base + CASE WHEN rk <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM (
      SELECT *, row_number() OVER (ORDER BY rem DESC, {strata}) AS rk FROM (
        SELECT c.{strata}, (k.t * c.nc) // k.n AS base, (k.t * c.nc) % k.n AS rem, k.t
        FROM (SELECT {strata}, count(*) AS nc FROM {gold} GROUP BY {strata}) c,
             (SELECT count(*) AS n, {total} AS t FROM {gold}) k) r) q)"""


STRATIFIED_HOLDOUT_SPLIT_SQL = f"""WITH gold AS ({GOLD_ROWS_SQL}),
quota AS {_quota_sql("gold", "income", "(count(*) + 4) // 5")},
ranked AS (SELECT row_id, income,
             row_number() OVER (PARTITION BY income ORDER BY md5('split-42:' || row_id::VARCHAR), row_id) AS rk
           FROM gold)
SELECT r.row_id, r.income, CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quota q ON r.income = q.income"""
STRATIFIED_FOLDS_SQL = f"""WITH gold AS ({GOLD_ROWS_SQL})
SELECT row_id, income,
  ((row_number() OVER (PARTITION BY income ORDER BY md5('folds-42:' || row_id::VARCHAR), row_id) - 1
    + ('0x' || substr(md5('folds-42-start:' || income::VARCHAR), 1, 6))::BIGINT % 5) % 5)::BIGINT AS fold
FROM gold"""
BALANCED_CLASS_WEIGHTS_SQL = f"""WITH gold AS ({GOLD_ROWS_SQL}),
c AS (SELECT income, count(*) AS rows FROM gold GROUP BY income)
SELECT income, rows, (SELECT count(*) FROM gold)::DOUBLE / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""
SEX_LABEL_WEIGHTS_SQL = f"""WITH gold AS ({GOLD_BIASED_ROWS_SQL}),
c AS (SELECT sex, income, count(*) AS rows FROM gold GROUP BY sex, income)
SELECT sex, income, rows, (SELECT count(*) FROM gold)::DOUBLE / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""
UNDERSAMPLE_HIGH_INCOME_WOMEN_SQL = f"""WITH gold AS ({GOLD_ROWS_SQL}),
cohort AS (SELECT *, row_number() OVER (ORDER BY md5('undersample-42:' || row_id::VARCHAR), row_id) AS rk
           FROM gold WHERE sex = 0 AND income = 1),
m AS (SELECT floor(0.25 * count(*) + 0.5) AS keep FROM cohort)
SELECT {", ".join(GOLD_COLUMNS)} FROM gold WHERE NOT (sex = 0 AND income = 1)
UNION ALL
SELECT {", ".join(GOLD_COLUMNS)} FROM cohort, m WHERE rk <= m.keep"""
OVERSAMPLE_SEX_LABEL_CELLS_SQL = f"""WITH gold AS ({GOLD_ROWS_SQL}),
cells AS (SELECT sex, income, count(*) AS s FROM gold GROUP BY sex, income),
m AS (SELECT max(s) AS m FROM cells),
ranked AS (SELECT g.*, c.s, m.m,
             row_number() OVER (PARTITION BY g.sex, g.income ORDER BY md5('oversample-42:' || g.row_id::VARCHAR),
                                g.row_id) AS rk
           FROM gold g JOIN cells c ON g.sex = c.sex AND g.income = c.income, m),
counted AS (SELECT *, m // s + CASE WHEN rk <= m % s THEN 1 ELSE 0 END AS copies FROM ranked)
SELECT row_id, unnest(range(1, copies + 1))::BIGINT AS copy, {", ".join(c for c in GOLD_COLUMNS if c != "row_id")}
FROM counted"""
ASSEMBLE_FEATURE_VECTORS_SQL = f"""WITH gold AS ({GOLD_ROWS_SQL})
SELECT row_id, [{", ".join(f"{c}::DOUBLE" for c in GOLD_FEATURES)}] AS features, income::DOUBLE AS label
FROM gold WHERE {" AND ".join(f"{c} IS NOT NULL" for c in GOLD_FEATURES)}"""
STANDARDIZE_FEATURES_SQL = f"""WITH gold AS ({GOLD_ROWS_SQL}),
st AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}" for c in GOLD_FEATURES)}
       FROM gold)
SELECT row_id, {", ".join(f"CASE WHEN s_{c} = 0 THEN CASE WHEN {c} IS NULL THEN NULL ELSE 0.0 END "
                          f"ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in GOLD_FEATURES)}, income
FROM gold, st"""
