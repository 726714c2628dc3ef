"""Sampling jobs against their reference SQL, plus the laws of splits, folds and resampling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fairlake.operators import sampling as S
from fairlake.plans import sampling
from tests.conftest import assert_same_rows, duck

CASES = [
    (sampling.stratified_holdout_split, sampling.STRATIFIED_HOLDOUT_SPLIT_SQL),
    (sampling.stratified_folds, sampling.STRATIFIED_FOLDS_SQL),
    (sampling.balanced_class_weights, sampling.BALANCED_CLASS_WEIGHTS_SQL),
    (sampling.sex_label_weights, sampling.SEX_LABEL_WEIGHTS_SQL),
    (sampling.undersample_high_income_women, sampling.UNDERSAMPLE_HIGH_INCOME_WOMEN_SQL),
    (sampling.oversample_sex_label_cells, sampling.OVERSAMPLE_SEX_LABEL_CELLS_SQL),
    (sampling.assemble_feature_vectors, sampling.ASSEMBLE_FEATURE_VECTORS_SQL),
    (sampling.standardize_features, sampling.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql, tol=1e-7)


def _rows(spark, n):
    # small rows built for the test, with repeated labels and an empty stratum
    return spark.createDataFrame([(i, i % 3 if i % 7 else 0) for i in range(n)], "row_id long, label long")


def test_split_is_exact_and_ignores_partitioning(spark):
    df = _rows(spark, 1001)
    a = {r.row_id: r.split for r in S.stratified_split(df, "label", "row_id").collect()}
    b = {r.row_id: r.split for r in S.stratified_split(df.repartition(7).orderBy(F.rand(3)), "label", "row_id").collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 201  # ceil(0.2 × 1001)


def test_select_lowest_matches_brute_force(spark):
    df = _rows(spark, 3000)
    quotas = spark.createDataFrame([(0, 5), (1, 999), (2, 0)], "label long, quota long")
    got = {r.row_id for r in S.select_lowest(df, ["label"], quotas, "row_id", "t", "sel", 3).where("sel").collect()}
    hashed = df.withColumn("h", F.md5(F.concat(F.lit("t:"), F.col("row_id").cast("string")))).collect()
    want = set()
    for lab, q in ((0, 5), (1, 999), (2, 0)):
        ids = sorted((r.h, r.row_id) for r in hashed if r.label == lab)
        want |= {i for _, i in ids[:q]}
    assert got == want


def test_folds_are_balanced(spark):
    out = S.stratified_folds(_rows(spark, 997), "label", "row_id", 5, 1).groupBy("label", "fold").count().collect()
    by_label = {}
    for r in out:
        by_label.setdefault(r.label, []).append(r["count"])
    for counts in by_label.values():
        assert max(counts) - min(counts) <= 1


def test_oversample_fills_every_cell(spark):
    df = _rows(spark, 500).withColumn("sex", F.col("row_id") % 2)
    out = S.oversample(df, ["sex", "label"], "row_id", 7)
    sizes = [r["count"] for r in out.groupBy("sex", "label").count().collect()]
    assert len(set(sizes)) == 1
    assert out.select("row_id").distinct().count() == 500
