"""Operators on small rows built here, with the edge cases of missing values, case and spacing."""

from __future__ import annotations

import pytest

from fairlake.functions.labels import normalized_label, repaired_label
from fairlake.operators import evaluation as V
from fairlake.operators import training as T
from fairlake.plans import census

# Person rows made up for the test: (row_id, workclass, occupation, native_country, race, sex, income)
EDGE_ROWS = [
    (1, "Private", "Sales", "United-States", "White", "Male", ">50K"),
    (2, "Private", "Sales", "England", "Black", "Female", ">50K."),
    (3, "Never-worked", "?", "Scotland", "Other", "Female", "<=50K."),
    (4, "?", "?", "?", "White", "Male", " >50K"),
    (5, None, None, None, "White", "Female", "<=50K"),
    (6, "?", None, "Mexico", "White", "Male", "<=50K"),
    (7, "Private", "?", "South", "Asian-Pac-Islander", "Male", "<=50K"),
    (8, "State-gov", "Sales", "South", "White", "Female", ">50K. "),
    (9, "Private", "Sales", "Atlantis", "White", None, ">50K"),
    (10, "Private", "Sales", "India", "White", None, "<=50K"),
    (11, "Private", "Sales", "India", "White", "Female", None),
    (12, "Never-worked", None, "South", None, "male", ">50k"),
]


@pytest.fixture(scope="module")
def bronze(spark):
    rows = [(r[0], 30, r[1], 1, "HS-grad", 9, "Never-married", r[2], "Own-child", r[4], r[5], 0, 0, 40, r[3], r[6])
            for r in EDGE_ROWS]
    schema = ("row_id long, age long, workclass string, fnlwgt long, education string, education_num long, "
              "marital_status string, occupation string, relationship string, race string, sex string, "
              "capital_gain long, capital_loss long, hours_per_week long, native_country string, income string")
    raw = spark.createDataFrame(rows, schema)
    return raw.withColumn("income", repaired_label("income"))


def _by_id(df, cols):
    return {r["row_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_label_repair(spark):
    df = spark.createDataFrame([(">50K.",), (" >50K",), (">50K. ",), (">50k",), (None,), (">50K.\n",), ("\t<=50K",)],
                               "v string")
    got = [r[0] for r in df.select(repaired_label("v")).collect()]
    assert got == [">50K", ">50K", ">50K.", ">50k", None, ">50K.\n", "\t<=50K"]
    norm = [r[0] for r in df.select(normalized_label("v")).collect()]
    assert norm[3] == ">50K" and norm[2] == ">50K."


def test_biased_filter_uses_three_valued_logic(bronze):
    kept = {r.row_id for r in census.biased_rows(bronze).collect()}
    assert kept == {1, 3, 4, 5, 6, 7, 8, 10, 12}


def test_silver_rules(bronze):
    silver = _by_id(census.silver_rows(bronze), ["workclass", "occupation", "native_country", "income"])
    ni = "Not-Informed"
    assert silver[1] == ("Private", "Sales", "United-States", 1)
    assert silver[3] == ("Never-worked", "Unemployed", "Scotland", 0)
    assert silver[4] == (ni, ni, ni, 1)
    assert silver[5] == (ni, ni, ni, 0)
    assert silver[6] == ("?", None, "Mexico", 0)
    assert silver[7] == ("Private", "?", "South Korea", 0)
    assert silver[8] == ("State-gov", "Sales", "South", 0)
    assert silver[11][3] == 0
    assert silver[12] == ("Never-worked", "Unemployed", "South", 0)


def test_gold_codes(spark, bronze, sf001):
    from fairlake.sources.deliveries import read_code_books

    gold = _by_id(census.gold_rows(census.silver_rows(bronze), read_code_books(spark, sf001)),
                  ["workclass", "occupation", "native_country", "race", "sex"])
    assert gold[1] == (1, 1, 840, 1, 1)
    assert gold[2] == (1, 1, 826, 2, 0)
    assert gold[3] == (8, 15, 826, 0, 0)
    assert gold[4] == (0, 0, 0, 1, 1)
    assert gold[6] == (None, None, 484, 1, 1)
    assert gold[7] == (1, None, 410, 3, 1)
    assert gold[9] == (1, 1, None, 1, 0)
    assert gold[12] == (8, 15, 840, None, 0)


def test_binarize_refuses_encoded_label(bronze):
    silver = census.silver_rows(bronze)
    with pytest.raises(TypeError):
        census.binarize_target(silver, "income", ">50K")


def test_drop_unknown_column_fails(bronze):
    with pytest.raises(ValueError):
        census.drop_columns(bronze, ["no_such_column"])


def _scored(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame([("r", i, y, p) for i, (y, p) in enumerate(rows)],
                                 "run_id string, row_id long, label long, prediction long")


@pytest.mark.parametrize("counts,expected", [
    ((3, 1, 2, 4), {"0": (0.6, 0.75, 0.6667), "1": (0.8, 0.6667, 0.7273), "macro avg": (0.7, 0.7083, 0.6970),
                    "weighted avg": (0.72, 0.7, 0.7030)}),
    ((0, 0, 3, 1), {"0": (0, 0, 0), "1": (1, 0.25, 0.4), "macro avg": (0.5, 0.125, 0.2),
                    "weighted avg": (1, 0.25, 0.4)}),
    ((0, 0, 0, 4), {"1": (1, 1, 1), "macro avg": (1, 1, 1), "weighted avg": (1, 1, 1)}),
])
def test_classification_report(spark, counts, expected):
    out = {r["class"]: (r.precision, r.recall, r.f1) for r in
           V.classification_report(_scored(spark, *counts), ["run_id"]).collect()}
    assert set(out) == set(expected)
    for k, v in expected.items():
        assert out[k] == pytest.approx(v, abs=1e-4)


def test_roc_auc_matches_pairs(spark):
    import random

    rng = random.Random(5)
    rows = [("r", i, rng.randint(0, 1), round(rng.random(), 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "run_id string, row_id long, label long, probability double")
    got = V.roc_auc(df, ["run_id"], buckets=16).first()["auc"]
    pos = [p for _, _, y, p in rows if y == 1]
    neg = [p for _, _, y, p in rows if y == 0]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want, abs=1e-12)


def test_forest_params_mapping():
    p = T.forest_params(T.ForestSettings(120, 4, "log2", False, "entropy", 9, 2), 10)
    assert p == {"numTrees": 120, "maxDepth": 4, "featureSubsetStrategy": "3", "bootstrap": False,
                 "impurity": "entropy", "minInstancesPerNode": 5}


def test_draw_settings_in_ranges():
    for s in T.draw_settings(50, 3):
        assert 50 <= s.n_estimators <= 300 and 1 <= s.max_depth <= 10
        assert 2 <= s.min_samples_split <= 10 and 1 <= s.min_samples_leaf <= 10
    assert T.draw_settings(5, 3) == T.draw_settings(5, 3)


def test_delimited_deliveries_round_trip(spark, sf0001, tmp_path):
    from fairlake.sources.deliveries import LABEL_SCHEMA, read_delimited, read_labels

    labels = read_labels(spark, sf0001)
    out = str(tmp_path / "labels_csv")
    labels.write.option("header", True).csv(out)
    back = read_delimited(spark, out, LABEL_SCHEMA)
    assert back.schema == LABEL_SCHEMA
    assert back.count() == labels.count()
    assert sorted(r.row_id for r in back.collect()) == sorted(r.row_id for r in labels.collect())
