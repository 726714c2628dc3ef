"""Shapley values, confidence intervals and code proposals against slower ways to get the same."""

from __future__ import annotations

import math
import random
import time
from itertools import combinations

import numpy as np
import pytest

from fairlake.operators import training as T
from fairlake.operators.encoding import nearest_entries
from fairlake.operators.explaining import Leaves, explain, tree_nodes
from fairlake.operators.intervals import gap_intervals
from fairlake.plans import experiments, profiles

NAMES = ["a", "b", "c", "d"]


def value(nodes, node, x, known):
    """A tree's value when only some features are known."""
    left, right, feature, threshold, weight, share = nodes[node]
    if left < 0:
        return share
    if feature in known:
        return value(nodes, left if x[feature] <= threshold else right, x, known)
    return sum(nodes[k][4] / weight * value(nodes, k, x, known) for k in (left, right))


def shapley_by_hand(trees, x):
    out = []
    for f in range(len(x)):
        others = [g for g in range(len(x)) if g != f]
        total = 0.0
        for k in range(len(x)):
            for known in combinations(others, k):
                gain = sum(value(t, 0, x, {*known, f}) - value(t, 0, x, set(known)) for t in trees) / len(trees)
                total += gain * math.factorial(k) * math.factorial(len(x) - 1 - k) / math.factorial(len(x))
        out.append(total)
    return out


def test_contributions_are_shapley_values(spark, tmp_path):
    # made-up rows: the label depends on two features together
    rng = random.Random(1)
    rows = [(i, *(float(rng.randrange(6)) for _ in NAMES)) for i in range(300)]
    rows = [(*r, int((r[1] > 2) ^ (r[2] > 3)), 1.0 + r[0] % 2) for r in rows] + [(999, None, 1.0, 1.0, 1.0, 1, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double, d double, y long, weight double")
    settings = T.ForestSettings(5, 5)
    model = T.fit_forest(df, NAMES, "y", settings)
    path = T.save_model(model, str(tmp_path / "m"), df, NAMES, settings)
    trees = tree_nodes(spark, path)
    scaled = {r["row_id"]: r["__features"].toArray() for r in model.transform(df).collect()}
    got = explain(path, df, NAMES).collect()
    assert len(got) == 300 and len({r["base"] for r in got}) == 1
    for r in got:
        assert r["base"] + sum(r[n] for n in NAMES) == pytest.approx(r["probability"], abs=1e-9)
    for r in got[:20]:
        assert [r[n] for n in NAMES] == pytest.approx(shapley_by_hand(trees, scaled[r["row_id"]]), abs=1e-9)


def test_intervals_equal_those_of_resampled_rows(spark):
    # made-up scores: (run, sex, label, prediction)
    rng = np.random.default_rng(1)
    rows = [("a", int(s), int(y), int(rng.random() < (0.3 + 0.4 * y - 0.15 * s))) for s, y in zip(rng.integers(0, 2, 400), rng.integers(0, 2, 400))]
    rows += [("a", None, 1, 0)] * 20 + [("b", 0, 1, 1)] * 5
    schema = "run string, sex long, label long, prediction long"
    got = {(r["run"], r["measure"]): r for r in gap_intervals(spark.createDataFrame(rows, schema), ["run"]).collect()}
    assert sorted({k[0] for k in got}) == ["a", "b"] and len(got) == 8
    assert all(got["b", m][c] is None for m in ("accuracy", "tpr") for c in ("gap", "low", "high", "clear"))
    own = np.array([[-1 if v is None else v for v in r[1:]] for r in rows if r[0] == "a"])

    def tpr_gap(r):
        return r[(r[:, 0] == 0) & (r[:, 1] == 1), 2].mean() - r[(r[:, 0] == 1) & (r[:, 1] == 1), 2].mean()

    drawn = [tpr_gap(own[rng.integers(0, len(own), len(own))]) for _ in range(4000)]
    row = got["a", "tpr"]
    assert row["gap"] == pytest.approx(tpr_gap(own))
    assert np.quantile(drawn, 0.01) <= row["low"] <= np.quantile(drawn, 0.04)
    assert np.quantile(drawn, 0.96) <= row["high"] <= np.quantile(drawn, 0.99)
    assert row["clear"] == (row["low"] > 0 or row["high"] < 0)


def test_intervals_cover_the_true_gap(spark):
    # many made-up runs with a true gap in selection of 0.2
    rng = np.random.default_rng(2)
    rows = [(run, s, 1, int(rng.random() < (0.5 if s else 0.7))) for run in range(200) for s in (0, 1) for _ in range(60)]
    got = gap_intervals(spark.createDataFrame(rows, "run long, sex long, label long, prediction long"), ["run"]).where("measure = 'selection_rate'").collect()
    assert 0.9 <= np.mean([r["low"] <= 0.2 <= r["high"] for r in got]) <= 0.99


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_proposals_equal_a_full_search(spark):
    books = [("c", "Mexico", 1), ("c", "México", 1), ("c", "Peru", 2), ("c", "Cuba", 3), ("w", "Private", 4), ("w", "Self", 5), ("w", "Sele", 6)]
    values = [("c", v) for v in (" mexico ", "Mexco", "Mexiko", "Pera", "Atlantis", "", "Éuba", "Mex\tico")] + [("w", "Selb"), ("w", "PRIVATE"), ("none", "x")]
    got = nearest_entries(spark.createDataFrame([(*v, 1) for v in values], "column_name string, value string, rows int"),
                          spark.createDataFrame(books, "column_name string, raw_value string, code long")).collect()
    assert sorted((r["column_name"], r["value"]) for r in got) == sorted(values)

    def plain(t):
        return "".join(c.lower() if c.isascii() else c for c in t.strip(" "))

    for r in got:
        near = [(edits(plain(r["value"]), plain(v)), v, code) for c, v, code in books if c == r["column_name"]]
        least = min((d for d, _, _ in near if d <= 2), default=None)
        chosen = [(v, code) for d, v, code in sorted(near) if d == least]
        codes = {code for _, code in chosen}
        assert (r["distance"], r["proposals"], r["code"]) == (least, [v for v, _ in chosen], codes.pop() if len(codes) == 1 else None)


def test_every_unknown_category_gets_a_row(spark, sf0001):
    got = profiles.propose_category_codes(spark, sf0001).collect()
    unknown = profiles.unknown_category_values(spark, sf0001).collect()
    assert sorted((r["column_name"], r["value"], r["rows"]) for r in got) == sorted((r["column_name"], r["value"], r["rows"]) for r in unknown)
    assert all(0 <= r["only_obstacle"] <= r["rows"] for r in got) and any(r["distance"] == 0 for r in got)


def test_doubted_labels_come_from_models_that_never_saw_them(spark, sf0001):
    got = experiments.suspect_labels(spark, sf0001, 0.3, T.ForestSettings(10, 5)).collect()
    rows = {r["row_id"]: r["income"] for r in experiments.gold_with_split(spark, sf0001).select("row_id", "income").collect()}
    assert got and len({r["row_id"] for r in got}) == len(got)
    assert all(0 <= r["confidence"] < 0.3 and rows[r["row_id"]] == r["income"] for r in got)


def test_parts_of_leaves_with_many_features():
    # made-up leaves on paths of ten features, one of which let no training row through
    rng = np.random.default_rng(4)
    d, shares = 10, rng.random((1500, 10))
    shares[0, 3] = 0
    leaves = Leaves([(0.4, {f: (0, 1, s) for f, s in enumerate(own)}) for own in shares])
    start = time.perf_counter()
    got = leaves.parts()
    assert time.perf_counter() - start < 15
    for leaf, way in ((0, 0), (0, 0b1001), (7, 0b1110110101), (199, 1023)):
        passes = [way >> f & 1 for f in range(d)]
        for f in (0, 3, 9):
            total = 0.0
            for k in range(d):
                for known in combinations([g for g in range(d) if g != f], k):
                    rest = math.prod(passes[g] if g in known else shares[leaf, g] for g in range(d) if g != f)
                    total += rest * math.factorial(k) * math.factorial(d - 1 - k) / math.factorial(d)
            assert got[leaf, way, f] == pytest.approx(0.4 * (passes[f] - shares[leaf, f]) * total, abs=1e-12)
