"""The vector join against all pairs, on vectors that the tests build."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from fairlake.llm import embeddings


def by_hand(rows, cosine):
    ok = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    width = max(len(v) for _, v in rows if v)
    unit = np.zeros((len(rows), width))
    for k, (_, v) in enumerate(rows):
        if ok[k]:
            x = np.array(v, np.float32).astype(float)
            unit[k, :len(x)] = x / np.linalg.norm(x)
    near = (unit @ unit.T >= cosine) & ~np.eye(len(rows), dtype=bool)
    group = list(range(len(rows)))
    for i, j in zip(*np.nonzero(near)):
        old, new = group[i], group[j]
        group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], int(n), least[g], r[0] == least[g]) for r, n, g in zip(rows, near.sum(axis=1), group))


@pytest.mark.parametrize("interval, leaf", [(4096, 256), (16, 4)])
def test_links_equal_all_pairs(spark, monkeypatch, interval, leaf):
    monkeypatch.setattr(embeddings, "INTERVAL", interval)
    monkeypatch.setattr(embeddings, "LEAF", leaf)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 12))
    vectors = [(centres[i % 30] + rng.normal(size=12) * rng.choice([0.05, 0.3, 2])).tolist() for i in range(400)]
    rows = list(enumerate(vectors)) + [(500 + i, vectors[7]) for i in range(40)] + [(600, [2 * x for x in vectors[8]])]
    rows += [(700, None), (701, []), (702, [0.0] * 12), (703, [None] + vectors[0][1:]), (704, [float("nan")] + vectors[0][1:]),
             (705, [float("inf")] + vectors[0][1:]), (706, vectors[0][:5]), (None, vectors[9]), (3, vectors[3]), (3, vectors[4]), (707, [1e-30] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    got = embeddings.linked_vectors(frame, 0.95).collect()
    assert Counter(map(tuple, got)) == by_hand(rows, 0.95)


def test_intervals_are_sent_once_for_each_group(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "INTERVAL", 16)
    monkeypatch.setattr(embeddings, "GROUPS", 4)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1000, 12)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, *(vectors[:50] + np.float32(0.01))])]
    received, compare = spark.sparkContext.accumulator(0), embeddings._compare

    def counted(*args):
        run = compare(*args)

        def counting(batches):
            for batch in batches:
                received.add(sum(len(column.buffers()[2] or b"") for column in batch.columns if column.type == "binary"))
                yield batch

        return lambda batches: run(counting(batches))

    monkeypatch.setattr(embeddings, "_compare", counted)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert Counter(map(tuple, embeddings.linked_vectors(frame).collect())) == by_hand(rows, 0.95)
    assert 0 < received.value < 10 * len(rows) * 8 * (12 + embeddings.GRID_DIMS + 2)


def test_tables_without_usable_vectors(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in embeddings.linked_vectors(frame).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert embeddings.linked_vectors(frame.limit(0)).count() == 0
    one = spark.createDataFrame([(1, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in embeddings.linked_vectors(one).collect()] == [(1, 0, 1, True)]
