"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within eps = sqrt(2 - 2c) of each other. Vectors are rotated to their
principal dimensions, sorted by the cells of an eps grid on the leading ones, and cut into intervals of the sequence.
Pairs of intervals are joined recursively: first over ever shorter runs of intervals as joins of small tables, then
inside a task over halves of two intervals. Wherever the boxes around two parts are further apart than eps, the
parts are skipped; what is left at the end is compared in full. A task joins two whole groups of neighbouring intervals, so
that each interval is sent once for each group and not once for each interval near it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairlake.llm.common import connected_components, join_roots, materialize, slices

#: Vectors in one interval of the sequence.
INTERVAL = 4096
#: Vectors below which a part of an interval is compared in full.
LEAF = 256
#: Intervals that form one of the next level.
FAN = 8
#: Bytes of vectors, in doubles, in one group of neighbouring intervals; a task holds one group in memory.
GROUP_BYTES = 48 << 20
#: Groups into which even small tables are cut, so that there are enough tasks.
GROUPS = 8
#: Tasks that share the pairs of groups at most.
MOST_TASKS = 4000
#: Leading principal dimensions of the grid and of the boxes.
GRID_DIMS = 8
#: Rows from which the principal dimensions are estimated; any rotation gives right results, a good one skips more.
PCA_ROWS = 100_000


def _unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, v`` where v, in doubles, is null for vectors that link with nothing."""
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    largest = F.array_max(F.transform(v, lambda x: F.abs(x)))
    return vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(~bad & (largest > 0), v).alias("v"))


def _packed(dims: int, width: int):
    """Rows ``node, copies, v, p`` in order to one row per interval, with the box around its leading dimensions."""
    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, INTERVAL):
            if held and sum(b.num_rows for b in held) + batch.num_rows > INTERVAL:
                yield pack(held)
                held = []
            held.append(batch)
        if held:
            yield pack(held)

    def pack(held):
        rows = pa.Table.from_batches(held).combine_chunks()
        lists = rows["v"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        values = np.zeros((len(sizes), width))
        values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        with np.errstate(over="ignore"):
            single = values.astype(np.float32)
        places = rows["p"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
        return pa.RecordBatch.from_pydict({
            "first": [rows["node"][0].as_py()], "n": [len(sizes)],
            "low": [places.min(axis=0)], "high": [places.max(axis=0)],
            "nodes": [rows["node"].to_numpy().tobytes()], "copies": [rows["copies"].to_numpy().tobytes()],
            "places": [places.tobytes()], "vectors": [(single if (single == values).all() else values).tobytes()]})

    return run


def _apart(low_a, high_a, low_b, high_b) -> float:
    """Distance between two boxes."""
    gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
    return float(np.sqrt((gap * gap).sum()))


class Interval:
    """The vectors of one interval, scaled to length 1."""

    def __init__(self, nodes: bytes, copies: bytes, places: bytes, vectors: bytes, dims: int, width: int):
        self.nodes, self.copies = np.frombuffer(nodes, np.int64), np.frombuffer(copies, np.int64)
        self.places = np.frombuffer(places).reshape(-1, dims)
        self.low, self.high = self.places.min(axis=0), self.places.max(axis=0)
        # they come in single precision if that holds them exactly
        stored = np.float32 if len(vectors) == 4 * width * len(self.nodes) else np.float64
        values = np.frombuffer(vectors, stored).reshape(-1, width).astype(float)
        values /= np.abs(values).max(axis=1, keepdims=True)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        self.vectors, self.single = values, values.astype(np.float32)


def _links(one: Interval, other: Interval, cosine: float, eps: float) -> pa.RecordBatch | None:
    """Each linked vector's number of links between two intervals, or inside one, and a link to the root of its set in them."""
    same, sides = one is other, (one, other)
    links = [np.zeros(len(s.nodes), np.int64) for s in sides]
    size = len(one.nodes)
    roots = np.arange(size + len(other.nodes))

    def join(a: slice, b: slice) -> None:
        p, q = one.places[a], other.places[b]
        if same and b.stop <= a.start or _apart(p.min(0), p.max(0), q.min(0), q.max(0)) > eps:
            return
        if max(len(p), len(q)) > LEAF:
            halves = [[slice(s.start, m), slice(m, s.stop)] if s.stop - s.start > LEAF else [s]
                      for s in (a, b) for m in [(s.start + s.stop) // 2]]
            for x in halves[0]:
                for y in halves[1]:
                    join(x, y)
            return
        # single precision rules out most parts; what it lets through is decided in double precision
        if (one.single[a] @ other.single[b].T).max() < cosine - 1e-4:
            return
        i, j = np.nonzero(one.vectors[a] @ other.vectors[b].T >= cosine)
        i, j = i + a.start, j + b.start
        if same:
            i, j = i[i < j], j[i < j]
        np.add.at(links[0], i, other.copies[j])
        np.add.at(links[1], j, one.copies[i])
        join_roots(roots, i, j if same else j + size)

    join(slice(0, size), slice(0, len(other.nodes)))
    nodes = [s.nodes for s in sides]
    if same:
        links, nodes, roots = [links[0] + links[1]], nodes[:1], roots[:size]
    every, count = np.concatenate(nodes), np.concatenate(links)
    some = count > 0
    if not some.any():
        return None
    return pa.RecordBatch.from_arrays([pa.array(every[some]), pa.array(every[roots][some]), pa.array(count[some])], names=["a", "b", "links"])


def _compare(cosine: float, dims: int, width: int):
    """Links between two groups of intervals, or inside one. Intervals come by pair of groups, those of the first group first."""
    eps = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9

    def run(batches):
        pair, held = None, []
        for batch in slices(batches, 1):
            first, second, own, *stored = (c[0].as_py() for c in batch.columns)
            if pair != (first, second):
                pair, held = (first, second), []
            new = Interval(*stored, dims, width)
            if own == second:
                for old in [*held, new] if first == second else held:
                    if _apart(old.low, old.high, new.low, new.high) <= eps and (found := _links(old, new, cosine, eps)):
                        yield found
            if own == first:
                held.append(new)

    return run


def _near_intervals(boxes: DataFrame, count: int, eps: float) -> DataFrame:
    """Pairs ``i <= j`` of intervals whose boxes lie within ``eps``, found from the longest runs down to single ones."""
    levels = [boxes]
    while count > 1:
        count = -(-count // FAN)
        at = lambda side, f: F.array(*(f(F.col(side)[k]) for k in range(GRID_DIMS)))
        levels.append(materialize(levels[-1].groupBy(F.floor(F.col("at") / FAN).alias("at"))
                                  .agg(at("low", F.min).alias("low"), at("high", F.max).alias("high"))))
    pairs = levels[-1].select(F.col("at").alias("i"), F.col("at").alias("j"))
    parts = lambda side: F.explode(F.sequence(F.col(side) * FAN, F.col(side) * FAN + FAN - 1))
    for level in levels[-2::-1]:
        left = pairs.select(parts("i").alias("i"), "j")
        both = left.select("i", parts("j").alias("j")).where("i <= j")
        box = lambda s: level.select(F.col("at").alias(s), F.col("low").alias(f"low_{s}"), F.col("high").alias(f"high_{s}"))
        gaps = F.zip_with(F.arrays_zip("low_i", "high_i"), F.arrays_zip("low_j", "high_j"), lambda a, b: F.greatest(
            F.lit(0.0), a["low_i"] - b["high_j"], b["low_j"] - a["high_i"]))
        apart = F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g)
        pairs = materialize(both.join(box("i"), "i").join(box("j"), "j").where(apart <= eps * eps).select("i", "j"))
    return pairs


def linked_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Two rows are linked if their cosine is at least ``cosine``. ``component_id`` is the smallest id reachable over
    links, itself included. Vectors that are null, empty or zero, or hold a null or non-finite component, link with
    nothing; vectors of different lengths compare as if the shorter ended in zeros. Exact copies are compared once and
    counted as often as they occur. Rows with a null id take part; a component is null if none of its rows has an id.
    """
    rows = _unit_vectors(vectors, id_col, vector_col)
    groups = rows.where("v IS NOT NULL").groupBy("v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    groups = materialize(groups.withColumn("scale", F.array_max(F.transform("v", lambda x: F.abs(x)))))
    total, width = groups.agg(F.count("*"), F.max(F.size("v"))).first()
    alone = F.col("vec_id").alias("component_id")
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))

    # the grid: leading principal dimensions, measured in cells of eps
    eps = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    even = F.concat(F.transform("v", lambda x: x / F.col("scale")), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    unit = Normalizer(inputCol="x", outputCol="u").transform(groups.withColumn("x", array_to_vector(even)))
    some = unit.where(F.rand(1) < PCA_ROWS / total) if total > PCA_ROWS else unit
    dims = min(GRID_DIMS, width)
    fitted = PCA(k=dims, inputCol="u", outputCol="w").fit(some.select("u").union(unit.limit(2).select("u")))
    placed = fitted.transform(unit).select("v", "copies", "least", F.concat(
        vector_to_array("w"), F.array_repeat(F.lit(0.0), GRID_DIMS - dims)).alias("p"))
    cells = [F.floor(F.col("p")[k] / eps) for k in range(GRID_DIMS)]
    order = [*(f"c{k}" for k in range(GRID_DIMS)), "spread"]
    ordered = (placed.select("*", *(c.alias(f"c{k}") for k, c in enumerate(cells)), F.xxhash64("v").alias("spread"))
               .repartitionByRange(*order).sortWithinPartitions(*order)
               .select(F.monotonically_increasing_id().alias("node"), "copies", "least", "v", "p"))
    ordered = materialize(ordered)

    packed = materialize(ordered.select("node", "copies", "v", "p").mapInArrow(
        _packed(GRID_DIMS, width), "first long, n long, low array<double>, high array<double>, nodes binary, copies binary, places binary, vectors binary"))
    # number the intervals: their place in the partition that made them, after those of earlier partitions
    part = F.shiftright("first", 33)
    sizes = packed.groupBy(part.alias("part")).count().orderBy("part").collect()
    ends = np.cumsum([0] + [r["count"] for r in sizes]).tolist()
    before = F.broadcast(rows.sparkSession.createDataFrame([(r["part"], e) for r, e in zip(sizes, ends)], "part long, before long"))
    at = (F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1).alias("at")
    boxes = materialize(packed.select("first", "low", "high", part.alias("part")).join(before, "part").select("first", at, "low", "high"))
    pairs = _near_intervals(boxes.select("at", "low", "high"), ends[-1], eps)

    stored = packed.select("first", "nodes", "copies", "places", "vectors").join(boxes.select("first", "at"), "first").drop("first")
    size = max(1, min(GROUP_BYTES // (8 * width * INTERVAL), -(-ends[-1] // GROUPS)))
    group = lambda c: F.floor(F.col(c) / size)
    sent = pairs.select(group("i").alias("first"), group("j").alias("second"), F.explode(F.array("i", "j")).alias("at")).distinct()
    parts = -(-ends[-1] // size)
    both = (sent.join(stored, "at").repartition(min(MOST_TASKS, 2 * parts * (parts + 1)), "first", "second")
            .sortWithinPartitions("first", "second", "at")
            .select("first", "second", group("at").alias("own"), "nodes", "copies", "places", "vectors"))
    found = materialize(both.mapInArrow(_compare(cosine, GRID_DIMS, width), "a long, b long, links long"))

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"))
    nodes = (ordered.select("node", "copies", "least", "v").join(links, "node", "left").join(roots, "node", "left")
             .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "least",
                     F.coalesce("root", "node").alias("root")))
    least = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    known = nodes.join(least, "root").select("v", "n_links", "component_id")
    linked = rows.join(known, "v", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                                  F.when(F.col("v").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
