"""Helpers shared by the corpus operators: text batches, lineage cuts and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairlake.sources.catalog import shared_dir

#: Rows handed to Python code at once; keeps the memory of a worker small when single texts are very long.
ROWS_AT_ONCE = 512


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_rows(df: DataFrame, schema: str, rows: Callable[..., Iterable[tuple]]) -> DataFrame:
    """``rows`` gets the columns of some rows of ``df`` as lists and makes rows of ``schema`` from them."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in slices(batches):
            columns = list(zip(*rows(*(column.to_pylist() for column in batch.columns)))) or [()] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return df.mapInArrow(run, schema)


def select_texts(df: DataFrame, values: Callable[[list], list], column: str | None = None) -> DataFrame:
    """The rows of ``df`` for whose ``text`` the function gives a value; ``column``, if named, takes that value."""
    fields = to_arrow_schema(df.schema)
    text = df.columns.index("text")

    def run(batches):
        for batch in slices(batches):
            made = values(batch.column(text).to_pylist())
            if column:
                at = fields.get_field_index(column)
                batch = batch.set_column(at, column, pa.array(made, fields.field(at).type))
            yield batch.filter(pa.array([v is not None for v in made], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether the crc32 of the key's text leaves the remainder ``part``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def join_roots(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of ``a[k]`` and ``b[k]``; ``labels`` holds each element's root, the smallest of its set."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        x, y = x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels[:] = up


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``, long): root is the smallest node it reaches.

    Alternates large-star and small-star steps: every node links its neighbours to the smallest of them. Groups are
    only aggregated and joined, never gathered, and each round is written to the shared folder.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(edges.select("b", "b").distinct())
