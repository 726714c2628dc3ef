"""Fixity audit of archive replicas with hash trees over offset ranges.

Every record of an archive file is hashed. A node of the tree covers a fixed range of offsets and hashes its children
in order; a range of a level covers ``FAN`` ranges of the level below, up to one root for each file. Two replicas are
compared root by root, and only ranges that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import materialize

#: Bytes covered by a node of the lowest level, which bounds the records it can hold.
RANGE_BYTES = 1 << 16
FAN = 16


def _above(level: DataFrame, node: Column) -> DataFrame:
    """The nodes one level up: hashes of the ordered children."""
    children = F.sort_array(F.collect_list(F.struct("node", "hash")))
    lines = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])), "\n")
    return level.groupBy("file", node.alias("node")).agg(F.sha2(lines, 256).alias("hash"))


def hash_tree(records: DataFrame, height: int) -> list[DataFrame]:
    """Levels ``file, node, hash`` from the records (node: offset) to the roots, for ``file, offset, content`` rows.

    A record that occurs twice counts once; different records at one offset are hashed together.
    """
    digest = F.sha2(F.coalesce(F.col("content"), F.lit("").cast("binary")), 256)
    hashed = records.where("file IS NOT NULL AND offset IS NOT NULL").select("file", F.col("offset").cast("long").alias("node"), digest.alias("hash"))
    own = hashed.groupBy("file", "node").agg(F.array_join(F.sort_array(F.collect_set("hash")), "+").alias("hash"))
    levels = [materialize(own)]
    for k in range(height):
        levels.append(_above(levels[-1], F.floor(F.col("node") / (FAN if k else RANGE_BYTES))))
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    both = left.withColumnRenamed("hash", "left_hash").join(right.withColumnRenamed("hash", "right_hash"), ["file", "node"], "full")
    return both.where(~F.col("left_hash").eqNullSafe(F.col("right_hash")))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """``file, offset, fault, left_hash, right_hash`` for every place where two replicas differ.

    Both are ``file, offset, content`` rows. ``fault`` is ``changed``, or ``missing`` where only the left replica has
    a record, or ``extra`` where only the right one has. Null content equals empty content. Rows without a file or an
    offset have no place in an archive and are left out. Equal or empty replicas give no row.
    """
    last = left.select("offset").union(right.select("offset")).agg(F.max("offset")).first()[0] or 0
    height, reach = 1, RANGE_BYTES
    while last >= reach:
        height, reach = height + 1, reach * FAN
    trees = [hash_tree(side, height) for side in (left, right)]
    faults = _differing(trees[0][-1], trees[1][-1])
    for k in range(height - 1, -1, -1):
        parent = F.floor(F.col("node") / (FAN if k else RANGE_BYTES)).alias("parent")
        wrong = materialize(faults.select("file", F.col("node").alias("parent")))
        below = (side[k].select("*", parent).join(wrong, ["file", "parent"], "left_semi").drop("parent") for side in trees)
        faults = _differing(*below)
    fault = F.when(F.col("right_hash").isNull(), "missing").when(F.col("left_hash").isNull(), "extra").otherwise("changed")
    return faults.select("file", F.col("node").alias("offset"), fault.alias("fault"), "left_hash", "right_hash")
