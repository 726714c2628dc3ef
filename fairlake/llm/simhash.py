"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within ``max_bits`` of each other, cut into ``max_bits + 2`` blocks, agree on at least two blocks.
So each distinct fingerprint is filed under every pair of its blocks, and only fingerprints filed together are
compared. A crowded file is cut into chunks and each pair of chunks is compared in its own group, so no task gets
more than two chunks at once; of the links it finds, a group returns only a spanning forest.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import connected_components, join_roots, map_rows, materialize

SEED = 42
#: Fingerprints in one chunk of a crowded file.
CHUNK = 1024
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash (as a signed integer) of the text's shingles of so many words; 0 without any word.

    Letters A-Z are lower-cased and words end at ASCII white space. A text of fewer words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_digest
    spans = zip(starts[:last].tolist(), ends[min(words, len(tokens)) - 1:].tolist())
    hashes = np.frombuffer(b"".join([digest(joined[s:e], SEED) for s, e in spans]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        ones += np.unpackbits(hashes[start:start + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big", signed=True)


def _forests(max_bits: int):
    """For rows ``file, part, left, right, print`` sorted by group: links that connect what is within ``max_bits``."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def forest(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        roots = np.arange(len(prints))
        first = np.arange(len(prints))
        step = 0
        while len(first):
            step += 1
            first = first[first + step < len(prints)]
            first = first[groups[first] == groups[first + step]]
            near = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= max_bits]
            join_roots(roots, near, near + step)
        held = np.flatnonzero(roots != np.arange(len(prints)))
        signed = prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signed[held]), pa.array(signed[roots[held]])], schema=schema)

    def run(batches):
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            table = table if rest is None else np.concatenate([rest, table], axis=1)
            new = np.any(table[:-1, 1:] != table[:-1, :-1], axis=0)
            groups = np.concatenate(([0], np.cumsum(new)))
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield forest(groups[:cut], table[-1, :cut].astype(np.int64).view(np.uint64))
            rest = table[:, cut:]
        if rest is not None:
            yield forest(np.zeros(rest.shape[1], np.int64), np.ascontiguousarray(rest[-1]).view(np.uint64))

    return run


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``print`` (long) within ``max_bits`` of each other."""
    blocks = max_bits + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    files = F.array(*(F.struct(F.lit(k).alias("file"), F.col("print").bitwiseAND(F.lit(signed(masks[i] | masks[j]))).alias("part"))
                      for k, (i, j) in enumerate(combinations(range(blocks), 2))))
    filed = prints.select("print", F.explode(files).alias("f")).select("f.file", "f.part", "print")
    crowds = filed.groupBy("file", "part").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("print"), chunks).cast("int")
    grouped = (filed.join(crowds, ["file", "part"])
               .select("file", "part", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
               .select("file", "part", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "print"))
    keys = ["file", "part", "left", "right"]
    return grouped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_forests(max_bits), "a long, b long").distinct()


def _grouped(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_hash, print, component_id, root`` per row; ``root`` is the group's smallest fingerprint."""
    prints = materialize(map_rows(
        docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), text_col), "doc_id long, text_hash long, print long",
        lambda keys, hashes, texts: zip(keys, hashes, (fingerprint(t, words) for t in texts))))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_fingerprints(distinct, max_bits)).withColumnRenamed("node", "print")
    placed = distinct.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(smallest, "root").select("print", "root", "component_id"), "print")


def near_duplicates(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over links of at most ``max_bits`` differing
    bits. Null and empty texts have fingerprint zero and link like any other. Rows with a null id keep their row;
    their component is null only if none of its documents has an id. Repeated rows are repeated in the result.
    """
    return _grouped(docs, words, max_bits, id_col, text_col).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs``, with one document of each group of near duplicates: the one with the smallest id.

    Identical rows count as one document. Where different texts of a group share the smallest id, the one with the
    smallest hash stays; null ids come last. Copies with equal id and text are merged before rows move, so a mass of
    copies never meets in one task.
    """
    no_id = -(1 << 63)
    key = lambda: F.coalesce(F.col("doc_id").cast("long"), F.lit(no_id)).alias("_id")
    best = (_grouped(docs, words, max_bits).groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), key(), F.col("text_hash").alias("_hash"))).alias("b"))
            .select("b._id", "b._hash"))
    rows = docs.select(key(), F.xxhash64("text").alias("_hash"), F.struct("*").alias("_doc")).dropDuplicates(["_id", "_hash"])
    return rows.join(best, ["_id", "_hash"], "left_semi").select("_doc.*")
