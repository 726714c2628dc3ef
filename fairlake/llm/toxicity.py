"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the words that set toxic and clean examples apart. The examples lie in an inverted
index cut into blocks that know their largest weight for each word. For a text, a block's largest weights bound the
cosine of all its examples, so blocks are opened from the most promising one on, and the search ends when no block
can hold a nearer example than those found. The nearest examples vote with their cosine; a vote also counts for the
labelled documents that the example stands for, which keeps the score a probability.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import map_rows, materialize, slices

BLOCK = 64
#: Blocks opened at first for a text; each further step opens eight times as many of those that may hold a nearer example.
FIRST_BLOCKS = 4
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, lower-cased if ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


class ExampleIndex:
    """Block-max inverted index over ``examples`` (``id, label, vote, counts``), with ``idf`` for each word."""

    def __init__(self, examples: list[tuple[int, int, float, dict[bytes, int]]], idf: dict[bytes, float]):
        self.idf = idf
        plain = [e for e in examples if not e[3]]
        #: The score of a text without any telling word: the share of toxic ones among such examples.
        self.prior = (sum(v * y for _, y, v, _ in plain) + 0.5) / (sum(v for _, _, v, _ in plain) + 1)
        held = sorted((e for e in examples if e[3]), key=lambda e: (sorted(e[3]), e[0]))  # like examples share blocks
        self.ids = np.array([e[0] for e in held], np.int64)
        self.labels = np.array([e[1] for e in held], np.float64)
        self.votes = np.array([e[2] for e in held], np.float64)
        lists: dict[bytes, list] = {}
        for at, (_, _, _, counts) in enumerate(held):
            for word, weight in self.vector(counts).items():
                lists.setdefault(word, []).append((at, weight))
        self.postings, self.largest = {}, {}
        blocks = -(-len(held) // BLOCK)
        for word, entries in lists.items():
            at, weights = np.array([e[0] for e in entries]), np.array([e[1] for e in entries])
            largest = np.zeros(blocks)
            np.maximum.at(largest, at // BLOCK, weights)
            self.postings[word], self.largest[word] = (at, weights, at // BLOCK), largest

    def vector(self, counts: dict[bytes, int]) -> dict[bytes, float]:
        """Unit TF-IDF vector of word counts."""
        weights = {w: (1 + math.log(n)) * self.idf[w] for w, n in counts.items() if w in self.idf}
        norm = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / norm for w, x in weights.items()} if norm else {}

    def nearest(self, query: dict[bytes, float], k: int) -> list[tuple[float, int]]:
        """The ``k`` examples of the largest cosine above 0, as ``(cosine, place)``; ties go to the lower place."""
        terms = [(w, x) for w, x in query.items() if w in self.postings]
        if not terms:
            return []
        bounds = sum(x * self.largest[w] for w, x in terms)
        order = np.argsort(-bounds, kind="stable")
        places, cosines = np.empty(0, np.int64), np.empty(0)
        done, ahead = 0, FIRST_BLOCKS
        while done < len(order):
            blocks = order[done:done + ahead]
            least = cosines[-1] - 1e-12 if len(cosines) == k else 0.0
            blocks = blocks[(bounds[blocks] > 0) & (bounds[blocks] >= least)]
            if not len(blocks):
                break
            opened = np.zeros(len(bounds), bool)
            opened[blocks] = True
            found = np.zeros(len(bounds) * BLOCK)
            for word, x in terms:
                at, weights, block = self.postings[word]
                inside = opened[block]
                found[at[inside]] += x * weights[inside]
            new = np.flatnonzero(found)
            places, cosines = np.concatenate((places, new)), np.concatenate((cosines, np.round(found[new], 12)))
            if len(cosines) > k:
                near = cosines >= np.partition(cosines, -k)[-k]
                places, cosines = places[near], cosines[near]
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
            done, ahead = done + ahead, ahead * 8
        return list(zip(cosines.tolist(), places.tolist()))

    def score(self, text: str | None, k: int) -> tuple[float, list[int]]:
        """Probability that the text is toxic, and the ids of the examples that say so."""
        found = self.nearest(self.vector(Counter(w for w in words_of(text) if w in self.idf)), k)
        if not found:
            return self.prior, []
        cosines, places = np.array([f[0] for f in found]), [f[1] for f in found]
        votes = cosines ** 2 * self.votes[places]
        return float(np.clip((votes * self.labels[places]).sum() / votes.sum(), 0, 1)), self.ids[places].tolist()


def train(docs: DataFrame, labels: DataFrame, examples: int = 3_000, vocabulary: int = 5_000, evidence: float = 25.0) -> ExampleIndex | None:
    """Index labelled texts; ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``.

    About ``examples`` documents of each label, chosen by a hash, become the index; a word belongs to the vectors if the
    chi-squared statistic of its documents and the label is at least ``evidence``, up to the ``vocabulary`` strongest.
    Word frequencies come from all of ``docs``. Null labels and ids are left out, and a document with both labels
    counts as toxic. None if no document is labelled.
    """
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit("example")), F.lit(1 << 30)) / (1 << 30)
    keep = F.lit(False)
    for label, size in sizes.items():
        keep = keep | ((F.col("toxic") == label) & (draw < min(1.0, examples / size)))
    chosen = materialize(docs.select("doc_id", "text").join(F.broadcast(marked.where(keep)), "doc_id").dropDuplicates(["doc_id"]))
    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}

    def words(batches):
        for batch in slices(batches):
            counts = [Counter(), Counter()]
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic].update(set(words_of(text)))
            seen = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), *(pa.array([c[w] for w in seen], pa.int64()) for c in counts)],
                                             names=["word", "clean", "toxic"])

    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    a, b = F.col("toxic"), F.col("clean")
    chi = (n0 + n1) * F.pow(a * (n0 - b) - b * (n1 - a), 2) / ((a + b) * (n0 + n1 - a - b) * float(max(1, n0 * n1)))
    telling = (chosen.select("text", "toxic").mapInArrow(words, "word binary, clean long, toxic long").groupBy("word")
               .agg(F.sum("clean").cast("double").alias("clean"), F.sum("toxic").cast("double").alias("toxic"))
               .where((a + b >= 5) & (a + b < n0 + n1)).select("word", chi.alias("chi"))
               .where(F.col("chi") >= evidence).orderBy(F.desc("chi"), "word").limit(vocabulary))
    known = {bytes(r["word"]) for r in telling.collect()}

    def frequencies(batches):
        for batch in slices(batches):
            counts = Counter(w for text in batch.column(0).to_pylist() for w in known.intersection(words_of(text)))
            yield pa.RecordBatch.from_arrays([pa.array([b"", *counts], pa.binary()), pa.array([batch.num_rows, *counts.values()], pa.int64())], names=["word", "n"])

    seen = {bytes(r["word"]): r["n"] for r in docs.select("text").mapInArrow(frequencies, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    idf = {w: math.log((1 + seen.get(b"", 0)) / (1 + seen.get(w, 0))) + 1 for w in known}
    stands_for = {label: sizes[label] / n for label, n in totals.items()}
    told = map_rows(chosen.select("doc_id", "toxic", "text"), "doc_id long, toxic int, words array<binary>", lambda keys, toxic, texts: (
        (key, y, [w for w in words_of(text) if w in known]) for key, y, text in zip(keys, toxic, texts)))
    return ExampleIndex([(r[0], r[1], stands_for[r[1]], Counter(map(bytes, r[2]))) for r in told.collect()], idf)


def score_documents(docs: DataFrame, index: ExampleIndex | None, neighbours: int = 15) -> DataFrame:
    """``doc_id, score, predicted, evidence`` for each row: the probability of being toxic and the ids of the voters.

    Null texts, empty ones and those without a telling word get the share of toxic ones among such examples, and have
    no evidence; without an index every score is 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(index)

    def rows(keys, texts):
        for key, text in zip(keys, texts):
            score, voters = held.value.score(text, neighbours) if held.value else (0.0, [])
            yield key, score, int(score >= 0.5), voters

    return map_rows(docs.select("doc_id", "text"), "doc_id long, score double, predicted int, evidence array<long>", rows)
