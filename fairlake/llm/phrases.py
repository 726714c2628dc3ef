"""Phrases whose words stand together more often than their frequencies explain.

Tasks count the phrases of their documents and build weighted automata from them, one for each range of beginnings. The
automata of a range are united, which adds their counts up. The counts of a phrase's parts are then looked up by composing
an automaton of the parts with that of the range where they are counted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairlake.llm.automata import LONGEST, CountAutomaton, summed
from fairlake.llm.common import materialize, slices

UNKNOWN = "und"
#: Words that a task counts before it builds automata from them.
SHARD_WORDS = 1 << 20
#: Bytes of text for each range of beginnings, which bounds what a task unites.
RANGE_BYTES = 4 << 20
#: Bytes of a text that are split into words at a time.
SLICE = 4 << 20
_BREAK = b"\xff"  # never part of UTF-8
_TABLE = bytes(c + 32 if 65 <= c <= 90 else 255 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))
_AUTOMATON = "words binary, first binary, label binary, weight binary, following binary"
_FIELDS = ["words", "first", "label", "weight", "following"]


class _Numbers(dict):
    """Numbers words from 1 as they come; a break is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """Lower-cased words with a break between pieces; long texts come in several lists, cut at breaks."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_TABLE)
    start = 0
    while start < len(data):
        end = data.find(_BREAK, start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end].replace(_BREAK, b" \xff ").split()
        start = end


def range_of(beginnings: np.ndarray, prints: np.ndarray, ranges: int) -> np.ndarray:
    """The range, of ``ranges``, that phrases with these first two words belong to, by the words' checksums.

    Two words rather than one, so that phrases that begin with a very frequent word are spread.
    """
    pair = (prints[beginnings[:, 0]] * np.uint64(0x9E3779B97F4A7C15)) ^ (prints[beginnings[:, 1]] * np.uint64(0xC2B2AE3D27D4EB4F))
    return ((pair >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _prints(words: list[bytes]) -> np.ndarray:
    return np.array([0, *(zlib.crc32(w) + 1 for w in words)], np.uint64)


def _counted(line: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of a line of word numbers in ascending order, and their counts; none reaches over a 0."""
    one, two, three = line[:-2], line[1:-1], line[2:]
    pairs = (one > 0) & (two > 0)
    triples = pairs & (three > 0)
    if words >= 1 << 21:  # three numbers don't fit into one
        rows = np.concatenate([np.column_stack([one, two * b, three * c])[keep] for keep, b, c in ((one > 0, 0, 0), (pairs, 1, 0), (triples, 1, 1))])
        return summed(rows, np.ones(len(rows), np.int64))
    keys = np.sort(np.concatenate([one[one > 0] << 42, (one << 42 | two << 21)[pairs], (one << 42 | two << 21 | three)[triples]]))
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.r_[starts, len(keys)])
    keys = keys[starts]
    return np.stack([keys >> 42, keys >> 21 & 0x1FFFFF, keys & 0x1FFFFF], axis=1), counts


def _shards(pending: dict[str, list[np.ndarray]], words: list[bytes], ranges: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """An automaton for each language and range, from the word numbers of documents."""
    prints = _prints(words)
    for lang, parts in pending.items():
        phrases, counts = _counted(np.concatenate([*parts, np.zeros(LONGEST, np.int64)]), len(words))
        place = range_of(phrases, prints, ranges[lang])
        order = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[order], np.arange(ranges[lang] + 1))
        rows = []
        for k in np.flatnonzero(np.diff(edges)).tolist():
            own = order[edges[k]:edges[k + 1]]
            total = int(counts[own][phrases[own, 1] == 0].sum())
            rows.append((lang, k, total, *CountAutomaton.over(words, phrases[own], counts[own]).packed()))
        if rows:
            yield _batch(rows, _SHARDS)


_SHARDS = pa.schema([("lang", pa.string()), ("range", pa.int64()), ("n", pa.int64()), *((f, pa.binary()) for f in _FIELDS)])
_PARTS = pa.schema([("lang", pa.string()), ("range", pa.int64()), ("home", pa.int64()), ("part", pa.binary())])
_FOUND = pa.schema([("lang", pa.string()), ("home", pa.int64()), ("part", pa.binary()), ("f", pa.int64())])
_SCORED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64()), ("l", pa.int64()), ("r", pa.int64()), ("score", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([_batch(rows, schema)])


def _automata(table: pa.Table) -> list[CountAutomaton]:
    return [CountAutomaton.unpacked(*row) for row in zip(*(table[f].to_pylist() for f in _FIELDS))]


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, dict[str, int]]:
    """An automaton of all phrases seen ``least`` times or more for each ``lang`` and ``range``, with ``n``, its words;
    and the number of ranges of each language."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    sizes = texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()
    ranges = {r["lang"]: 1 + (r["bytes"] or 0) // RANGE_BYTES for r in sizes}

    def count(batches):
        pending, numbers, held = {}, _Numbers({_BREAK: 0}), 0
        for batch in slices(batches):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                for words in pieces(text):
                    if held and held + len(words) > SHARD_WORDS:
                        yield from _shards(pending, list(numbers)[1:], ranges)
                        pending, numbers, held = {}, _Numbers({_BREAK: 0}), 0
                    words.append(_BREAK)
                    pending.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    held += len(words)
        yield from _shards(pending, list(numbers)[1:], ranges)

    def unite(table: pa.Table) -> pa.Table:
        lang, place = table["lang"][0].as_py(), table["range"][0].as_py()
        return _table([(lang, place, sum(table["n"].to_pylist()), *CountAutomaton.union(_automata(table), least).packed())], _SHARDS)

    schema = f"lang string, range long, n long, {_AUTOMATON}"
    return materialize(texts.mapInArrow(count, schema).groupBy("lang", "range").applyInArrow(unite, schema)), ranges


def _parts_of(phrase: bytes) -> list[tuple[bytes, bytes]]:
    """The two parts at each cut of a phrase."""
    words = phrase.split(b" ")
    return [(b" ".join(words[:k]), b" ".join(words[k:])) for k in range(1, len(words))]


def _asked(counted: DataFrame, ranges: dict[str, int]) -> DataFrame:
    """The parts of each automaton's phrases, once each, with the range where they are counted."""
    def ask(batches):
        for batch in slices(batches, 1):
            lang, home = batch.column(0)[0].as_py(), batch.column(1)[0].as_py()
            texts, _ = CountAutomaton.unpacked(*(c[0].as_py() for c in batch.columns[2:])).texts()
            parts = list({part for text in texts for cut in _parts_of(text) for part in cut})
            if parts:
                words, rows = _numbered(parts)
                places = range_of(rows, _prints(words), ranges[lang])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(parts)), pa.array(places), pa.array([home] * len(parts), pa.int64()),
                                                  pa.array(parts, pa.binary())], schema=_PARTS)

    return counted.select("lang", "range", *_FIELDS).mapInArrow(ask, "lang string, range long, home long, part binary")


def _numbered(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words of phrases, and the phrases as rows of their numbers."""
    numbers = _Numbers({b"": 0})
    rows = [[numbers[w] for w in t.split(b" ")] + [0] * (LONGEST - 1 - t.count(b" ")) for t in texts]
    return list(numbers)[1:], np.array(rows, np.int64).reshape(-1, LONGEST)


def _look_up(counts: pa.Table, asked: pa.Table) -> pa.Table:
    """How often each part that is asked for occurs, by composing both automata of a range."""
    if not asked.num_rows or not counts.num_rows:
        return _table([], _FOUND)
    parts = asked["part"].to_pylist()
    words, rows = _numbered(list(set(parts)))
    texts, f = _automata(counts)[0].compose(CountAutomaton.build(words, *summed(rows, np.ones(len(rows), np.int64)))).texts()
    found = dict(zip(texts, f.tolist()))
    return _table([(lang, home, part, found[part]) for lang, home, part in zip(asked["lang"].to_pylist(), asked["home"].to_pylist(), parts)], _FOUND)


def _score(counts: pa.Table, found: pa.Table) -> pa.Table:
    """The lowest score of each phrase over its cuts; whole numbers of any size keep it exact."""
    if not counts.num_rows:
        return _table([], _SCORED)
    lang, f = counts["lang"][0].as_py(), dict(zip(found["part"].to_pylist(), found["f"].to_pylist()))
    rows = []
    for text, a in zip(*(x if isinstance(x, list) else x.tolist() for x in _automata(counts)[0].texts())):
        cuts = [(1_000_000 * a * a // (f[left] * f[right]), k, f[left], f[right]) for k, (left, right) in enumerate(_parts_of(text))]
        if cuts:
            score, _, left, right = min(cuts)
            rows.append((lang, text.decode("utf-8", "replace"), a, left, right, score))
    return _table(rows, _SCORED)


def mine_phrases(docs: DataFrame, least: int = 10, covered: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` holds ``lang`` and ``text``; further columns are ignored. Words are lower-cased (A-Z) runs without white space;
    phrases don't reach over line breaks and ``.,;:!?``. A phrase counts if it occurs ``least`` times (``a``). Its score is
    a million times a² over the product of its parts' counts ``l`` and ``r``, at the cut where that is lowest; of equal cuts
    the first. Phrases go if a longer one, seen ``least`` times, covers the share ``covered`` of their occurrences. Ties in
    score go to the more frequent phrase, then the first in byte order. A null ``lang`` is ``und``, a null text is empty, and
    ``n`` is the number of words in the language.
    """
    counted, ranges = count_phrases(docs, least)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    found = counted.select("lang", "range", *_FIELDS).groupBy("lang", "range").cogroup(_asked(counted, ranges).groupBy("lang", "range")).applyInArrow(
        _look_up, "lang string, home long, part binary, f long")
    scored = materialize(counted.select("lang", "range", *_FIELDS).groupBy("lang", "range").cogroup(found.groupBy("lang", "home")).applyInArrow(
        _score, "lang string, phrase string, a long, l long, r long, score long"))
    words = F.split("phrase", " ")
    inner = scored.where(F.size(words) == LONGEST).select("lang", "a", F.explode(F.array(
        F.concat_ws(" ", words[0], words[1]), F.concat_ws(" ", words[1], words[2]))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("most").isNull() | (F.col("most") < F.lit(covered) * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
