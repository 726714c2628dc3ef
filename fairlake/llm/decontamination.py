"""Benchmark passages in documents, found by Wu-Manber search over words.

Every run of ``window`` consecutive words of an item is a pattern. The search looks at the last two words of the
current position: the shift table says how far the next possible end of a pattern is (nearly a whole window for
words that no pattern holds), and only a shift of zero leads to the bucket of patterns that end in those two words.
Those of them with the same hash are compared directly. Patterns of another length, from items shorter than a window,
have tables of their own, so that they do not shorten the shifts of the others.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import map_rows, materialize, select_texts

#: Characters of benchmark text searched for in one pass; a larger benchmark is searched in several passes.
CHARS_AT_ONCE = 20_000_000
#: Windows are told apart by a polynomial of their word numbers modulo 2**64, before the words are compared.
_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and all other non-ASCII characters, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


def _packed(values: np.ndarray) -> array:
    """The values as a plain array, which single look-ups read faster; it takes 8 bytes a value or less."""
    return array({"i4": "i", "i8": "q", "u8": "Q"}[values.dtype.str[1:]], values.tobytes())


class WindowTable:
    """Shift table and buckets for the windows of ``size`` words in ``text``, the numbered words of some items in a row."""

    def __init__(self, size: int, text: array, owners: list, lengths: list[int], vocabulary: int):
        self.size, self.block, self.text, self.owners = size, min(2, size), text, owners
        words = np.frombuffer(text, np.int32).astype(np.int64)
        lengths = np.array(lengths, np.int64)
        self.item_ends = _packed(np.cumsum(lengths))
        read = np.arange(1, len(words) + 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)  # words of the item up to each
        ends = np.flatnonzero(read >= self.block) + 1
        blocks = words[ends - 1] if self.block == 1 else words[ends - 2] * vocabulary + words[ends - 1]
        shifts = np.maximum(0, size - read[ends - 1]).astype(np.int32)
        order = np.lexsort((shifts, blocks))
        keys, first = np.unique(blocks[order], return_index=True)
        self.keys, self.shifts = _packed(keys), _packed(shifts[order][first])

        full = shifts == 0
        ends, blocks = ends[full], blocks[full]
        hashes = np.zeros(len(ends), np.uint64)
        for back in range(size, 0, -1):
            hashes = hashes * np.uint64(_FACTOR) + words[ends - back].astype(np.uint64)
        order = np.lexsort((hashes, blocks))
        self.buckets = _packed(np.searchsorted(blocks[order], np.append(keys, np.iinfo(np.int64).max)).astype(np.int32))
        self.hashes, self.ends = _packed(hashes[order]), _packed(ends[order].astype(np.int32))

    def owners_of(self, bucket: int, window: array) -> set:
        """The items that hold exactly these words, among the windows of a bucket."""
        wanted = 0
        for number in window:
            wanted = (wanted * _FACTOR + number) & _MASK
        last = self.buckets[bucket + 1]
        at, found = bisect_left(self.hashes, wanted, self.buckets[bucket], last), set()
        while at < last and self.hashes[at] == wanted:
            end = self.ends[at]
            if self.text[end - self.size:end] == window:
                found.add(self.owners[bisect_left(self.item_ends, end)])
            at += 1
        return found


class PassageSearch:
    """Tables for all windows of the items, one for each window length; about 40 bytes for each word of the items."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.known: dict[bytes, int] = {}
        texts: dict[int, tuple[array, list, list]] = {}
        for item, text in items:
            words = words_of(text)
            if words:
                numbers, owners, lengths = texts.setdefault(min(window, len(words)), (array("i"), [], []))
                numbers.extend(self.known.setdefault(w, len(self.known)) for w in words)
                owners.append(item)
                lengths.append(len(words))
        self.tables = [WindowTable(size, *texts[size], len(self.known)) for size in sorted(texts)]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Ranges of words inside any occurrence, and the items that have one."""
        spans, items = [], set()
        known, vocabulary, last = self.known, len(self.known), len(words)
        for table in self.tables:
            size, block, keys, shifts = table.size, table.block, table.keys, table.shifts
            end = size
            while end <= last:
                number = known.get(words[end - 1])
                if number is None:  # no window holds this word
                    end += size
                    continue
                if block == 2:
                    before = known.get(words[end - 2])
                    if before is None:
                        end += size - 1
                        continue
                    number += before * vocabulary
                bucket = bisect_left(keys, number)
                if bucket == len(keys) or keys[bucket] != number:
                    end += size - block + 1
                elif shifts[bucket]:
                    end += shifts[bucket]
                else:
                    numbers = [known.get(w, -1) for w in words[end - size:end]]
                    owners = table.owners_of(bucket, array("i", numbers)) if min(numbers) >= 0 else None
                    if owners:
                        spans.append((end - size, end))
                        items |= owners
                    end += 1
        return spans, items


def _merged(spans) -> list[int]:
    """Overlapping and touching ranges joined, as a flat list of starts and ends."""
    out: list[int] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += (start, end)
    return out


def _searches(items: DataFrame, window: int) -> Iterator[tuple[bool, Broadcast]]:
    """The search tables for each pass, with bounded text each, and whether it is the last pass."""
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_AT_ONCE
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        listed = [tuple(r) for r in part.select(F.col("item_id").cast("string"), "text").distinct().collect()]
        yield k == passes - 1, items.sparkSession.sparkContext.broadcast(PassageSearch(listed, window))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): which words stand in passages of ``items`` (``item_id, text``).

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items, spans``: ``items`` the sorted ids as
    strings, ``spans`` the hit ranges of words as a flat list of starts and ends. Null and empty texts have no words
    and no hits, items without words are never found, and hits of an item with a null id count but are not named. Rows
    with null or repeated ids are searched like any other.
    """
    rows = docs.select("doc_id", "text", F.lit(0).alias("n_words"), F.array().cast("array<int>").alias("spans"),
                       F.array().cast("array<string>").alias("items"))
    for last, tables in _searches(items, window):
        rows = map_rows(rows, "doc_id long, text string, n_words int, spans array<int>, items array<string>",
                        _search(tables, last))
        rows = rows if last else materialize(rows)
    lengths = F.transform("spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return rows.select(
        "doc_id", F.col("n_words").cast("long"), F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "items", "spans")


def _search(tables: Broadcast, last: bool):
    """One pass over some rows; texts are carried on only if another pass follows."""
    def search(*columns):
        for key, text, _, spans, items in zip(*columns):
            words = words_of(text)
            found, owners = tables.value.find(words)
            before = zip(spans[::2], spans[1::2])
            names = sorted({*items, *(o for o in owners if o is not None)})
            yield key, None if last else text, len(words), _merged([*before, *found]), names

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in whose text no passage of ``items`` occurs; documents without words stay."""
    for last, tables in _searches(items, window):
        docs = select_texts(docs, _clean(tables))
        docs = docs if last else materialize(docs)
    return docs


def _clean(tables: Broadcast):
    return lambda texts: [None if tables.value.find(words_of(text))[0] else True for text in texts]
