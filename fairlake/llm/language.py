"""Language of a text by word frequencies, backing off to character n-grams for words never seen.

Training counts words per language over labelled documents. A known word adds its log frequency in each language. An
unseen word is scored by its longest character n-grams that any language knows: all of its 5-grams, else its
4-grams, and so on down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import map_rows, materialize, select_texts, slices

UNDETERMINED = "und"
_ASCII_LETTER = re.compile("[A-Za-z]")
_WORDS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Words whose scores a worker remembers.
REMEMBERED = 150_000
LONGEST = 5


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; number signs like ½ and ² are not."""
    return _ASCII_LETTER.search(text or "") is not None or any(map(str.isalpha, text or ""))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters; other non-ASCII characters stay part of a word."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_WORDS).split()


def grams_of(word: bytes, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class LanguageModel:
    """Log frequencies of words and of n-grams: a row of ``logs`` for each, with a column for each language."""

    def __init__(self, languages: list[str], words: dict[str, list[int]], grams: dict[str, list[int]]):
        self.languages = languages
        self.known = {w.encode(): i for i, w in enumerate(words)}
        self.grams = {g: i for i, g in enumerate(grams)}
        self.logs = self._logs(list(words.values()), [0] * len(words))
        self.gram_logs = self._logs(list(grams.values()), [len(g) for g in grams])
        self.seen: dict[bytes, int] = {}
        self.rows = self.logs

    def _logs(self, counts: list, kinds: list[int]) -> np.ndarray:
        """Log share of each count among those of its kind, by language."""
        table = np.array(counts, np.float64).reshape(-1, max(1, len(self.languages))) + 0.5
        for kind in set(kinds):
            own = np.array(kinds) == kind
            table[own] = np.log(table[own] / table[own].sum(axis=0))
        return table.astype(np.float32)

    def _longest(self, word: bytes) -> list[int]:
        """The word's longest n-grams that are known; none if not even a character is."""
        marked = f"<{word.decode('utf-8', 'replace')}>"
        for size in range(min(LONGEST, len(marked)), 0, -1):
            found = [i for i in map(self.grams.get, [marked[k:k + size] for k in range(len(marked) - size + 1)]) if i is not None]
            if found:
                return found
        return []

    def _learn(self, words: set[bytes]) -> None:
        """Remember the rows of words: their own, or the mean over their n-grams."""
        if len(self.seen) > REMEMBERED or not self.seen:
            self.seen, self.rows = dict(self.known), self.logs
        new = [w for w in words if w not in self.seen]
        found = [self._longest(w) for w in new]
        sizes = np.array([len(f) for f in found], np.int64)
        sums = np.zeros((len(new), len(self.languages)), np.float32)
        if sizes.any():
            flat = self.gram_logs[np.fromiter((i for f in found for i in f), np.int64, sizes.sum())]
            some = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[some]
            sums[some] = np.add.reduceat(flat, starts, axis=0) / sizes[some, None]
        self.seen.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.rows = np.concatenate([self.rows, sums])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the likeliest language and its share of the likelihood, between 0 and 1."""
        split = [words_of(t) if self.languages and has_letter(t) else None for t in texts]
        new = set().union(*(s for s in split if s)).difference(self.seen)
        if new:
            self._learn(set().union(*(s for s in split if s)))
        out = []
        for words in split:
            if words is None:
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.rows[[self.seen[w] for w in words]].sum(axis=0, dtype=np.float64) if words else np.zeros(len(self.languages))
            share = np.exp(total - total.max())
            best = int(share.argmax())
            out.append((self.languages[best], float(share[best] / share.sum())))
        return out


def train(labelled: DataFrame, sample_docs: int = 2_000, vocabulary: int = 100_000) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of ``labelled``; rows with a null in either are left out.

    Of each language about ``sample_docs`` documents are used, whole and chosen by a hash of their text; fewer where
    there are fewer. The ``vocabulary`` most frequent words and as many n-grams of each size become the model, so its
    size is bounded. What counts is the largest share in any language, so languages with few documents keep theirs.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    shares = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / sizes[k]))))
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(draw < shares[F.col("lang")]).select("lang", "text")

    def words(batches):
        for batch in slices(batches):
            counts: dict[str, Counter] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts.setdefault(lang, Counter()).update(words_of(text))
            yield _counted(counts)

    def grams(batches):
        for batch in slices(batches, 20_000):
            counts: dict[str, Counter] = {}
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                own = counts.setdefault(lang, Counter())
                for size in range(1, LONGEST + 1):
                    for gram in grams_of(word.encode(), size):
                        own[gram] += n
            yield _counted(counts)

    schema = "lang string, entry string, n long"
    seen = materialize(sample.mapInArrow(words, schema).groupBy("lang", "entry").agg(F.sum("n").alias("n")))
    parts = seen.mapInArrow(grams, schema).groupBy("lang", "entry").agg(F.sum("n").alias("n"))

    def table(counts: DataFrame, kind: Column, least: int) -> dict[str, list[int]]:
        columns = [f"l{i}" for i in range(len(languages))]
        wide = materialize(counts.groupBy("entry").agg(F.sum("n").alias("all"), *(
            F.sum(F.when(F.col("lang") == k, F.col("n")).otherwise(0)).alias(c) for k, c in zip(languages, columns)))
            .where(F.col("all") >= least).select(kind.alias("kind"), "entry", *columns))
        top: dict[str, list[int]] = {}
        for own, *totals in wide.groupBy("kind").agg(*map(F.sum, columns)).orderBy("kind").collect():
            share = F.array_max(F.array(*(F.col(c) / float(max(1, n)) for c, n in zip(columns, totals))))
            rows = wide.where(F.col("kind") == own).orderBy(share.desc(), "entry").limit(vocabulary).collect()
            top.update((r[1], list(r[2:])) for r in rows)
        return top

    return LanguageModel(languages, table(seen, F.lit(0), 3), table(parts, F.char_length("entry"), 3))


def _counted(counts: dict[str, Counter]) -> pa.RecordBatch:
    rows = [(k, e if isinstance(e, str) else e.decode("utf-8", "replace"), n) for k, own in counts.items() for e, n in own.items()]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                       pa.array(columns[2], pa.int64())], names=["lang", "entry", "n"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``.

    Texts that are null or hold no letter are ``und`` with score 0, as is everything if no language was learned.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs.select("doc_id", "text"), "doc_id long, lang_pred string, score double",
                    lambda keys, texts: ((key, *found) for key, found in zip(keys, held.value.predict(texts))))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang`` set to the language found; documents in which none can be found are left out."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return select_texts(docs, lambda texts: [None if lang == UNDETERMINED else lang for lang, _ in held.value.predict(texts)], "lang")
