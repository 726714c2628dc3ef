"""Phrase mining against counting by hand, and the automata against plain dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fairlake.llm import phrases
from fairlake.llm.automata import CountAutomaton, summed


def automaton(counts: dict[str, int]) -> CountAutomaton:
    words, rows = phrases._numbered([p.encode() for p in counts])
    return CountAutomaton.build(words, *summed(rows, np.array(list(counts.values()), np.int64)))


def entries(a: CountAutomaton) -> dict[str, int]:
    texts, weights = a.texts()
    return {t.decode(): w for t, w in zip(texts, weights.tolist())}


def test_automata_hold_add_and_compose_counts():
    rng = random.Random(1)
    tables = []
    for size in (0, 1, 5, 400, 400, 400):
        tables.append({" ".join(rng.choices("abcdefg", k=rng.randint(1, 3))): rng.randint(1, 3) for _ in range(size)})
    built = [automaton(t) for t in tables]
    for table, a in zip(tables, built):
        assert entries(a) == table == entries(CountAutomaton.unpacked(*a.packed()))
        assert len(a.first) - 1 <= 1 + len({p.rsplit(" ", 1)[0] for p in table}) * 2
    total = sum(map(Counter, tables), Counter())
    assert entries(CountAutomaton.union(built)) == total
    assert entries(CountAutomaton.union(built, 4)) == {p: n for p, n in total.items() if n >= 4}
    for one in range(len(tables)):
        for other in range(len(tables)):
            assert entries(built[one].compose(built[other])) == {p: n for p, n in tables[one].items() if p in tables[other]}
    # phrases that go on alike share their states
    assert len(automaton({f"{x} b c": 1 for x in "adefg"}).first) - 1 == 3


def mined_by_hand(rows, least, top):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in known.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in known.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, range_bytes", [(1 << 20, 1 << 20), (60, 300)])
def test_phrases_equal_those_counted_by_hand(spark, monkeypatch, shard, range_bytes):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard)
    monkeypatch.setattr(phrases, "RANGE_BYTES", range_bytes)
    rng = random.Random(2)
    words = ["New", "york", "city", "the", "of", "a", "é", "\x1cx", "straße", "the", "the"]
    rows = [(rng.choice(["en", "en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", " "]) for _ in range(rng.choice([1, 5, 60])))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " ,. "), ("de", "ab " * 5000), ("xx", None), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a long, range string")
    for top in (2000, 3):
        assert sorted(map(tuple, phrases.mine_phrases(docs, 5, top=top).collect())) == mined_by_hand(rows, 5, top)


def test_no_documents_have_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_more_words_than_fit_into_one_number():
    line = np.array([1, 2, 1, 2, 0, 3, 0, 0, 0])
    for words in (3, 1 << 21):
        got = {tuple(p): n for p, n in zip(*(x.tolist() for x in phrases._counted(line, words)))}
        assert got == {(1, 0, 0): 2, (2, 0, 0): 2, (3, 0, 0): 1, (1, 2, 0): 2, (2, 1, 0): 1, (1, 2, 1): 1, (2, 1, 2): 1}
