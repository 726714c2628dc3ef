"""Weighted acyclic automata over words: compact tables of phrases and their counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Words of the longest phrase.
LONGEST = 3


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def summed(phrases: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different phrases in ascending order, each with the sum of its weights."""
    if not len(phrases):
        return phrases, weights
    bits = max(1, int(phrases.max()).bit_length())
    key = phrases[:, 0].astype(np.int64)
    for column in range(1, LONGEST):
        if bits * (column + 1) > 63:  # too many words for one number: go on with the places of the beginnings
            key = np.unique(key, return_inverse=True)[1]
        key = key << bits | phrases[:, column]
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    return phrases[order[starts]], np.add.reduceat(weights[order], starts)


class CountAutomaton:
    """Accepts phrases of up to three words; the arc that ends a phrase carries its count.

    A state is a run of arcs from ``first[state]`` to ``first[state + 1]``, each with a word's number (from 1), a weight (0
    where no phrase ends) and the next state (-1 for none). The last state is the start. States with equal arcs are one.
    """

    def __init__(self, words: Sequence[bytes], first: np.ndarray, label: np.ndarray, weight: np.ndarray, following: np.ndarray):
        self.words, self.first, self.label, self.weight, self.following = list(words), first, label, weight, following

    @classmethod
    def build(cls, words: Sequence[bytes], phrases: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """From phrases in ascending order, a row of word numbers each, filled up with 0.

        States are finished from the phrases' ends to their beginnings, so that each is compared when its arcs are final.
        """
        firsts, labels, all_weights, nexts = [np.zeros(1, np.int64)], [], [], []
        states, arcs = 0, 0
        below = np.empty((0, 2), np.int64)  # first row and state of the longer beginnings
        for size in range(LONGEST, 0, -1):
            begins = np.zeros(len(phrases), bool)
            begins[:1] = True
            begins[1:] = (phrases[1:, :size] != phrases[:-1, :size]).any(axis=1)
            rows = np.flatnonzero(begins & (phrases[:, size - 1] > 0))
            ends = phrases[rows, size] == 0 if size < LONGEST else np.ones(len(rows), bool)
            label, weight = phrases[rows, size - 1], np.where(ends, weights[rows], 0)
            following = np.full(len(rows), -1)
            if len(below):
                following[np.searchsorted(rows, below[:, 0], side="right") - 1] = below[:, 1]
            parents = phrases[rows, :size - 1]
            starts = np.flatnonzero(np.r_[True, (parents[1:] != parents[:-1]).any(axis=1)]) if len(rows) else np.empty(0, np.int64)
            kept, state = _merged(starts, label, weight, following)
            lengths = np.diff(np.r_[starts, len(rows)])[kept]
            take = np.repeat(starts[kept] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            labels.append(label[take])
            all_weights.append(weight[take])
            nexts.append(following[take])
            firsts.append(arcs + np.cumsum(lengths))
            below = np.stack([rows[starts], state + states], axis=1)
            states, arcs = states + len(kept), arcs + len(take)
        return cls(words, *(np.concatenate(x) for x in (firsts, labels, all_weights, nexts)))

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases as rows of word numbers, and their weights."""
        found, weights = [], []
        state = np.array([len(self.first) - 2] if len(self.first) > 1 else [], np.int64)
        words = np.zeros((len(state), 0), np.int64)
        while len(state):
            lengths = self.first[state + 1] - self.first[state]
            arc = np.repeat(self.first[state] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            words = np.column_stack([np.repeat(words, lengths, axis=0), self.label[arc]])
            ends = self.weight[arc] > 0
            found.append(np.pad(words[ends], ((0, 0), (0, LONGEST - words.shape[1]))))
            weights.append(self.weight[arc][ends])
            goes_on = self.following[arc] >= 0
            state, words = self.following[arc][goes_on], words[goes_on]
        return (np.concatenate(found), np.concatenate(weights)) if found else (np.zeros((0, LONGEST), np.int64), np.zeros(0, np.int64))

    @classmethod
    def union(cls, parts: Sequence[CountAutomaton], least: int = 1) -> CountAutomaton:
        """All phrases of the parts with the sums of their weights, if these reach ``least``."""
        numbers: dict[bytes, int] = {}
        rows, weights = [], []
        for part in parts:
            own, counts = part.phrases()
            renamed = np.array([0, *(numbers.setdefault(w, len(numbers) + 1) for w in part.words)])
            rows.append(renamed[own])
            weights.append(counts)
        phrases, sums = summed(np.concatenate(rows), np.concatenate(weights))
        return cls.over(list(numbers), phrases[sums >= least], sums[sums >= least])

    @classmethod
    def over(cls, words: Sequence[bytes], phrases: np.ndarray, weights: np.ndarray) -> CountAutomaton:
        """From phrases in ascending order that use only some of the words."""
        used = np.zeros(len(words) + 1, bool)
        used[phrases.ravel()] = True
        used[0] = False
        numbers = np.cumsum(used) * used
        return cls.build([words[i - 1] for i in np.flatnonzero(used)], numbers[phrases], weights)

    def compose(self, asked: CountAutomaton) -> CountAutomaton:
        """The phrases that both accept, with this automaton's weights: both are walked together, arc by arc."""
        numbers = {w: i for i, w in enumerate(self.words, 1)}
        renamed = np.array([0, *(numbers.get(w, 0) for w in asked.words)])
        # this automaton's arcs in order of state and word, so that a pair of states finds its common arcs by search
        span = len(self.words) + 1
        source = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        order = np.argsort(source * span + self.label)
        arcs = (source * span + self.label)[order]
        mine, theirs = (np.array([len(a.first) - 2] if len(a.first) > 1 and len(arcs) else [], np.int64) for a in (self, asked))
        words = np.zeros((len(theirs), 0), np.int64)
        found, weights = [np.zeros((0, LONGEST), np.int64)], [np.zeros(0, np.int64)]
        while len(mine) and len(theirs):
            lengths = asked.first[theirs + 1] - asked.first[theirs]
            arc = np.repeat(asked.first[theirs] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            wanted = np.repeat(mine, lengths) * span + renamed[asked.label[arc]]
            place = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
            common = (arcs[place] == wanted) & (renamed[asked.label[arc]] > 0)
            words = np.column_stack([np.repeat(words, lengths, axis=0), renamed[asked.label[arc]]])[common]
            arc, own = arc[common], order[place[common]]
            ends = (asked.weight[arc] > 0) & (self.weight[own] > 0)
            found.append(np.pad(words[ends], ((0, 0), (0, LONGEST - words.shape[1]))))
            weights.append(self.weight[own][ends])
            goes_on = (asked.following[arc] >= 0) & (self.following[own] >= 0)
            mine, theirs, words = self.following[own][goes_on], asked.following[arc][goes_on], words[goes_on]
        return CountAutomaton.over(self.words, *summed(np.concatenate(found), np.concatenate(weights)))

    def texts(self) -> tuple[list[bytes], np.ndarray]:
        """All phrases with a space between words, and their weights."""
        rows, weights = self.phrases()
        names = [b"", *self.words]
        return [b" ".join(names[i] for i in row if i) for row in rows.tolist()], weights

    def packed(self) -> tuple[bytes, ...]:
        """As bytes, to be read by :meth:`unpacked`; words can't hold line breaks."""
        return (b"\n".join(self.words), self.first.astype("<i4").tobytes(), self.label.astype("<i4").tobytes(),
                self.weight.astype("<i8").tobytes(), self.following.astype("<i4").tobytes())

    @classmethod
    def unpacked(cls, words: bytes, first: bytes, label: bytes, weight: bytes, following: bytes) -> CountAutomaton:
        return cls(words.split(b"\n") if words else [], *(np.frombuffer(x, t).astype(np.int64) for x, t in
                                                           ((first, "<i4"), (label, "<i4"), (weight, "<i8"), (following, "<i4"))))


def _merged(starts: np.ndarray, label: np.ndarray, weight: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs of arcs, those that differ, and for each run the place of its equal among them."""
    if not len(starts):
        return starts, starts
    lengths = np.diff(np.r_[starts, len(label)])
    prints = np.add.reduceat(_mixed(_mixed(_mixed(label) + weight.astype(np.uint64)) + following.astype(np.uint64)), starts)
    _, kept, equal = np.unique(prints + _mixed(lengths), return_index=True, return_inverse=True)
    # equal prints almost always mean equal arcs; compare them all the same
    offset = np.arange(len(label)) - np.repeat(starts, lengths)
    twin = np.minimum(np.repeat(starts[kept[equal]], lengths) + offset, len(label) - 1)
    same = (label == label[twin]) & (weight == weight[twin]) & (following == following[twin])
    wrong = ~np.logical_and.reduceat(same, starts) | (lengths != lengths[kept[equal]])
    if wrong.any():
        equal[wrong] = len(kept) + np.arange(wrong.sum())
        kept = np.r_[kept, np.flatnonzero(wrong)]
    return kept, equal
