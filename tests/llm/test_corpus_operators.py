"""The corpus operators against brute force, exact round trips and held-out accuracy, on rows that the tests build."""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from fairlake.llm import decontamination, language, mixing, simhash, tokens
from fairlake.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up words for the tests' texts.
WORDS = ["alpha", "Beta", "gamma,", "delta", "épée", "zeta.", "eta", "theta", "iota", "kappa", "straße", "mu", "42", "x-ray"]


def text_of(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(n))


def sample_docs(spark, seed=1, n=120):
    """Random texts, exact and near copies, and odd rows: nulls, no words, one word, a long text, repeated rows and ids."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = text_of(rng, rng.choice([1, 3, 4, 30, 400]))
        if rows and i % 4 == 0:
            words = (rng.choice(rows)[1] or "").split()
            if words and i % 8:
                words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
    rows += [(200, None, None, None, None), (201, "", "en", "s0", 0), (202, " \t\n", "en", "s0", 3), (None, "alone here", None, "s1", 10),
             (203, "...!!", "en", "s1", 5), (204, text_of(rng, 30_000), "en", "s1", 9), rows[3], rows[3], (3, "other text", "en", "s1", 10)]
    return spark.createDataFrame(rows, DOCS), rows


def simhash_by_hand(text, words):
    tokens_ = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not tokens_:
        return 0
    parts = [" ".join(tokens_[i:i + words]) for i in range(max(1, len(tokens_) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(prints, near):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if near(prints[i], prints[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("chunk", [1024, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    docs, rows = sample_docs(spark)
    got = sorted(simhash.near_duplicates(docs, 4, 4).collect(), key=str)
    prints = [simhash_by_hand(r[1], 4) for r in rows]
    groups = components_by_hand(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    first = {g: min((r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None), default=None) for g in groups}
    want = sorted(((r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, groups)), key=lambda r: f"Row(doc_id={r[0]}, fingerprint='{r[1]}', component_id={r[2]})")
    assert [tuple(r) for r in got] == want
    assert len(set(groups)) < len(set(prints))


def test_close_fingerprints_in_a_dense_group(spark):
    rng = random.Random(5)
    prints = list({rng.getrandbits(20) << 40 for _ in range(40)} | {sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(300)})
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long")
    links = simhash.close_fingerprints(frame, 4).collect()
    index = {p: i for i, p in enumerate(prints)}
    got = list(range(len(prints)))
    for a, b in links:
        a, b = a % (1 << 64), b % (1 << 64)
        old, new = got[index[a]], got[index[b]]
        got = [new if g == old else g for g in got]
    want = components_by_hand(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_one_document_of_each_group_stays(spark):
    docs, rows = sample_docs(spark)
    kept = simhash.keep_one_each(docs, 4, 4).collect()
    prints = [simhash_by_hand(r[1], 4) for r in rows]
    groups = components_by_hand(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(kept) == len(set(groups))
    first = {min((r[0] is None, r[0] or 0) for r, h in zip(rows, groups) if h == g) for g in groups}
    assert {(r["doc_id"] is None, r["doc_id"] or 0) for r in kept} == first
    assert simhash.keep_one_each(docs.limit(0), 4, 4).count() == 0


def passages_by_hand(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        size = min(window, len(own))
        for s in range(len(own) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == own[s:s + size]:
                    hit |= set(range(i, i + size))
                    found |= {item} - {None}
    return len(words), len(hit), sorted(map(str, found))


@pytest.mark.parametrize("at_once", [20_000_000, 300])
def test_passages_equal_direct_search(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "CHARS_AT_ONCE", at_once)
    docs, rows = sample_docs(spark)
    source = next(r[1] for r in rows if r[0] == 204).split()
    items = [(10, " ".join(source[50:75])), (9, "The " + " ".join(source[60:90]).upper()), (2, "changed"), (3, "theta iota"),
             (4, None), (5, "?!"), (None, " ".join(source[200:212])), (2, "changed"), (11, "nothing like this text stands in any of the documents here")]
    passages = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_passages(docs, passages).collect()
    assert len(got) == len(rows)
    want = Counter((r[0], *map(str, passages_by_hand(r[1], items))) for r in rows)
    assert Counter((r["doc_id"], str(r["n_words"]), str(r["n_hit"]), str(r["items"])) for r in got) == want
    assert all(r["contaminated"] == (r["n_hit"] > 0) and r["n_items"] == len(r["items"]) for r in got)
    clean = Counter(r[0] for r in rows if not passages_by_hand(r[1], items)[1])
    assert Counter(r["doc_id"] for r in decontamination.drop_contaminated(docs, passages).collect()) == clean
    assert decontamination.find_passages(docs, passages.limit(0)).where("contaminated").count() == 0


def test_each_size_and_small_languages_keep_their_ngrams(spark):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=6))
    rows = [(" ".join(word("abcdef") for _ in range(400)), "large") for _ in range(60)] + [(" ".join(word("uvwxyz") for _ in range(400)), "small") for _ in range(3)]
    grams = language.train(spark.createDataFrame(rows, "text string, lang string"), vocabulary=60).grams
    sizes = Counter(map(len, grams))
    assert [sizes[k] for k in range(2, 6)] == [60] * 4
    assert all(any(len(g) == k and set(g) & set("uvwxyz") for g in grams) for k in range(1, 6))


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    stems = {"aa": ["kor", "vel", "tis", "mun"], "bb": ["sha", "omo", "lul", "iwe"], "cc": ["zzk", "ptr", "vrk", "çet"]}
    rows = [(i, " ".join("".join(rng.choices(stems[lang], k=rng.choice([1, 2, 5]))) for _ in range(12)), lang)
            for i, lang in enumerate(rng.choices(list(stems), k=400))]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 .. !", "bb"), (None, "kor vel", None), (1003, "漢字", None), (1004, "kor " * 50_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 300"))
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    right = [got[i]["lang_pred"] == lang for i, _, lang in rows[300:]]
    assert sum(right) / len(right) > 0.95
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[None]["lang_pred"] == got[1004]["lang_pred"] == "aa" and got[1003]["lang_pred"] in stems
    assert all(0 <= r["score"] <= 1 for r in got.values())
    kept = {r["doc_id"] for r in language.keep_identified(docs, model).collect()}
    assert kept == set(got) - {1000, 1001, 1002}
    untaught = language.identify(docs, language.train(docs.limit(0))).collect()
    assert {r["lang_pred"] for r in untaught} == {"und"}


@pytest.mark.parametrize("broadcast_sources", [100, 0])
def test_mixture_has_the_target_shares(spark, broadcast_sources):
    rows = [(i, f"{i:06d}" + "x" * 94, "en", "big" if i % 10 else f"small{i % 3}", 100) for i in range(20_000)]
    rows += [(99_999, "y" * 100, None, None, 100), (99_998, None, None, "big", None), (99_997, "z" * 100, None, "unnamed", 100)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), ("small0", 1.0), ("small1", 2.0), ("small2", 0.0), ("absent", 5.0), (None, 0.0001)], "source string, weight double")
    mixed = mixing.mix(docs, weights, broadcast_sources=broadcast_sources)
    assert mixed.columns == docs.columns
    got = {r["source"]: r["n"] for r in mixed.groupBy("source").agg({"*": "count"}).toDF("source", "n").collect()}
    total = 20_001
    for source, share in (("big", 0.25), ("small0", 0.25), ("small1", 0.5)):
        rate = total * share / (18_000 if source == "big" else 667)
        assert abs(got[source] - total * share) < 5 * (total * share * max(1, rate) / rate) ** 0.5 + 25
    assert not {"small2", "unnamed", "absent"} & set(got)
    copies = Counter(r[0] for r in mixed.where("source = 'big'").select("doc_id").collect())
    counts = Counter(copies.values())
    rate = total / 4 / 18_000
    assert abs(counts[2] / counts[1] - rate / 2) < 0.03
    first = [r[0] for r in mixing.mix(docs, weights, broadcast_sources=broadcast_sources).select("doc_id").collect()]
    assert sorted(first) == sorted(r[0] for r in mixed.select("doc_id").collect()) and first != sorted(first)
    assert mixing.mix(docs.limit(0), weights).count() == 0


def test_wavelet_matrix_against_plain_search():
    rng = np.random.default_rng(3)
    for n, bits in ((0, 3), (1, 1), (511, 4), (512, 4), (513, 7), (5000, 17)):
        ids = rng.integers(0, 1 << bits, n) if n < 5000 else rng.choice([0, 3, 77_777, 131_071], n)
        made = WaveletMatrix.build(ids, bits)
        matrix = WaveletMatrix(n, [p.tobytes() for p in made.planes], [r.tobytes() for r in made.ranks])
        assert (matrix.decode() == ids).all()
        for i in range(0, n, 97):
            assert matrix.access(i) == ids[i]
            assert matrix.count(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
        for token in {0, (1 << bits) - 1, *ids[:3].tolist()}:
            where = np.flatnonzero(ids == token)
            assert matrix.count(token) == len(where)
            assert [matrix.select(token, k) for k in range(0, len(where), 41)] == where[::41].tolist()
        with pytest.raises(IndexError):
            matrix.select(0, n + 1)


@pytest.mark.parametrize("file", ["word_bpe_49k.json"])
def test_shards_round_trip(spark, tmp_path, monkeypatch, file):
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(tokens, "SHARD_IDS", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    docs, rows = sample_docs(spark)
    odd = ["It's we'll 'tis don't.", "a\x1cb c\x85d e", "İstanbul İ ́x <|endoftext|> y<|startoftext|>", "ΣΑΣ Σ. x...,,. .,", "日本 語 1234 ²³ _a_b",
           "\u09b9\u09df \u0938\u095c\u0915 \u05d0\ufb2a\u05d1. \u09b9\u09df., e\u0301te Aİ.,", "one <|EndOfText|> two <|STARTOFTEXT|>three"]
    rows += [(300 + i, t, None, None, 1) for i, t in enumerate(odd)]
    docs = spark.createDataFrame(rows, DOCS)
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for i, r in enumerate(rows)}
    out = str(tmp_path / "shards")
    tokens.write_shards(docs, out, path, 2)
    got = tokens.document_index(spark, out).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:])) and got[0]["start"] == 0
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == Counter((r[0], len(ids[i]), crc(ids[i])) for i, r in enumerate(rows))
    ends = [r[0] for r in tokens.find_token(spark, out, 2).orderBy("position").collect()]
    starts = [r["start"] + r["n_tokens"] - 1 for r in got]
    assert set(starts) <= set(ends)
    assert json.loads(open(path, encoding="utf-8").read())["model"]["type"] == "BPE"
    empty = str(tmp_path / "empty")
    tokens.write_shards(docs.limit(0), empty, path, 2)
    assert tokens.document_index(spark, empty).count() == 0


def test_number_signs_are_no_letters():
    model = language.LanguageModel(["de", "en"], {"the": [0, 9], "der": [9, 0]}, {"t": [1, 2]})
    assert [lang for lang, _ in model.predict(["½ ²", "①", "", None, "the", "½ the"])] == ["und"] * 4 + ["en"] * 2


def test_high_rates_keep_the_distribution_and_any_columns(spark):
    """Counts at a rate of 2000 vary as a Poisson distribution's do; columns named like the operators' own stay as they are."""
    schema = "doc_id long, text string, source string, _row long, _copy string, _id long, _hash string, _doc string, _order int"
    rows = [(i, "ab", "small", i, f"c{i}", -i, "h", None, 7) for i in range(300)] + [(1000, "x" * 2 * 300 * 1999, "big", 1, "c", 2, "h", "d", 8)]
    docs = spark.createDataFrame(rows, schema)
    weights = spark.createDataFrame([("small", 1.0), ("big", 1e-9)], "source string, weight double")
    copies = mixing.mix(docs, weights)
    assert copies.schema == docs.schema
    grouped = copies.groupBy(*docs.columns).count().collect()
    assert {tuple(r)[:-1] for r in grouped} == set(rows[:300])
    counts = np.array([r["count"] for r in grouped])
    assert abs(counts.mean() - 2000) < 5 * (2000 / 300) ** 0.5
    assert 0.65 < counts.var() / 2000 < 1.4
    kept = simhash.keep_one_each(docs, 4, 4)
    assert kept.schema == docs.schema and {tuple(r) for r in kept.collect()} == {rows[0], rows[-1]}
