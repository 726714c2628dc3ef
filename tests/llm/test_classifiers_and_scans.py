"""Toxicity, personal data, license notices and fixity against direct searches, on rows that the tests build."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from fairlake.llm import fixity, licenses, personal, toxicity

ODD = [(9000, None), (9001, ""), (9002, " \n\n"), (None, "some words"), (9003, "..."), (9004, "plain words " * 20_000)]


def test_nearest_examples_equal_a_full_search():
    rng = random.Random(1)
    words = [f"w{i}".encode() for i in range(30)]
    idf = {w: 1 + i / 10 for i, w in enumerate(words)}
    examples = [(i, i % 2, 1.0, Counter(rng.choices(words, k=rng.randrange(0, 6)))) for i in range(700)]
    index = toxicity.ExampleIndex(examples, idf)
    vectors = {e[0]: index.vector(e[3]) for e in examples}
    for _ in range(50):
        query = index.vector(Counter(rng.choices(words, k=4)))
        cosines = sorted((round(sum(x * v.get(w, 0) for w, x in query.items()), 9) for v in vectors.values()), reverse=True)
        got = [round(c, 9) for c, _ in index.nearest(query, 10)]
        assert got == [c for c in cosines[:10] if c > 0]
    assert index.nearest({}, 10) == []


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    insults = ["grumble", "snarl", "hiss"]  # invented stand-ins for insults
    plain = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(1200):
        toxic = i % 8 == 0
        rows.append((i, " ".join(rng.choices(plain, k=40) + (rng.choices(insults, k=2) if toxic else [])), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + ODD + [rows[0][:2]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 900] + [(5, None), (None, 1), (9000, 0), (0, 1)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()
    assert len(got) == len(rows) + len(ODD) + 1
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[i]["predicted"] == y for i, _, y in rows if i >= 900)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in got)
    assert by_id[9000]["score"] == by_id[9001]["score"] < 0.5 and by_id[8 * 120]["evidence"]
    assert {r["score"] for r in toxicity.score_documents(docs, toxicity.train(docs, labels.limit(0))).collect()} == {0.0}


def spans_by_hand(text):
    """The fixed patterns as plain expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(map(int, str(2 * int(c)))) for k, c in enumerate(reversed(d))) % 10 == 0
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]


def test_fixed_spans_equal_plain_expressions():
    rng = random.Random(7)
    pieces = ["@", ".", "..", "-", " ", "+", "(", "a", "b.c", "é", "1", "25", "255", "256", "0001", "4539148803436467", "4539 1488 0343 6467", "+1 (784) 555-8120", "x@y.zz", "1.2.3.4", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert personal.fixed_spans(text) == spans_by_hand(text), text
    assert personal.fixed_spans("7" * 200_000 + "a" * 200_000) == []


def test_personal_data_in_documents(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):  # all addresses, numbers and keys are invented
        extra = {0: f"user{i}@mail.example.com", 1: f"+1 (784) 555-{1000 + i}", 2: f'password={rng.getrandbits(80):020x}', 3: "10.0.0.1",
                 4: f"{rng.getrandbits(80):020x}", 5: f"order {i} of 12"}[i % 6]
        rows.append((i, f"some words {extra} and more words"))
    rows += ODD + [rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = personal.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        base = ",".join(":".join(map(str, s)) for s in spans_by_hand(texts[r["doc_id"]] or ""))
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(r["spans"].split(","))
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [base.count(k + ":") for k in personal.KINDS[:4]]
    added = Counter((r["doc_id"] or 0) % 6 for r in got if "secret" in r["spans"])
    assert added[2] > 90 and sum(added.values()) == added[2]
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_personal_data_in_other_notations(spark):
    rng = random.Random(13)
    rows, want = [], {}
    for i in range(1600):  # all addresses and numbers are invented
        a, b, c = rng.randrange(200, 999), rng.randrange(200, 999), rng.randrange(1000, 9999)
        kind, extra = [("", f"+1 ({a}) {b}-{c}"), ("", f"user{a}@mail{b}.example.com"), ("phone", f"({a}) {b}-{c}"), ("phone", f"{a}-{b}-{c}"),
                       ("email", f"name{a} (at) host{b} (dot) com"), ("", f"20{a % 90 + 10}-0{b % 9 + 1}-1{c % 9}"), ("", f"order {a}{b}{c}"), ("", f"{a}{b}{c}")][i % 8]
        text = f"{rng.choice(['some words', 'we said', 'please call', 'and then'] if kind else ['some words', 'we said'])} {extra} and more. Words"
        rows.append((i, text))
        want[i] = f"{kind}:{text.index(extra)}:{text.index(extra) + len(extra)}" if kind else ""
    got = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    right = Counter((r["doc_id"] % 8, r["spans"] == want[r["doc_id"]]) for r in got if r["doc_id"] % 8 > 1)
    assert all(right[k, True] >= 190 for k in range(2, 8)), right


def test_trees_learn_from_all_examples(spark, monkeypatch):
    rng, learned = random.Random(17), []
    key = lambda: f"{rng.getrandbits(80):020x}1"
    rows = [(i, f"password={key()} " + " ".join(key() for _ in range(8))) for i in range(4000)]  # all keys are invented

    class Counting(personal.GBTClassifier):
        def fit(self, examples):
            learned.append(examples.count())
            return super().fit(examples)

    monkeypatch.setattr(personal, "GBTClassifier", Counting)
    got = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert learned[0] > 0.7 * 9 * len(rows)
    assert sum(r["spans"].startswith("secret:9:") for r in got) > 0.95 * len(rows)


def test_license_notices(spark):
    notices = ["Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.", "ALL rights reserved all Rights reserved",
               "Licensed under the Apache License, Version 2.0.", "released under the mit license", "cc by cc by", "license of the under", "General\nPublic License"]
    rows = [(i, f"the first line of words\n{n}\nand of the last é4") for i, n in enumerate(notices)] + ODD
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = licenses.find_notices(docs).collect()
    want = Counter()
    for key, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        want[key, len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({a[1] for a in at}))] += 1
    assert Counter(tuple(r)[:6] for r in got) == want
    labels = {r["doc_id"]: r["labels"] for r in got}
    assert [labels[i] for i in range(8)] == ["cc-by,cc-by-nc", "gpl", "reserved", "apache", "mit", "cc-by", "", "gpl"]
    assert all(labels[k] == "" for k, _ in ODD)
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0) == (r["labels"] != "") for r in got)
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_containment_equals_a_full_comparison(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(12)]
    templates = {f"t{i}": [" ".join(rng.choices(words, k=rng.randrange(1, 8)))] for i in range(12)}
    rows = [(i, "\n".join(" ".join(rng.choices(words + ["x", "y"] * (i % 30), k=rng.randrange(0, 9))) for _ in range(i % 12))) for i in range(300)]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), templates, 0.7, {"no such phrase": "none"}).collect()
    for r in got:
        text = rows[r["doc_id"]][1].split()
        runs = lambda t: (set(text[i:i + len(t) + licenses.SPARE_WORDS]) for i in range(len(text)))
        want = sorted(k for k, (t,) in templates.items() if any(len(set(t.split()) & b) >= 0.7 * len(set(t.split())) for b in runs(t.split())))
        assert r["labels"] == ",".join(want)


def test_notices_are_found_across_lines_and_not_in_scattered_words(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    mit = "# Permission is hereby granted, free\n# of charge, to any person\n# obtaining a copy of this software"
    museum = ("Permission to enter this public museum is granted free of charge to any person under twelve, subject to the terms on the back of the ticket; "
              "a form for groups and a copy of the guide stand at the desk, and visitors obtaining a photo license should name the source and the code of the picture.")
    rows = [(10 * i + k, "plain " * before + text + " words" * 40) for i, before in enumerate(range(0, 60, 7)) for k, text in enumerate([bsd, mit, museum])]
    got = {r["doc_id"]: r["labels"] for r in licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {key: ["bsd", "mit", ""][key % 10] for key, _ in rows}


def test_audit_finds_exactly_the_differences(spark):
    rng = random.Random(13)
    left = [(f"f{i % 3}", i * 997, rng.randbytes(20)) for i in range(2000)]
    right = [r for r in left if r[1] != 997 * 40]
    right[100] = (*right[100][:2], b"other")
    right += [("f1", 5, b"new"), ("f9", 0, b"file"), left[7]]
    odd = [(None, 1, b"x"), ("f0", None, b"y"), ("f0", 3, None)]
    frame = lambda rows: spark.createDataFrame(rows, "file string, offset long, content binary")
    got = {(r["file"], r["offset"], r["fault"]) for r in fixity.audit(frame(left + odd), frame(right + odd[2:])).collect()}
    assert got == {("f1", 997 * 40, "missing"), (*left[101][:2], "changed") if right[100][1] == left[101][1] else (*left[100][:2], "changed"), ("f1", 5, "extra"), ("f9", 0, "extra")}
    assert fixity.audit(frame(left), frame(left + left[:5])).count() == 0
    assert fixity.audit(frame(left[:0]), frame(left[:0])).count() == 0
