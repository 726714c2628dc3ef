"""License notices in documents, by an exact set-similarity join of text blocks with notice templates.

A template matches where a run of neighbouring words holds at least ``threshold`` of its different words. A run is as
long as the template and a few words more, wherever lines break, so wrapped notices are found and words scattered over
a long paragraph are not. Blocks of words overlap so that every run lies whole in one of them.

Template words are ordered from the rarest to the most frequent over all documents. A block that misses every word of
a template's prefix (its rarest words, one more than may be missing) cannot match, so only blocks that share a prefix
word are joined; of those, too short blocks and pairs whose remaining words cannot suffice are left out before the
runs themselves are compared. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairlake.llm.common import materialize

#: Phrases that name a license wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: How many words a notice may be longer than its template, as in "under the terms of the".
SPARE_WORDS = 5

#: Notices as they commonly stand in a text, by license.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3"],
    "mit": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
}

_UPPER, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters (lower-cased), digits and all non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _SMALL), _BETWEEN), "")


def _places(words: Column, phrases: dict[str, str]) -> Column:
    """``at`` and ``label`` of every place where a phrase's words follow each other."""
    joined = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    return F.concat(*(F.when(F.contains(joined, F.lit(f" {phrase} ")), _starts(words, phrase.split(), label)).otherwise(none)
                      for phrase, label in phrases.items()))


def _starts(words: Column, phrase: list[str], label: str) -> Column:
    """The places of one phrase, looked for word by word."""
    here = lambda i: functools.reduce(operator.and_, (F.get(words, i + k) == word for k, word in enumerate(phrase)))
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
    return F.transform(places, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))


def find_notices(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = 0.9,
                 phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): the places of ``phrases`` and the labels of all notices found.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``. ``score`` is 1 where a
    phrase stands, else the largest share of a matching template's words, or 0. Null and empty texts have no words
    and no labels; repeated rows are repeated. ``templates`` and ``phrases`` are settings and stay small.
    """
    spark = docs.sparkSession
    notices = [(label, text) for label, texts in templates.items() for text in texts]
    sets = (spark.createDataFrame(notices, "label string, text string").select("label", words_of(F.col("text")).alias("words"))
            .select("label", F.array_distinct("words").alias("words"), (F.size("words") + SPARE_WORDS).alias("run")).where(F.size("words") > 0).collect())
    known = sorted({w for r in sets for w in r["words"]})
    array = lambda words: F.array(*map(F.lit, words)).cast("array<string>")

    counted = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), array(known))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in counted.collect()}
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    postings = []
    for label, words, run in sets:
        ranked = sorted(words, key=rank.get)
        needed = math.ceil(threshold * len(ranked) - 1e-9)
        postings += [(word, label, ranked, run, needed, len(ranked) - i) for i, word in enumerate(ranked[:len(ranked) - needed + 1])]
    prefixes = array(sorted({p[0] for p in postings}))

    # one pass over the texts; only blocks with a prefix word are carried on
    step = max((r["run"] for r in sets), default=1)
    parsed = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words")), F.lit(step))
    blocks = F.filter(F.transform(starts, lambda i: F.slice("words", i, 2 * step)), lambda b: F.arrays_overlap(b, prefixes))
    parsed = materialize(parsed.select("doc_id", F.size("words").cast("long").alias("n_words"), _places(F.col("words"), phrases).alias("places"),
                                       F.when(F.arrays_overlap("words", prefixes), blocks).alias("blocks"))
                         .withColumn("row", F.monotonically_increasing_id()))
    table = spark.createDataFrame(postings, "word string, label string, template array<string>, run int, needed int, left int")
    blocks = (parsed.select("row", F.explode("blocks").alias("block")).withColumn("shared", F.array_intersect(array(order), F.col("block")))
              .where(F.size("shared") >= min((p[4] for p in postings), default=0)))
    pairs = (blocks.select("row", "block", "shared", F.posexplode("shared").alias("at", "word")).join(F.broadcast(table), "word")
             .where(F.least(F.col("left"), F.size("shared") - F.col("at")) >= F.col("needed"))
             .where(F.size(F.array_intersect("shared", "template")) >= F.col("needed")))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("block") - F.col("run") + 1)), lambda i: F.slice("block", i, F.col("run")))
    overlap = F.array_max(F.transform(runs, lambda r: F.size(F.array_intersect(F.col("template"), r))))
    matches = (pairs.select("row", "label", "template", "needed", overlap.alias("overlap")).where(F.col("overlap") >= F.col("needed")).groupBy("row")
               .agg(F.collect_set("label").alias("found"), F.max(F.col("overlap") / F.size("template")).alias("share")))
    at = F.transform("places", lambda p: p["at"])
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    return parsed.join(matches, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
