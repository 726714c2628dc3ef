"""The whole corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_each_stage_drops_what_it_should_and_nothing_else(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randrange(3, 9))) for _ in range(n))
    passage = text(14)
    texts = {i: text(60) for i in range(40)}
    texts |= {100: texts[3], 101: texts[3], 102: texts[7], 200: None, 201: "", 202: "12 -- 34 ½ ²", 300: f"{text(30)} {passage} {text(30)}"}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept
        left.append({r["doc_id"] for r in docs.collect()})
    assert left[0] == set(texts) - {200, 201, 202}
    copies = [{3, 100, 101}, {7, 102}]
    assert left[0] - left[1] < set().union(*copies) and all(len(left[1] & group) == 1 for group in copies)
    assert left[1] - left[2] == {300}

    shards = sorted(corpus_pipeline.run(spark, folder).collect(), key=lambda r: r["start"])
    assert shards and {r["doc_id"] for r in shards} <= left[2]
    at = 0
    for row in shards:  # documents stand one after another, each with its end id
        assert row["start"] == at and row["n_tokens"] > 1
        at += row["n_tokens"]
