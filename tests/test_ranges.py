"""Tables stored by ranges of row ids: a change rewrites the ranges it touches and nothing else."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fairlake.plans.deliveries import update_where
from fairlake.sources.catalog import LayerCatalog


def _files(df):
    return {f.split("row_range=")[1].split("/")[0]: f for f in df.inputFiles()}


def _people(spark, ids, name="old"):
    return spark.createDataFrame([(i, name) for i in ids], "row_id long, name string")


def _content(cat):
    return {r["row_id"]: r["name"] for r in cat.table("bronze", "people").collect()}


def test_an_update_leaves_other_files_and_removes_what_it_replaced(spark):
    cat = LayerCatalog(spark, namespaces={"bronze": "ranges_update"}, range_width=10)
    cat.write_ranges(_people(spark, range(40)), "bronze", "people")
    before = _files(cat.table("bronze", "people"))
    assert len(before) == 4
    update_where(cat, "bronze", "people", "name", F.lit("new"), F.col("row_id").isin(12, 17))
    assert _content(cat) == {i: "new" if i in (12, 17) else "old" for i in range(40)}
    after = _files(cat.table("bronze", "people"))
    assert {k for k in before if before[k] != after[k]} == {"1"}
    cat.drop_replaced("bronze", "people")
    on_disk = {k: os.path.exists(f.removeprefix("file://")) for k, f in before.items()}
    assert on_disk == {"0": True, "1": False, "2": True, "3": True}
    assert len(_content(cat)) == 40
    same = update_where(cat, "bronze", "people", "name", F.lit("none"), F.col("row_id") > 100)
    assert same.count() == 0 and _files(cat.table("bronze", "people")) == after


def test_a_new_session_finds_every_range_where_it_was_written_last(spark):
    cat = LayerCatalog(spark, namespaces={"bronze": "ranges_recover"}, range_width=10)
    cat.write_ranges(_people(spark, range(50), "stale"), "bronze", "people")
    cat.write(_people(spark, range(30)), "bronze", "people")
    cat.write_ranges(_people(spark, [10, 35], "new"), "bronze", "people", [1, 3])  # the table is stored by ranges from here on
    cat.write_ranges(_people(spark, []), "bronze", "people", [2])
    cat.write_ranges(_people(spark, [-4, 41], "new"), "bronze", "people", [0, 4])
    want = {10: "new", 35: "new", -4: "new", 41: "new"}
    assert _content(cat) == want
    spark.sql("DROP TABLE ranges_recover.people")
    again = LayerCatalog(spark, namespaces={"bronze": "ranges_recover"}, range_width=10)
    assert again.recover("bronze", "people")
    assert _content(again) == want
    again.drop_replaced("bronze", "people")  # written by another object, so nothing goes
    again.write_ranges(_people(spark, [11]), "bronze", "people", [1])
    assert _content(again) == {11: "old", 35: "new", -4: "new", 41: "new"}


def test_rows_of_a_table_with_the_same_ranges_are_not_shuffled(spark, monkeypatch):
    cat = LayerCatalog(spark, namespaces={"bronze": "ranges_dealt"}, range_width=10)
    cat.write_ranges(_people(spark, range(40)), "bronze", "source")
    hints, hint = [], type(spark.range(1)).hint
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, name, *args: hints.append(name) or hint(df, name, *args))
    cat.write_ranges(cat.table("bronze", "source"), "bronze", "people", dealt=True)
    assert hints == [] and len(_files(cat.table("bronze", "people"))) == 4 and len(_content(cat)) == 40
    cat.write_ranges(cat.table("bronze", "source", [1]).withColumn("name", F.lit("new")), "bronze", "people", [1], dealt=True)
    assert hints == [] and _content(cat) == {i: "new" if 10 <= i < 20 else "old" for i in range(40)}
