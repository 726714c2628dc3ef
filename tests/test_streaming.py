"""Streaming and incremental jobs end in the same state as the batch jobs over the same deliveries."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from fairlake.operators import training as T
from fairlake.operators.deliveries import latest_version
from fairlake.plans import census, experiments, profiles
from fairlake.sources.catalog import LayerCatalog
from fairlake.streaming import bronze, incremental, monitors, person_scores
from tests.conftest import assert_same_rows, duck


def _catalog(spark, name):
    return LayerCatalog(spark, namespaces={layer: f"{layer}_{name}" for layer in ("bronze", "silver", "gold", "ml")})


def _split_deliveries(spark, src, parts=4):
    """Copy each delivery into several files, one per slice of delivery files, in a new landing folder."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("census_features", "census_labels"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        files = sorted(set(table.column("source_file").to_pylist()))
        for i in range(parts):
            chunk = files[i::parts]
            pq.write_table(table.filter(pc.is_in(table.column("source_file"), value_set=pa.array(chunk, pa.string()))),
                           os.path.join(landing, f"{name}_{i}.parquet"))
    return landing


def test_stream_upsert_equals_batch_bronze(spark, sf001):
    landing = _split_deliveries(spark, sf001)
    out = bronze.upsert_bronze_from_stream(spark, landing, _catalog(spark, "s1"), max_files_per_trigger=1)
    assert_same_rows(out, duck(sf001), census.BRONZE_ROWS_SQL)


def test_stream_counts_equal_batch_counts(spark, sf001):
    landing = _split_deliveries(spark, sf001)
    out = bronze.stream_sex_income_counts(spark, landing, _catalog(spark, "s2"), max_files_per_trigger=1)
    assert_same_rows(out, duck(sf001), profiles.SEX_INCOME_COUNTS_SQL)


def test_wave_arrivals(spark, sf001):
    out = monitors.stream_wave_arrivals(spark, sf001, _catalog(spark, "s3"))
    assert_same_rows(out, duck(sf001), monitors.STREAM_WAVE_ARRIVALS_SQL)


def test_scored_accuracy_stream(spark, sf001):
    out = monitors.stream_scored_accuracy(spark, sf001, _catalog(spark, "s4"))
    assert_same_rows(out, duck(sf001), monitors.STREAM_SCORED_ACCURACY_SQL)


def test_incremental_refresh_matches_full_rebuild(spark, sf001):
    cat = _catalog(spark, "s5")
    first = incremental.incremental_layer_refresh(spark, sf001, cat, max_files=40)
    assert first.count() == 6
    incremental.incremental_layer_refresh(spark, sf001, cat, max_files=100)
    final = incremental.incremental_layer_refresh(spark, sf001, cat)
    assert_same_rows(final, duck(sf001), census.CENSUS_LAYERS_REFRESH_SQL)
    assert_same_rows(cat.table("gold", census.TABLE), duck(sf001), census.GOLD_ROWS_SQL)
    assert_same_rows(cat.table("silver", census.BIASED_TABLE), duck(sf001), census.SILVER_BIASED_ROWS_SQL)
    again = incremental.incremental_layer_refresh(spark, sf001, cat)
    assert sorted(again.collect()) == sorted(final.collect())


def _as_folders(spark, src, names=("census_features", "census_labels")):
    """The deliveries stored as folders of part files, as large tables are."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in names:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(3).write.parquet(f"{landing}/{name}.parquet")
    return landing


def test_streams_read_folder_tables(spark, sf0001):
    landing = _as_folders(spark, sf0001)
    out = bronze.upsert_bronze_from_stream(spark, landing, _catalog(spark, "f1"))
    assert_same_rows(out, duck(sf0001), census.BRONZE_ROWS_SQL)
    assert_same_rows(monitors.stream_wave_arrivals(spark, landing, _catalog(spark, "f2")), duck(sf0001), monitors.STREAM_WAVE_ARRIVALS_SQL)


def _forget_tables(spark, cat, layer="bronze"):
    """What the end of a session does to a catalog that lives in memory; the files stay."""
    for t in spark.catalog.listTables(cat.namespace(layer)):
        if not t.isTemporary:
            spark.sql(f"DROP TABLE {cat.namespace(layer)}.{t.name}")


@pytest.mark.parametrize("job, sql", [(bronze.upsert_bronze_from_stream, census.BRONZE_ROWS_SQL),
                                      (bronze.stream_sex_income_counts, profiles.SEX_INCOME_COUNTS_SQL),
                                      (monitors.stream_wave_arrivals, monitors.STREAM_WAVE_ARRIVALS_SQL)])
def test_a_stopped_stream_resumes_in_a_new_session(spark, sf001, monkeypatch, job, sql):
    parts, landing = _split_deliveries(spark, sf001), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkpoint = bronze.checkpoint_location(spark, "resume")
    for module in (bronze, monitors):
        monkeypatch.setattr(module, "checkpoint_location", lambda *_: checkpoint)
    files = sorted(os.listdir(parts))
    for name in files[::2]:
        os.link(f"{parts}/{name}", f"{landing}/{name}")
    cat = _catalog(spark, f"r_{job.__name__}")
    job(spark, landing, cat).count()
    _forget_tables(spark, cat)
    for name in files[1::2]:
        os.link(f"{parts}/{name}", f"{landing}/{name}")
    with pytest.raises(ValueError):
        job(spark, landing, _catalog(spark, f"other_{job.__name__}"), checkpoint=checkpoint)
    assert_same_rows(job(spark, landing, cat, checkpoint=checkpoint), duck(sf001), sql)


def test_the_refresh_goes_on_in_a_new_session(spark, sf001, monkeypatch):
    cat = _catalog(spark, "new_session")
    incremental.incremental_layer_refresh(spark, sf001, cat, max_files=10)
    seen = []
    merge = incremental.merge_lines
    monkeypatch.setattr(incremental, "merge_lines", lambda state, lines: seen.append(lines.count()) or merge(state, lines))
    for layer in ("bronze", "silver", "gold"):
        _forget_tables(spark, cat, layer)
    final = incremental.incremental_layer_refresh(spark, sf001, cat)
    assert_same_rows(final, duck(sf001), census.CENSUS_LAYERS_REFRESH_SQL)
    everything = sum(spark.read.parquet(f"{sf001}/{t}.parquet").count() for t in ("census_features", "census_labels"))
    assert 0 < seen[0] < everything


def test_person_scores_follow_the_latest_records(spark, sf0001, monkeypatch):
    """In two runs, the second in a new session, the table ends as if everyone's latest line were scored at once."""
    _, path, _ = experiments.train_forest_model(spark, sf0001, T.ForestSettings(10, 5))
    parts, landing = _split_deliveries(spark, sf0001), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = sorted(f for f in os.listdir(parts) if "features" in f)
    shutil.copy(f"{sf0001}/code_books.parquet", landing)
    checkpoint = bronze.checkpoint_location(spark, "scores")
    monkeypatch.setattr(person_scores, "checkpoint_location", lambda *_: checkpoint)
    cat = _catalog(spark, "scores")
    for given, names in ((None, files[2:]), (checkpoint, files[:2])):
        for name in names:
            os.link(f"{parts}/{name}", f"{landing}/{name}")
        got = person_scores.stream_person_scores(spark, landing, cat, given, 1, path).collect()
        _forget_tables(spark, cat, "ml")
    lines = spark.read.parquet(f"{sf0001}/census_features.parquet")
    newest = {r["row_id"]: r["received_at"] for r in latest_version(lines.select("row_id", "received_at")).collect()}
    assert {r["row_id"]: r["received_at"] for r in got} == newest and len(got) == len(newest)
    at_once = {r["row_id"]: (r["prediction"], r["probability"]) for r in experiments.batch_predict(spark, sf0001, path).collect()}
    scored = {r["row_id"]: (r["prediction"], r["probability"]) for r in got}
    assert {k: scored[k] for k in at_once if k in scored} == {k: v for k, v in at_once.items() if k in scored}
    assert all(v == (None, None) for k, v in scored.items() if k not in at_once)


def test_scored_accuracy_resumes_and_counts_repeated_lines_once(spark, sf0001, monkeypatch):
    """The second half arrives in a new session, together with lines that were counted before the stop."""
    import pyarrow.parquet as pq

    table, landing = pq.read_table(f"{sf0001}/scored_rows.parquet"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    half = table.num_rows // 2
    checkpoint = bronze.checkpoint_location(spark, "accuracy")
    monkeypatch.setattr(monitors, "checkpoint_location", lambda *_: checkpoint)
    cat = _catalog(spark, "accuracy")
    pq.write_table(table.slice(0, half), f"{landing}/scored_rows_0.parquet")
    first = monitors.stream_scored_accuracy(spark, landing, cat).collect()
    _forget_tables(spark, cat, "gold")
    pq.write_table(table.slice(half // 2), f"{landing}/scored_rows_1.parquet")
    final = monitors.stream_scored_accuracy(spark, landing, cat, checkpoint=checkpoint)
    assert_same_rows(final, duck(sf0001), monitors.STREAM_SCORED_ACCURACY_SQL)
    assert 0 < sum(r["rows"] for r in first) < sum(r["rows"] for r in final.collect())
