"""Loading jobs, the versioned store and the file sinks, checked by exact round trips."""

import datetime as dt
import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from valuelens import schema as S
from valuelens.plans import loading, publishing
from valuelens.sources.landing import read_table
from valuelens.sources.store import StoreEmptyError, TableStore, shared_folder
from tests.frames import data_dir


def _fresh(spark, purpose):
    return f"{shared_folder(spark)}/tests-{purpose}-{uuid.uuid4().hex[:10]}"


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _valid_landing(spark):
    """A small landing folder that breaks no load rule."""
    folder = _fresh(spark, "valid-landing")
    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    models = [("m-a", "Prov A", "A", "1", "2024-01-01", 8000, 50.0, 1, at),
              ("m-b", "Prov B", "B", "2", "2024-02-29", 32000, 80.5, 1, at)]
    scores = [("m-a", "MMLU", 70.0, "https://example.test/a", "2024-03-01", 1, at),
              ("m-a", "MATH", 40.5, "https://example.test/a", "2024-03-01", 1, at),
              ("m-b", "GPQA", 55.25, "https://example.test/b", "2024-03-02", 1, at)]
    prices = [("m-a", 1.0, 2.0, "USD", "2024-01-01", "https://example.test/p", 1, at),
              ("m-a", 0.5, 1.0, "USD", "2024-06-01", "https://example.test/p", 1, at),
              ("m-b", 3.0, 6.0, "USD", "2024-02-29", "https://example.test/q", 1, at)]
    for name, rows, schema in ((S.MODELS, models, S.MODEL_CATALOG_SCHEMA),
                               (S.SCORES, scores, S.SCORE_RUNS_SCHEMA),
                               (S.PRICES, prices, S.PRICE_POINTS_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    base = data_dir("sf0.001")
    for name in (S.SUITE_CATEGORIES, S.TIER_BOUNDS):
        read_table(spark, base, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_store_shows_a_table_only_once_committed(spark):
    store = TableStore(spark, _fresh(spark, "store"))
    with pytest.raises(StoreEmptyError):
        store.read("t")
    first = store.stage("t", spark.range(3), "run-1")
    with pytest.raises(StoreEmptyError):
        store.read("t")
    store.commit("run-1", {"t": first})
    assert store.read("t").count() == 3
    second = store.stage("t", spark.range(5), "run-2")
    assert store.read("t").count() == 3
    store.commit("run-2", {"t": second})
    assert store.read("t").count() == 5
    assert sorted(store.current()) == ["t"]


def test_commits_start_no_spark_job(spark):
    store = TableStore.for_source(spark, "made-up/source", "jobless")
    spark.sparkContext.setJobGroup("commit", "")
    store.commit("run-1", {"t": "made-up/path"}, "print")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("commit")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not jobs and store.current() == {"t": ("made-up/path", "run-1", "print")}
    with pytest.raises(FileExistsError):
        store.commit("run-1", {})


def test_reload_refuses_landings_that_break_rules(spark):
    store = TableStore(spark, _fresh(spark, "reload-dirty"))
    result = loading.table_reload(spark, data_dir("odd"), store)
    assert result.where(F.col("violations") > 0).count() > 0
    assert not store.has(*S.RAW_TABLES)


def test_reload_replaces_the_tables_and_is_repeatable(spark):
    landing = _valid_landing(spark)
    store = TableStore(spark, _fresh(spark, "reload"))
    result = loading.table_reload(spark, landing, store)
    assert result.where(F.col("violations") > 0).count() == 0
    for name in S.RAW_TABLES:
        got = sorted(map(tuple, store.read(name).collect()))
        raw = read_table(spark, landing, name).collect()
        assert len(got) == len(raw)
    before = store.current()
    loading.table_reload(spark, landing, store)
    assert store.current() == before


def test_appends_store_exactly_the_accepted_rows_once(spark):
    store = TableStore(spark, _fresh(spark, "append"))
    decisions = loading.table_append(spark, data_dir("odd"), store).collect()
    added = {}
    for d in decisions:
        added[d["table_name"]] = added.get(d["table_name"], 0) + d["rows_added"]
        assert d["rows_added"] == (d["rows_in"] if d["accepted"] else 0)
    current = store.current()
    for name, n in added.items():
        parts = [p for k, (p, _, _) in current.items() if k.startswith(f"{name}/")]
        stored = sum(spark.read.parquet(p).count() for p in parts)
        assert stored == n
    again = loading.table_append(spark, data_dir("odd"), store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, decisions))
    assert store.current() == current


def test_surrogate_ids_are_distinct_and_stable(spark):
    root = _fresh(spark, "ids")
    store = TableStore(spark, root)
    numbered = loading.surrogate_ids(spark, data_dir("sf0.001"), store)
    assert "Join" not in numbered._jdf.queryExecution().executedPlan().toString()  # all rows are new
    first = numbered.collect()
    for table in (S.SCORES, S.PRICES):
        ids = [r["id"] for r in first if r["table_name"] == table]
        assert len(ids) == len(set(ids)) and min(ids) == 1
    again = loading.surrogate_ids(spark, data_dir("sf0.001"), TableStore(spark, root)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_append_columns_bind_by_name_with_default_currency(spark):
    df = loading.append_columns(spark, data_dir("odd"))
    raw = read_table(spark, data_dir("odd"), S.PRICES)
    assert df.count() == raw.count()
    assert {r["currency"] for r in df.select("currency").distinct().collect()} == {"USD"}


def test_report_suite_lists_the_six_reports_in_order(spark):
    rows = publishing.report_suite(spark, data_dir("sf0.001")).orderBy("position").collect()
    assert [r["report"] for r in rows] == [name for name, _ in publishing.REPORTS]
    assert all(r["rows"] > 0 for r in rows)


def test_benchmark_matrix_duplicate_policy(spark):
    from valuelens.operators import analyses as A
    models = spark.createDataFrame([("m", "P")], "model_id string, provider string")
    scores = spark.createDataFrame(
        [("m", "MMLU", dt.date(2024, 1, 1), 50.0), ("m", "MMLU", dt.date(2024, 2, 1), 60.0),
         ("m", "MATH", dt.date(2024, 1, 1), 30.0)],
        "model_id string, benchmark_name string, recorded_date date, score double")
    row = A.benchmark_matrix(models, scores).first()
    assert (row["MMLU"], row["HumanEval"], row["MATH"], row["GPQA"], row["provider"]) == (
        60.0, None, 30.0, None, "P")
    with pytest.raises(ValueError):
        A.benchmark_matrix(models, scores, on_duplicate="raise")
    single = scores.where(F.col("recorded_date") == dt.date(2024, 1, 1))
    assert A.benchmark_matrix(models, single, on_duplicate="raise").first()["MMLU"] == 50.0


def test_fingerprint_follows_replaced_files(spark):
    from valuelens.sources.landing import landing_fingerprint
    landing = _valid_landing(spark)
    before = landing_fingerprint(spark, landing)
    assert landing_fingerprint(spark, landing) == before
    prices = read_table(spark, landing, S.PRICES)
    extra = prices.limit(1).withColumn("effective_date", F.lit("2025-01-01"))
    prices.unionByName(extra).write.mode("overwrite").parquet(f"{landing}/{S.PRICES}.parquet.new")
    spark.read.parquet(f"{landing}/{S.PRICES}.parquet.new").write.mode("overwrite").parquet(
        f"{landing}/{S.PRICES}.parquet")
    assert landing_fingerprint(spark, landing) != before


def test_appended_rows_read_back(spark, tmp_path):
    from valuelens.plans import loading
    from valuelens.sources.store import TableStore

    # Made up: one sound batch, and one that repeats a stored key.
    out = str(tmp_path / "landing")
    stamp = "timestamp_ntz'2024-01-01 00:00:00'"
    spark.sql(f"""SELECT * FROM VALUES
        ('a', 'P', 'A', '1', '2024-01-01', 1000L, 10.0D, 1L, {stamp}),
        ('b', 'P', 'B', '1', '2024-01-01', 1000L, 10.0D, 1L, {stamp}),
        ('a', 'P', 'A', '1', '2024-01-01', 1000L, 10.0D, 2L, {stamp})
        AS t(model_id, provider, model_name, version, release_date, context_window_tokens,
             tokens_per_second, batch_id, loaded_at)""").write.parquet(f"{out}/model_catalog.parquet")
    for name in ("score_runs", "price_points", "suite_categories", "tier_bounds"):
        (spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0)
         .write.parquet(f"{out}/{name}.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    first = sorted(map(tuple, loading.table_append(spark, out, store).collect()))
    assert [(b, ok) for b, t, _, ok, _ in first if t == "model_catalog"] == [(1, True), (2, False)]
    assert {r.model_id for r in store.read("model_catalog/batch=1").collect()} == {"a", "b"}
    assert sorted(map(tuple, loading.table_append(spark, out, store).collect())) == first


def test_appends_are_checked_against_rows_of_other_landings(spark, tmp_path):
    at = dt.datetime(2025, 1, 2, 3, 4, 5)

    def landing(name, models, scores):
        # Made up: models as (id, batch), scores as (model, suite, batch).
        tables = {
            S.MODELS: ([(m, "P", "N", "1", "2024-01-01", 1000, 10.0, b, at) for m, b in models],
                       S.MODEL_CATALOG_SCHEMA),
            S.SCORES: ([(m, suite, 50.0, "https://example.test/s", "2024-03-01", b, at)
                        for m, suite, b in scores], S.SCORE_RUNS_SCHEMA),
            S.PRICES: ([], S.PRICE_POINTS_SCHEMA)}
        for table, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return str(tmp_path / name)

    store = TableStore(spark, str(tmp_path / "store"))

    def accepted(folder):
        rows = loading.table_append(spark, folder, store).collect()
        return {(r.table_name, r.batch_id): r.accepted for r in rows}

    first = landing("first", [("a", 1), ("b", 2)], [("a", "MATH", 1), ("z", "MATH", 2)])
    wanted = {(S.MODELS, 1): True, (S.MODELS, 2): True, (S.SCORES, 1): True, (S.SCORES, 2): False}
    assert accepted(first) == wanted
    later = landing("later", [("a", 3), ("z", 4)],
                    [("b", "GPQA", 3), ("a", "MATH", 4), ("z", "MMLU", 5)])
    assert accepted(later) == {(S.MODELS, 3): False, (S.MODELS, 4): True, (S.SCORES, 3): True,
                               (S.SCORES, 4): False, (S.SCORES, 5): True}
    before = store.current()
    assert accepted(first) == wanted  # also now that the missing model is stored
    assert store.current() == before


def test_ranks_take_no_longer_with_many_shuffle_partitions(spark):
    from valuelens.operators.ranking import _bucket_count

    few = spark.range(20_000).selectExpr("cast(id as double) as v")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "10000")
    try:
        assert _bucket_count(few) == 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
