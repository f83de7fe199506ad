"""Ranks, order statistics and the bootstrap, checked against direct pandas and NumPy versions."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from valuelens.operators import ranking as R


def _frame(spark, seed, n=400):
    """Groups of different sizes, many ties, a few nulls and one all-null group."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        g = ["a", "b", "c"][i % 3] if i % 7 else "a"
        v = None if rng.random() < 0.08 else float(rng.integers(0, 40))
        rows.append((f"m{i:04d}", g, v))
    rows += [("z1", "empty", None), ("z2", "empty", None)]
    return spark.createDataFrame(rows, "model_id string, g string, v double"), pd.DataFrame(
        rows, columns=["model_id", "g", "v"])


@pytest.mark.parametrize("seed", [1, 2])
def test_rank_desc_equals_pandas_min_rank(spark, seed):
    df, pdf = _frame(spark, seed)
    got = {r["model_id"]: r["rk"] for r in R.rank_desc(df, "v", "rk", by=["g"]).collect()}
    for g, part in pdf.groupby("g"):
        ranks = part["v"].rank(method="min", ascending=False)
        present = part["v"].notna().sum()
        for mid, v, rk in zip(part["model_id"], part["v"], ranks):
            want = present + 1 if pd.isna(v) else int(rk)
            assert got[mid] == want, (g, mid, v)


@pytest.mark.parametrize("seed", [3, 4])
def test_average_rank_equals_pandas_average_rank(spark, seed):
    df, pdf = _frame(spark, seed)
    got = {r["model_id"]: r["ar"] for r in R.average_rank(df, "v", "ar", by=["g"]).collect()}
    want = pdf.assign(ar=pdf.groupby("g")["v"].rank(method="average"))
    for mid, ar in zip(want["model_id"], want["ar"]):
        assert (got[mid] is None) if pd.isna(ar) else math.isclose(got[mid], ar)


def test_global_average_rank_over_many_buckets(spark):
    df, pdf = _frame(spark, 5, n=3000)
    got = {r["model_id"]: r["ar"] for r in R.average_rank(df, "v", "ar").collect()}
    want = pdf["v"].rank(method="average")
    for mid, ar in zip(pdf["model_id"], want):
        assert (got[mid] is None) if pd.isna(ar) else math.isclose(got[mid], ar)


def test_ranks_over_many_ranges_of_values(spark, monkeypatch):
    monkeypatch.setattr(R, "ROWS_PER_BUCKET", 5)
    df, pdf = _frame(spark, 12)
    few = R.ordered_counts(df, "v", descending=True)
    want = pdf["v"].rank(method="min", ascending=False, na_option="bottom") - 1
    assert {(r["v"], r["_before"]) for r in few.collect()} == {
        (None if pd.isna(v) else v, int(n)) for v, n in zip(pdf["v"], want)}
    test_rank_desc_equals_pandas_min_rank(spark, 13)
    test_average_rank_equals_pandas_average_rank(spark, 14)
    test_order_statistics_equal_numpy_linear_percentiles(spark, 15)


@pytest.mark.parametrize("seed", [6, 7])
def test_order_statistics_equal_numpy_linear_percentiles(spark, seed):
    df, pdf = _frame(spark, seed)
    probs = {"p10": 0.1, "median": 0.5, "p90": 0.9, "top": 1.0, "bottom": 0.0}
    got = {r["g"]: r for r in R.order_statistics(df, "v", probs, by=["g"]).collect()}
    for g, part in pdf.dropna().groupby("g"):
        for name, p in probs.items():
            assert math.isclose(got[g][name], np.percentile(part["v"], p * 100), abs_tol=1e-9)
    assert "empty" not in got


def test_dense_index_numbers_one_to_n_independent_of_partitioning(spark):
    df, _ = _frame(spark, 8)
    a = {r["model_id"]: r["i"] for r in R.dense_index(df, ["model_id"], "i").collect()}
    b = {r["model_id"]: r["i"] for r in
         R.dense_index(df.repartition(5), ["model_id"], "i", buckets=3).collect()}
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    c = {r["model_id"]: r["i"] for r in R.dense_index(df.repartition(3), ["model_id"], "i").collect()}
    assert a == c
    assert sorted(b.values()) == list(range(1, len(b) + 1))


# ---------------------------------------------------------------- bootstrap

def _scores(spark):
    rows = []
    for m in range(6):
        for s, suite in enumerate(["MMLU", "HumanEval", "MATH", "GPQA"]):
            for d in range(1 + (m + s) % 3):
                rows.append((f"model-{m}", suite, f"2024-0{d + 1}-1{s}", float((m * 7 + s * 3 + d) % 50)))
    scores = spark.createDataFrame(rows, "model_id string, benchmark_name string, "
                                         "recorded_date string, score double")
    scores = scores.withColumn("recorded_date", scores["recorded_date"].cast("date"))
    # model-5 is free: no value score, so it is outside the baseline.
    cost = {f"model-{m}": (0.0 if m == 5 else 0.5 + m) for m in range(6)}
    pdf = pd.DataFrame(rows, columns=["model_id", "benchmark_name", "recorded_date", "score"])
    means = pdf.groupby("model_id")["score"].mean()
    summary = spark.createDataFrame(
        [(m, c, float(means[m] / c) if c else None) for m, c in cost.items()],
        "model_id string, avg_cost_per_1m double, value_score double")
    return scores, summary, cost, len(rows)
