"""Workload costs, ranking changes and append decisions, against plain Python."""

from datetime import date

import pytest

from valuelens.operators import appends
from valuelens.plans import reports
from tests.frames import duck

MODELS = "model_id string, context_window_tokens bigint"
PRICES = ("model_id string, input_cost_per_1m double, output_cost_per_1m double, currency string, "
          "effective_date date")


def test_models_must_be_stored_before_a_batch_uses_them(spark):
    schema = "model_id string, batch_id bigint"
    catalogue = spark.createDataFrame([("old", 9), ("new", 3), ("new", 5), ("refused", 1)], schema)
    fact = spark.createDataFrame([("old", 1), ("new", 2), ("new", 3), ("old", 3), ("refused", 4), ("new", 6),
                                  ("nowhere", 7), (None, 8)], schema)
    # Batch 9 was stored by an earlier run, 3 and 5 are accepted now.
    assert appends.batches_with_unknown_models(fact, catalogue, {9}, {3, 5, 9}) == {2, 4, 7, 8}


def _summary_before(folder, batch):
    """{model: (cost, mean score, value score, rank)} of the batches before this one, by DuckDB."""
    con = duck(folder)
    for table in ("model_catalog", "score_runs", "price_points"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{folder}/{table}.parquet') WHERE batch_id < {batch}")
    rows = con.sql(f"SELECT model_id, avg_cost_per_1m, avg_benchmark_score, value_score "
                   f"FROM ({reports.MODEL_SUMMARY_SQL})").fetchall()
    key = lambda v: -1 if v is None else round(v, 9)
    return {m: (round(cost, 9), round(score, 9), value, 1 + sum(key(o[3]) > key(value) for o in rows))
            for m, cost, score, value in rows}
