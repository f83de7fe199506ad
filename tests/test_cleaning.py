"""The outcome of landing rows, also of a model whose rows are spread over several tasks."""

import datetime as dt

import pytest

from valuelens import schema as S
from valuelens import settings
from valuelens.functions import parse_iso_date
from valuelens.operators import cleaning
from valuelens.sources.store import TableStore

MONDAY, TUESDAY = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def _row(model, suite, score, batch, loaded, date="2023-05-01"):
    return model, suite, score, "https://example.org", date, batch, loaded


ROWS = [
    *[_row("big", "MMLU", 50.0, 1, MONDAY)] * 3,        # kept once, with two copies
    _row("big", "GPQA", 10.0, 1, MONDAY), _row("big", "GPQA", 20.0, 2, TUESDAY),
    _row("big", "MATH", 10.0, 1, MONDAY), _row("big", "MATH", 20.0, 1, MONDAY),
    _row("big", "HumanEval", 0.0, 1, MONDAY), _row("big", "HumanEval", -0.0, 2, TUESDAY),
    _row("small", "MMLU", 30.0, 1, MONDAY),
    _row("unknown", "MMLU", 30.0, 1, MONDAY),
    _row("big", "MMLU", 130.0, 1, MONDAY), _row(None, "MMLU", 1.0, 1, MONDAY),
]
WANTED = {
    "kept": [("big", "GPQA", 20.0), ("big", "HumanEval", 0.0), ("big", "MMLU", 50.0), ("small", "MMLU", 30.0)],
    "duplicate": ["big|HumanEval|2023-05-01", "big|MMLU|2023-05-01", "big|MMLU|2023-05-01"],
    "superseded": ["big|GPQA|2023-05-01"],
    "conflict": ["big|MATH|2023-05-01", "big|MATH|2023-05-01"],
    "orphan": ["unknown|MMLU|2023-05-01"],
    "invalid": ["big|MMLU|2023-05-01", "|MMLU|2023-05-01"],
}


@pytest.mark.parametrize("task_rows, broadcast_rows", [(1_000_000, 100), (4, 100), (4, 0)])
def test_outcomes_do_not_depend_on_how_a_model_is_spread(spark, monkeypatch, task_rows, broadcast_rows):
    monkeypatch.setattr(cleaning, "TASK_ROWS", task_rows)
    monkeypatch.setattr(settings, "BROADCAST_ROW_LIMIT", broadcast_rows)
    raw = spark.createDataFrame(ROWS, S.SCORE_RUNS_SCHEMA)
    known = spark.createDataFrame([("big",), ("small",)], "model_id string")
    decided = cleaning.decided_rows(raw, S.SCORE_SPEC, known)
    got = {"kept": sorted((r["model_id"], r["benchmark_name"], r["score"])
                          for r in cleaning.clean_rows(decided, S.SCORE_SPEC).collect())}
    for r in cleaning.quarantine(raw, decided, S.SCORE_SPEC).collect():
        got.setdefault(r["outcome"], []).append(r["row_key"])
    assert {outcome: sorted(rows) for outcome, rows in got.items()} == {
        outcome: sorted(rows) for outcome, rows in WANTED.items()}


def test_landing_rows_are_shuffled_once(spark):
    raw = spark.createDataFrame(ROWS, S.SCORE_RUNS_SCHEMA)
    known = spark.createDataFrame([("big",)], "model_id string")
    plan = cleaning.decided_rows(raw, S.SCORE_SPEC, known)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_whole_calendar_dates_are_parsed(spark):
    texts = ["2024-02-29", "9999-12-31", "2023-02-29", "2024-13-01", "0000-01-01", "2024-1-7", " 2024-06-01",
             "2024-06-01\n", "2024-06-01T00:00:00", "2024/05/13", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date("t").alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2024, 2, 29), dt.date(9999, 12, 31), *[None] * 10]


def test_stored_tables_take_little_space(spark, tmp_path):
    path = TableStore(spark, str(tmp_path)).stage("numbers", spark.range(10), "run")
    assert all(".zstd." in file for file in spark.read.parquet(path).inputFiles())
