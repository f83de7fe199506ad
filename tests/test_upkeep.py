"""Batch-wise upkeep, text repair and bootstrap intervals against full builds and plain Python."""

import datetime as dt
import unicodedata

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from valuelens import schema as S
from valuelens import settings
from valuelens.operators import lookup
from valuelens.plans import refresh
from valuelens.sources.landing import table_path

CLEAN_SQL = {S.MODELS: refresh.CLEAN_CATALOG_SQL, S.SCORES: refresh.CLEAN_SCORES_SQL,
             S.PRICES: refresh.CLEAN_PRICES_SQL}


def clean_by_key(con):
    """{(table, row_key): business columns} of the clean tables, by reference SQL."""
    out = {}
    for name, sql in CLEAN_SQL.items():
        spec = S.SPECS[name]
        for row in con.sql(sql).fetchall():
            row = dict(zip((f.name for f in spec.schema.fields), row, strict=True))
            key = "|".join(str(row[c]) for c in spec.key)
            out[name, key] = tuple(row[c] for c in spec.business_columns)
    return out


def changes(old, new):
    return sorted((*k, "insert" if k not in old else "delete" if k not in new else "update")
                  for k in {*old, *new} if old.get(k) != new.get(k))


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_only_rows_with_marked_keys_are_compared(spark, monkeypatch, words):
    monkeypatch.setattr(settings, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(lookup, "KEY_WORDS", words)
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), "id")
    keys = rows.where("id % 10 = 0").select("k")
    for how, wanted in (("left_semi", range(0, 1000, 10)), ("left_anti", [n for n in range(1000) if n % 10])):
        found = lookup.join_keys(rows, keys, ["k"], F.col("k"), how)
        assert sorted(r["id"] for r in found.collect()) == list(wanted)
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def form(text):
    return unicodedata.normalize("NFC", text).strip(" ").lower()
