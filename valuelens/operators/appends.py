"""All-or-nothing appends of load batches, decided in batch order.

A table's portion of a batch is accepted only when every row passes the row
rules, no key repeats within the portion or matches a key already stored,
and every score or price names a model already in the stored catalogue.
Whether a portion is accepted depends on which earlier portions were, so the
decision is sequential; but it needs only a few facts per portion, which
Spark computes in one distributed pass each. The catalogue depends on no other
table, so its portions are decided first:

- rows in, whether all rows are valid and whether a key repeats inside it;
- which other portions of the same table share a key with it (at most
  batches x batches pairs);
- for the scores and prices of a portion, whether one of their models is missing
  from the catalogue as accepted up to that batch (one flag per batch).

Rows stored by earlier runs take part in the last two facts. The driver walks
the batches over these facts only, then the accepted rows are written in one
job. Nothing the size of a table reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens import schema as S
from valuelens import settings
from valuelens.functions import parse_iso_date
from valuelens.operators.cleaning import row_rules

# Order of the tables within one batch.
APPEND_ORDER = (S.MODELS, S.PRICES, S.SCORES)


@dataclass
class Portion:
    table: str
    batch_id: int
    rows_in: int
    all_valid: bool
    repeats_key: bool


def portion_facts(raw: dict[str, DataFrame]) -> list[Portion]:
    """Per (table, batch): rows, validity and whether a key repeats inside it."""
    facts = []
    for name in APPEND_ORDER:
        spec = S.SPECS[name]
        df = raw[name]
        per_key = (df.groupBy("batch_id", *spec.key)
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count_if(~row_rules(spec)).alias("bad")))
        per_batch = per_key.groupBy("batch_id").agg(
            F.sum("n").alias("rows_in"), F.sum("bad").alias("bad"),
            F.max("n").alias("max_n")).collect()
        for r in per_batch:
            facts.append(Portion(name, int(r["batch_id"]), int(r["rows_in"]),
                                 int(r["bad"]) == 0, int(r["max_n"]) > 1))
    return facts


def key_overlaps(df: DataFrame, spec: S.TableSpec) -> dict[int, set[int]]:
    """For each batch, the other batches holding one of its keys.

    Spark reduces the keys to the distinct sets of batches that share a key,
    and those to pairs of batches. Only the pairs reach the driver.
    """
    pairs = (df.groupBy(*spec.key).agg(F.collect_set("batch_id").alias("b"))
             .where(F.size("b") > 1).select(F.array_sort("b").alias("b")).distinct()
             .select("b", F.explode("b").alias("one"))
             .select("one", F.explode("b").alias("other"))
             .where("one <> other").distinct().collect())
    out: dict[int, set[int]] = defaultdict(set)
    for r in pairs:
        out[int(r["one"])].add(int(r["other"]))
    return out


def batches_with_unknown_models(fact: DataFrame, models: DataFrame, known: set[int],
                                accepted: set[int]) -> set[int]:
    """Batches of `fact` with a model id that the catalogue did not hold by then.

    `models` has the catalogue's ids and batches. Those of `known` batches were
    stored before; those of `accepted` ones count from their own batch on.
    """
    since = fact.sparkSession.createDataFrame(
        [(b, None if b in known else b) for b in known | accepted], "batch_id bigint, since bigint")
    stored = (models.join(F.broadcast(since), "batch_id").groupBy("model_id")
              .agg(F.min("since").alias("since"), F.bool_or(F.col("since").isNull()).alias("before")))
    # One row for each model and batch, so a model with most of the rows is no hot key.
    used = fact.select("model_id", "batch_id").distinct().join(stored, "model_id", "left")
    missing = ~F.coalesce(F.col("before") | (F.col("since") <= F.col("batch_id")), F.lit(False))
    return {int(r["batch_id"]) for r in used.where(missing).select("batch_id").distinct().collect()}


def decide(portions: list[Portion], overlaps: dict[int, set[int]], known: dict[int, bool],
           barred: set[int] = frozenset()) -> dict[int, bool]:
    """Walk one table's batches in order and accept or reject each portion.

    `known` has the decisions of earlier runs, which stand. Batches in `barred`
    are rejected whatever their keys.
    """
    stored = {batch for batch, ok in known.items() if ok}
    decisions = {}
    for p in sorted(portions, key=lambda p: p.batch_id):
        ok = known.get(p.batch_id)
        if ok is None:
            ok = (p.all_valid and not p.repeats_key and p.batch_id not in barred
                  and not overlaps.get(p.batch_id, set()) & stored)
        if ok:
            stored.add(p.batch_id)
        decisions[p.batch_id] = ok
    return decisions


def plan_appends(raw: dict[str, DataFrame], known: dict[tuple[str, int], bool],
                 stored: dict[str, DataFrame]) -> list[tuple[int, str, int, bool]]:
    """(batch_id, table_name, rows_in, accepted) for every portion, in apply order.

    `stored` has, for tables with any, the keys and batch_id of rows that earlier
    runs appended; `known` has what those runs decided.
    """
    facts, decided = portion_facts(raw), {}
    for name in APPEND_ORDER:  # the catalogue comes first
        columns = [*S.SPECS[name].key, "batch_id"]
        keys = raw[name].select(*columns)
        if name in stored:
            keys = keys.unionByName(stored[name].select(*columns))
        before = {batch: ok for (table, batch), ok in known.items() if table == name}
        if name == S.MODELS:
            catalogue, barred = keys, set()
            in_store = {batch for batch, ok in before.items() if ok}
        else:
            accepted = {batch for batch, ok in decided[S.MODELS].items() if ok}
            barred = batches_with_unknown_models(raw[name], catalogue, in_store, accepted)
        decided[name] = decide([p for p in facts if p.table == name],
                               key_overlaps(keys, S.SPECS[name]), before, barred)
    order = sorted(facts, key=lambda p: (p.batch_id, APPEND_ORDER.index(p.table)))
    return [(p.batch_id, p.table, p.rows_in, decided[p.table][p.batch_id]) for p in order]


def accepted_rows(spark: SparkSession, raw: DataFrame, spec: S.TableSpec,
                  accepted_batches: list[int]) -> DataFrame:
    """Rows of the accepted portions of one table, dates parsed."""
    batches = spark.createDataFrame([(b,) for b in accepted_batches], "batch_id bigint")
    cols = [parse_iso_date(c).alias(c) if c == spec.date_column else F.col(c)
            for c in spec.business_columns]
    return raw.join(F.broadcast(batches), "batch_id", "left_semi").select(
        *cols, "batch_id", "loaded_at")


def append_columns(df: DataFrame, columns: list[str],
                   default_currency: str = settings.DEFAULT_CURRENCY,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Bind chosen price columns by name; an unchosen currency takes its default.

    The columns in `keep` follow unchanged.
    Fails when a chosen column is missing from the input.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in the input: {', '.join(missing)}")
    order = ["model_id", "input_cost_per_1m", "output_cost_per_1m", "currency",
             "effective_date", "source_url"]
    cols = []
    for c in order:
        if c in columns:
            cols.append(F.col(c))
        elif c == "currency":
            cols.append(F.lit(default_currency).alias("currency"))
        else:
            cols.append(F.lit(None).cast(S.PRICE_POINTS_SCHEMA[c].dataType).alias(c))
    return df.select(*cols, *keep)
