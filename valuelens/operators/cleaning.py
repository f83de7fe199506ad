"""Split raw landings into clean current rows and classified rejects.

Rules, applied in order to every landing row:

1. invalid: a business column is null, the date is not a real YYYY-MM-DD
   date, a range rule fails or the suite is not one of the four.
2. duplicate: valid rows equal in every business column form one version,
   represented by its copy with the latest loaded_at, then batch_id; the
   other copies are duplicates.
3. superseded / conflict: per natural key the version loaded last is
   current; older versions are superseded, and when several differing
   versions share the latest load time all of them are in conflict.
4. orphan: a current score or price whose model_id is no kept model.
5. kept: everything else, forming the clean tables.

All valid rows of a model meet in one shuffle, and everything above is decided there.
A model with very many rows is spread over several tasks by its keys, and identical
copies of its rows are counted before they are shuffled, so no model, and no group of
identical copies, lands in one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens import schema as S
from valuelens import settings
from valuelens.functions import is_iso_date, key_text, parse_iso_date
from valuelens.operators.lookup import bounded_rows

KEPT = "kept"
INVALID = "invalid"
DUPLICATE = "duplicate"
SUPERSEDED = "superseded"
CONFLICT = "conflict"
ORPHAN = "orphan"
OUTCOMES = (KEPT, INVALID, DUPLICATE, SUPERSEDED, CONFLICT, ORPHAN)

# Largest number of copies one output task writes for a single group of
# identical rows; bigger groups are split into chunks spread over tasks.
COPY_CHUNK = 1 << 16

# Landing rows that one task decides. A model with more is spread over several tasks.
TASK_ROWS = 1_000_000


def row_rules(spec: S.TableSpec) -> Column:
    """True for a row that passes every row rule of its table."""
    conds = [F.col(c).isNotNull() for c in spec.business_columns]
    conds.append(is_iso_date(spec.date_column))
    for column, lo, hi, lo_exclusive in spec.ranges:
        c = F.col(column)
        conds.append(~F.isnan(c.cast("double")))
        if lo is not None:
            conds.append(c > F.lit(lo) if lo_exclusive else c >= F.lit(lo))
        if hi is not None:
            conds.append(c <= F.lit(hi))
    for column, allowed in spec.domains:
        conds.append(F.col(column).isin(list(allowed)))
    # A null anywhere makes the whole conjunction null; treat it as failing.
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def decided_rows(raw: DataFrame, spec: S.TableSpec,
                 kept_model_ids: DataFrame | None = None) -> DataFrame:
    """Every valid landing row with its `outcome`, and the number of `more` copies of it.

    Those are identical in the load columns too. They stand for duplicates.
    """
    if spec.references_models and kept_model_ids is None:
        raise ValueError(f"{spec.name} needs the kept model ids to find orphans")
    spark, columns = raw.sparkSession, [f.name for f in spec.schema.fields]
    valid = lambda df: df.where(row_rules(spec)).select(*_unsigned_zeros(spec))

    per_model = raw.groupBy("model_id").agg(F.count(F.lit(1)).alias("n"))
    crowded = F.col("model_id").isNotNull() & (F.col("n") > TASK_ROWS)
    size = per_model.agg(F.sum("n").alias("rows"), F.collect_list(
        F.when(crowded, F.struct("model_id", F.ceil(F.col("n") / TASK_ROWS).alias("parts")))).alias("crowded")).first()
    together, spread, none = ["model_id"], None, F.lit(0).cast("bigint")
    if size["crowded"]:
        together = ["model_id", "_part"]
        spread = F.broadcast(spark.createDataFrame(size["crowded"], "model_id string, _parts bigint"))
        # Told apart by the id first, so that each row is checked against the rules once.
        big = F.coalesce(F.col("model_id").isin([r["model_id"] for r in size["crowded"]]), F.lit(False))
        copies = (valid(raw.where(big)).join(spread, "model_id").groupBy(*columns, "_parts")
                  .agg((F.count(F.lit(1)) - 1).alias("more"))
                  .withColumn("_part", F.pmod(F.xxhash64(*spec.key), "_parts")).drop("_parts"))
        rows = valid(raw.where(~big)).select("*", none.alias("more"), none.alias("_part")).unionByName(copies)
    else:
        rows = valid(raw).withColumn("more", none)
    tasks = math.ceil((size["rows"] or 0) / TASK_ROWS)
    many = [tasks] if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    rows = rows.repartition(*many, *together)

    # All windows share the partitions and the order of the first one.
    key = [*together, *[c for c in spec.key if c != "model_id"]]
    version = Window.partitionBy(*key, *spec.value_columns).orderBy(F.desc("loaded_at"), F.desc("batch_id"))
    same_key = Window.partitionBy(*key)
    rows = (rows.withColumn("_first", F.row_number().over(version) == 1)
            .withColumn("_latest", F.col("loaded_at") == F.max("loaded_at").over(same_key))
            .withColumn("_current", F.count(F.when(F.col("_first") & F.col("_latest"), 1)).over(same_key)))
    kept = F.lit(KEPT)
    if spec.references_models:
        known = kept_model_ids.select("model_id")
        if bounded_rows(known, settings.BROADCAST_ROW_LIMIT):
            rows = rows.join(F.broadcast(known.withColumn("_known", F.lit(True))), "model_id", "left")
        else:
            if spread is not None:  # an id goes to each task that has rows of its model
                parts = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_parts", F.lit(1)) - 1)
                known = known.join(spread, "model_id", "left").select("model_id", F.explode(parts).alias("_part"))
            rows = rows.join(known.withColumn("_known", F.lit(True)), together, "left")
        kept = F.when(F.col("_known"), KEPT).otherwise(ORPHAN)
    outcome = (F.when(~F.col("_first"), DUPLICATE).when(~F.col("_latest"), SUPERSEDED)
               .when(F.col("_current") > 1, CONFLICT).otherwise(kept))
    return rows.select(*columns, outcome.alias("outcome"), "more")


def _unsigned_zeros(spec: S.TableSpec) -> list[Column]:
    """The landing columns, with 0.0 for -0.0, which equals it."""
    return [(F.col(f.name) + F.lit(0.0)).alias(f.name) if f.dataType.typeName() == "double"
            else F.col(f.name) for f in spec.schema.fields]


def clean_rows(decided: DataFrame, spec: S.TableSpec) -> DataFrame:
    """The clean table: kept rows with the date parsed and their load columns."""
    return decided.where(F.col("outcome") == KEPT).select(*[
        parse_iso_date(f.name).alias(f.name) if f.name == spec.date_column else F.col(f.name)
        for f in spec.schema.fields])


def expand_copies(groups: DataFrame, n: str = "n") -> DataFrame:
    """One row per counted copy, splitting big groups into chunks over many tasks."""
    small = groups.where(F.col(n) <= COPY_CHUNK)
    big = groups.where(F.col(n) > COPY_CHUNK)
    small = small.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(n).cast("int"))))
    chunk_count = F.floor((F.col(n) - 1) / COPY_CHUNK)
    big = (big.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), chunk_count)))
           .repartition("_chunk")
           .withColumn("_m", F.least(F.col(n) - F.col("_chunk") * COPY_CHUNK, F.lit(COPY_CHUNK)))
           .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_m").cast("int"))))
           .drop("_chunk", "_m"))
    return small.unionByName(big).drop("_copy", n)


def quarantine(raw: DataFrame, decided: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Rejected landing rows, one per input row, with table, outcome and the full row."""
    all_cols = [f.name for f in spec.schema.fields]
    invalid = raw.where(~row_rules(spec)).select(*_unsigned_zeros(spec), F.lit(INVALID).alias("outcome"))
    rejected = decided.where(F.col("outcome") != KEPT).drop("more")
    copies = expand_copies(decided.where(F.col("more") > 0).withColumn("outcome", F.lit(DUPLICATE)), "more")
    rows = invalid.unionByName(rejected).unionByName(copies)
    return rows.select(
        F.lit(spec.name).alias("table_name"),
        F.col("outcome"),
        key_text(spec.key).alias("row_key"),
        F.col("model_id"),
        F.col("batch_id"),
        F.col("loaded_at"),
        F.to_json(F.struct(*all_cols), {"ignoreNullFields": "false"}).alias("original"),
    )


def outcome_counts(quarantined: DataFrame, clean_counts: DataFrame) -> DataFrame:
    """(table_name, outcome, rows) for every outcome occurring, kept rows included."""
    rejected = quarantined.groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))
    kept = clean_counts.where(F.col("rows") > 0).select(
        "table_name", F.lit(KEPT).alias("outcome"), "rows")
    return rejected.unionByName(kept)
