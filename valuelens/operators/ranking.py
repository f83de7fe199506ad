"""Exact ranks, average ranks, order statistics and top-k without one-task windows.

A window with no partition key sorts the whole input in a single task, so a
global rank is built differently here:

1. Count rows per distinct value (and group); map-side combine folds a value
   held by a third of all rows into one row per task.
2. Partition the distinct values by range, so that each partition is a bucket
   of neighbouring values.
3. Rank within (group, bucket) with a window, and add the number of rows in
   earlier buckets of the group, taken from per-bucket totals.

Equal values always share a bucket, so the result is exact although Spark
finds the ranges from a sample. The plan is the same for any number of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuelens.operators.lookup import join_lookup

#: Rows, or distinct values, that one task sorts for an exact rank.
ROWS_PER_BUCKET = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """df computed once and written to the shared checkpoint folder.

    An exact rank reads its input several times (cut points, bucket totals,
    the final join); without this, an aggregation over a large table upstream
    would run once per read. The written copy also outlives a lost executor.
    """
    return df.checkpoint(eager=True)


def _bucket_count(df: DataFrame) -> int:
    """Buckets of about ROWS_PER_BUCKET rows, whatever the number of shuffle partitions."""
    return max(1, math.ceil(df.count() / ROWS_PER_BUCKET))


def _in_buckets(counts: DataFrame, order: Column, buckets: int) -> DataFrame:
    """`counts` with a `_bucket` that grows along `order`.

    The ranges may differ when Spark works them out again, so the rows are
    written once with their buckets.
    """
    if buckets == 1:
        return counts.withColumn("_bucket", F.lit(0))
    ranged = counts.repartitionByRange(buckets, order)
    return materialize(ranged.withColumn("_bucket", F.spark_partition_id()))


def ordered_counts(df: DataFrame, value: str, by: Sequence[str] = (), descending: bool = False,
                   buckets: int | None = None) -> DataFrame:
    """Distinct values per group with `_n` rows each and `_before` rows ahead of them.

    The order is ascending or descending with nulls last, so the null row of
    a group has every non-null row of the group ahead of it.
    """
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    if buckets is None:
        # Few rows have few distinct values, which then need no count of their own.
        buckets = 1 if _bucket_count(df) == 1 else _bucket_count(counts)
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    counts = _in_buckets(counts, order, buckets)

    totals = counts.groupBy(*by, "_bucket").agg(F.sum("_n").alias("_tot"))
    ahead = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket",
                            F.coalesce(F.sum("_tot").over(ahead), F.lit(0)).alias("_off"))

    inside = (Window.partitionBy(*by, "_bucket").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = counts.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    # Without groups there is one offset for each bucket.
    joined = join_lookup(local, offsets, [*by, "_bucket"], limit=None if by else buckets)
    return joined.select(*by, value, "_n", (F.col("_off") + F.col("_local")).alias("_before"))


def _attach(df: DataFrame, ranks: DataFrame, value: str, by: Sequence[str],
            out: Column, name: str) -> DataFrame:
    r = ranks.select(*[F.col(c).alias(f"_k_{c}") for c in by],
                     F.col(value).alias("_k_value"), out.alias(name))
    cond = [df[c] == r[f"_k_{c}"] for c in by] + [df[value].eqNullSafe(r["_k_value"])]
    return df.join(r, cond, "left").drop(*[f"_k_{c}" for c in by], "_k_value")


def rank_desc(df: DataFrame, value: str, name: str, by: Sequence[str] = (),
              once: bool = True) -> DataFrame:
    """Rank with gaps, highest first, within groups; nulls share the rank after all non-nulls.

    With `once`, the input is materialised first; pass False when it already is.
    """
    df = materialize(df) if once else df
    ranks = ordered_counts(df, value, by, descending=True)
    return _attach(df, ranks, value, by, (F.col("_before") + 1).cast("bigint"), name)


def average_rank(df: DataFrame, value: str, name: str, by: Sequence[str] = (),
                 once: bool = True) -> DataFrame:
    """Ascending rank where ties share the mean of their positions; null stays null.

    With `once`, the input is materialised first; pass False when it already is.
    """
    df = materialize(df) if once else df
    present = df.where(F.col(value).isNotNull())
    ranks = ordered_counts(present, value, by, descending=False)
    avg = (F.col("_before").cast("double") + (F.col("_n").cast("double") + F.lit(1.0)) / F.lit(2.0))
    return _attach(df, ranks, value, by, avg, name)


def order_statistics(df: DataFrame, value: str, probs: dict[str, float],
                     by: Sequence[str] = (), once: bool = True) -> DataFrame:
    """Linearly interpolated percentiles of the non-null values per group.

    For m sorted values the p-quantile sits at 0-based position (m - 1) * p,
    between the neighbouring order statistics. Output: the group columns,
    `m` and one column per entry of `probs`; groups without non-null values
    are absent.
    """
    by = list(by)
    df = materialize(df) if once else df
    present = df.where(F.col(value).isNotNull())
    ranks = ordered_counts(present, value, by, descending=False)
    if by:
        joined = ranks.join(ranks.groupBy(*by).agg(F.sum("_n").alias("m")), by, "inner")
    else:
        # One group: its size is a single number, passed to the tasks as a literal.
        total = ranks.agg(F.sum("_n")).first()[0]
        joined = ranks.withColumn("m", F.lit(int(total or 0)).cast("bigint"))

    covers = []
    aggs = []
    for name, p in probs.items():
        pos = (F.col("m") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        at_lo = (F.col("_before") <= lo) & (lo < F.col("_before") + F.col("_n"))
        at_hi = (F.col("_before") <= hi) & (hi < F.col("_before") + F.col("_n"))
        covers += [at_lo, at_hi]
        aggs += [F.max(F.when(at_lo, F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(at_hi, F.col(value))).alias(f"_{name}_hi"),
                 F.max(pos - lo).alias(f"_{name}_frac")]
    any_cover = covers[0]
    for c in covers[1:]:
        any_cover = any_cover | c
    picked = joined.where(any_cover).groupBy(*by).agg(F.max("m").alias("m"), *aggs)
    out = [*by, "m"]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        out.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*out)


def latest_by(df: DataFrame, key: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the columns of the row with the greatest `order` value.

    An aggregation, so a key holding a large share of the rows is combined
    map-side rather than sorted in one task. The order must be unique per key.
    """
    payload = F.struct(*[F.col(c) for c in [order, *columns] if c not in key])
    picked = df.groupBy(*key).agg(F.max_by(payload, F.col(order)).alias("_latest"))
    return picked.select(*key, *[F.col(f"_latest.{c}").alias(c)
                                 for c in [order, *columns] if c not in key])


def hash_buckets(df: DataFrame, key: Sequence[str], buckets: int) -> DataFrame:
    """df with the hash bucket `_hb` of its key."""
    return df.withColumn("_hb", F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(buckets)))


def rows_before(keyed: DataFrame) -> DataFrame:
    """(_hb, _off): for each hash bucket the number of rows in earlier ones."""
    totals = keyed.groupBy("_hb").agg(F.count(F.lit(1)).alias("_tot"))
    ahead = Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_hb", F.coalesce(F.sum("_tot").over(ahead), F.lit(0)).alias("_off"))


def dense_index(df: DataFrame, key: Sequence[str], name: str, buckets: int | None = None,
                together: Sequence[str] | None = None) -> DataFrame:
    """Number rows 1..n with no gaps, deterministic for a unique key.

    Rows are spread over hash buckets of the key, numbered within each bucket
    in key order, and shifted by the sizes of the earlier buckets, so the
    numbering does not depend on partitioning or input order. Rows with equal
    `together`, the first columns of the key, get consecutive numbers.
    """
    buckets = _bucket_count(df) if buckets is None else buckets
    keyed = hash_buckets(df, together or key, buckets)
    within = Window.partitionBy("_hb").orderBy(*[F.col(c).asc_nulls_first() for c in key])
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    return (join_lookup(numbered, rows_before(keyed), "_hb", limit=buckets)
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_hb", "_off", "_rn"))
