"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import mixing, tables

#: Most bytes of text in a shard.
SHARD_BYTES = 1 << 26
#: The histogram of hash prefixes has so many bits more than an even split would need.
SPARE_BITS = 6
_BITS = 62


def _shift(key: Column, by: Column | int) -> Column:
    """The key without its last bits."""
    return F.call_function("shiftrightunsigned", key, F.lit(by) if isinstance(by, int) else by)


def directory(sizes: DataFrame, limit: int, start: int, bits: int) -> DataFrame:
    """(leaf, depth) for each prefix of `bits` bits in `sizes` (leaf, bytes, rows).

    All buckets begin at depth `start`. One over the limit splits on another bit,
    others stay whole. So a leaf's bucket is its shortest prefix that fits; the
    depth is null if even the leaf itself is too large and has several rows.
    """
    levels = (sizes.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(bits))))
              .withColumn("bucket", _shift(F.col("leaf"), F.lit(bits) - F.col("depth"))))
    fits = (levels.groupBy("depth", "bucket")
            .agg(F.sum("bytes").alias("total"), F.sum("rows").alias("n"))
            .filter((F.col("total") <= limit) | (F.col("n") == 1)).select("depth", "bucket"))
    return (levels.join(fits.withColumn("fits", F.col("depth")), ["depth", "bucket"], "left")
            .groupBy("leaf").agg(F.min("fits").alias("depth")))


def assign(rows: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, bytes, shard, depth) for each row of `rows` (doc_id, text).

    A shard is named by its hash prefix in binary, after the letter s. Its texts
    have at most `limit` bytes together, but for a text that exceeds it alone,
    and for rows that repeat an id with more bytes than that: rows of the same id
    are never parted. Null texts have no bytes; null ids hash alike.
    """
    keyed = rows.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        _shift(F.xxhash64("doc_id"), 64 - _BITS).alias("key"))
    total = keyed.agg(F.sum("bytes")).first()[0] or 0
    start = max(0, math.floor(math.log2(max(1, total / limit))))
    bits = min(_BITS, start + SPARE_BITS)
    leaf = _shift(F.col("key"), _BITS - bits)
    sized = lambda part, by: part.groupBy(by.alias("leaf")).agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
    coarse = directory(sized(keyed, leaf), limit, start, bits).checkpoint()
    placed = keyed.withColumn("leaf", leaf).join(coarse, "leaf")
    # The few leaves that hold several very long texts split on the remaining bits.
    deep = placed.filter("depth is null")
    fine = directory(sized(deep, F.col("key")), limit, bits + 1, _BITS) \
        .select(F.col("leaf").alias("key"), F.coalesce("depth", F.lit(_BITS)).alias("deeper"))
    done = placed.filter("depth is not null").unionByName(
        deep.join(fine, "key").withColumn("depth", F.col("deeper")).drop("deeper"))
    bucket = _shift(F.col("key"), F.lit(_BITS) - F.col("depth"))
    name = F.when(F.col("depth") == 0, "s").otherwise(
        F.concat(F.lit("s"), F.lpad(F.bin(bucket), F.col("depth"), F.lit("0"))))
    return done.select("doc_id", "bytes", name.alias("shard"), "depth")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document: doc_id, bytes, shard, depth."""
    return assign(tables.read(spark, folder, "documents"))


def sharded(docs: DataFrame, limit: int = SHARD_BYTES,
            weights: dict[str, float] | None = None, slot: str | None = None) -> DataFrame:
    """The rows of `docs` with their shard, each shard's rows together in the order of the mix.

    `slot` names the column in which `mixing.mixed` left that order, and is dropped.
    Without it, the mix is worked out here from `weights`. An own column `shard` is replaced.
    """
    shards = assign(docs, limit).select(F.col("doc_id").alias("__sharded"), "shard").distinct()
    if slot is None:
        own = mixing.slotted(docs.drop("shard"), weights)
    else:
        own = docs.select(F.col(slot).alias("slot"), "doc_id", F.struct(
            *[c for c in docs.columns if c not in ("shard", slot)]).alias("row"))
    return (own.join(shards, own["doc_id"].eqNullSafe(shards["__sharded"]))
            .repartition("shard").sortWithinPartitions("shard", "slot", "doc_id")
            .select("row.*", "shard"))
