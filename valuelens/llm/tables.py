"""Small helpers the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of the bitmap in `thinned`.
ID_BITS = 1 << 25


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def scratch(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder that the session names in spark.checkpoint.dir."""
    return f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read back.

    Spark then knows its size. After checkpoint() it goes on from the estimates of the
    plan before, which a chain of joins multiplies without end.
    """
    path = scratch(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def thinned(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """`rows` without most of those whose id is not in `ids`, so that a join ships less.

    The ids' hashes are marked in a bitmap of ID_BITS bits, which is broadcast: 4 MB
    at most, whatever the number of ids. The more ids there are, the fewer rows go.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)) + 1
    marks = (ids.select(place.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("__bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("__marks")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10)
    return (rows.withColumn("__bucket", F.bitmap_bucket_number(place))
            .join(F.broadcast(marks), "__bucket")
            .filter(byte.cast("int").bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0)
            .select(*rows.columns))
