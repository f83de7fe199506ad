"""Joins against lookup tables whose size is checked before broadcasting.

A lookup side is broadcast only when a count shows it holds at most
`settings.BROADCAST_ROW_LIMIT` rows. Beyond that the join is a shuffle join,
where adaptive execution can still switch strategy at run time and split a
skewed key (such as a flagship model holding a large share of all scores).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens import settings

# Words of 64 bits in which a large set of keys marks its hashes. At most so many
# small rows are broadcast, however many keys there are.
KEY_WORDS = 1 << 20


def bounded_rows(df: DataFrame, limit: int) -> bool:
    """True when df has at most `limit` rows; reads no more than limit + 1 of them."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """df marked for broadcast when its row count is within the limit."""
    limit = settings.BROADCAST_ROW_LIMIT if limit is None else limit
    return F.broadcast(df) if bounded_rows(df, limit) else df


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner",
                limit: int | None = None) -> DataFrame:
    """big joined to a lookup table, broadcasting the lookup side when it is small."""
    return big.join(maybe_broadcast(lookup, limit), on, how)


def join_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str], text: Column, how: str) -> DataFrame:
    """The rows whose key is in `keys` ("left_semi"), or all others ("left_anti").

    `text` is the key as text, on both sides. Many keys first mark their hashes in words
    of bits. Only rows whose hash is marked are then shuffled and compared with the keys.
    """
    if bounded_rows(keys, settings.BROADCAST_ROW_LIMIT):
        return rows.join(F.broadcast(keys), list(on), how)
    hashed = F.xxhash64(text)
    word = F.pmod(hashed, F.lit(KEY_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(hashed, 58).cast("int"))
    words = F.broadcast(keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    marked = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0)
    compared = rows.join(words, marked, "left_semi").join(keys, list(on), how)
    return compared if how == "left_semi" else rows.join(words, marked, "left_anti").unionByName(compared)
