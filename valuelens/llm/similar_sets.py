"""Links between similar sets inside groups of candidates, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group of more sets than this is cut into blocks; a task compares two blocks.
BLOCK = 1500


def _as_one_width(maps: list[bytes]) -> np.ndarray:
    """The bitmaps as rows of words, wider ones folded to the narrowest."""
    width = min(map(len, maps)) // 8
    out = np.empty((len(maps), width), np.uint64)
    for k, m in enumerate(maps):
        out[k] = np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, width), axis=0)
    return out


def _close(sizes: np.ndarray, size: int, common: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (sizes + size - common)


def spanning_links(sizes: np.ndarray, maps: list[bytes], items: list[bytes] | None,
                   percent: int) -> Iterator[tuple[int, int]]:
    """Links (i, j) that connect whatever similar pairs connect, without listing all pairs.

    Walks from set to set. Each set is compared with those not reached yet:
    sizes and bit counts bound the overlap from above, and what passes is
    intersected exactly. Without `items`, the bound alone decides, so that no
    similar pair is parted but some others may be joined.
    """
    bits = _as_one_width(maps)
    rest = np.argsort(sizes, kind="stable")
    while len(rest) > 1:
        walk, rest = [rest[0]], rest[1:]
        root = walk[0]
        while walk and len(rest):
            at = walk.pop()
            size = int(sizes[at])
            # `rest` is sorted by size: only a band of it can be similar enough
            lo = np.searchsorted(sizes[rest], percent * size / 100, "left")
            hi = np.searchsorted(sizes[rest], 100 * size / percent, "right")
            band = rest[lo:hi]
            apart = np.bitwise_count(bits[band] ^ bits[at]).sum(axis=1, dtype=np.int64)
            near = _close(sizes[band], size, (sizes[band] + size - apart) // 2, percent)
            if items is not None and near.any():
                own = np.frombuffer(items[at], np.uint64)
                hits = np.flatnonzero(near)
                common = np.array([_overlap(own, np.frombuffer(items[k], np.uint64))
                                   for k in band[hits]])
                near[hits] = _close(sizes[band[hits]], size, common, percent)
            found = band[near]
            if len(found):
                walk.extend(found)
                rest = np.concatenate([rest[:lo], band[~near], rest[hi:]])
                yield from ((root, k) for k in found)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of common elements of two sorted arrays of distinct values."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


def links_in_groups(members: DataFrame, sets: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Links (a, b) between similar sets of the same group.

    `members` has g (group) and id. `sets` has, once for each id, n (size), bits,
    and items (sorted 64-bit values as bytes) if `exact`. A group larger than
    BLOCK is cut into blocks by id hash, and each pair of blocks is a tile of its
    own, so no task holds a whole hot group. Links of a tile form trees, so there
    are fewer than its rows.
    """
    sizes = members.groupBy("g").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(7)), blocks).cast("int")
    tiles = (members.join(sizes, "g")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("id", "g", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"))
             .join(sets.select("id", "n", "bits", *["items"] * exact), "id"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        found = list(spanning_links(table["n"].to_numpy().astype(np.int64),
                                    table["bits"].to_pylist(),
                                    table["items"].to_pylist() if exact else None, percent))
        a, b = (np.array(found, np.int64).reshape(-1, 2).T)
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return tiles.groupBy("g", "i", "j").applyInArrow(compare, "a long, b long")
