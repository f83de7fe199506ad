"""Hard negatives: vectors of other labels that lie nearly as close as an anchor's own.

The vectors are packed into an R-tree by sorting and tiling: tiles of neighbouring
rows, cut into leaves with a bounding box each. A box bounds every inner product
with a query from above and below, coordinate by coordinate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components are compared as whole steps of 1 / SCALE, so that scores are exact.
SCALE = 256
#: The nearest rows of an anchor's label are its positives.
POSITIVES = 5
#: Negatives for each positive, and their score's range in percent of the positive's.
NEGATIVES = 3
WINDOW = (50, 95)
#: Rows in a tile (a task may make smaller ones), in a leaf and in a block of queries.
TILE, LEAF, BLOCK = 10_000, 512, 500
#: Slabs along the first coordinate, at most.
SLABS = 64
#: Tiles are dealt to so many lanes at most, and each block of queries visits every lane.
LANES = 1024

_TILE = ("tile long, dims int, ids binary, labels binary, asks binary, vectors binary, "
         "starts binary, low binary, high binary")
_QUERY = "anchor long, label long, vector binary, windows array<struct<rank:int,low:double,high:double>>"


def _packed(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> list[np.ndarray]:
    """`rows` cut into leaves: sorted along one coordinate, cut into slabs, each slab
    sorted along the next one, and so on."""
    leaves = -(-len(rows) // LEAF)
    if leaves < 2 or axis == vectors.shape[1]:
        return [rows[at:at + LEAF] for at in range(0, len(rows), LEAF)]
    slabs = int(np.ceil(leaves ** (1 / (vectors.shape[1] - axis)) - 1e-9))
    step = -(-leaves // slabs) * LEAF
    order = rows[np.argsort(vectors[rows, axis], kind="stable")]
    return [leaf for at in range(0, len(order), step)
            for leaf in _packed(vectors, order[at:at + step], axis + 1)]


def _as_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with its leaves and their boxes for each batch of neighbouring vectors."""
    for batch in batches:
        if not len(batch):
            continue
        ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label"))
        rows = batch["vector"].to_pylist()
        vectors = np.zeros((len(rows), max(1, *map(len, rows))))
        for k, row in enumerate(rows):
            vectors[k, :len(row)] = row
        vectors = np.floor(vectors * SCALE)
        # Most leaves then have one label.
        leaves = [leaf for label in np.unique(labels)
                  for leaf in _packed(vectors, np.flatnonzero(labels == label))]
        order = np.concatenate(leaves)
        starts = np.cumsum([0, *map(len, leaves[:-1])])
        asks = batch["asks"].to_numpy(zero_copy_only=False)[order]
        vectors = vectors[order]
        yield pa.RecordBatch.from_pylist([{
            "tile": int(ids[0]), "dims": vectors.shape[1], "ids": ids[order].tobytes(),
            "labels": labels[order].tobytes(), "asks": asks.tobytes(), "vectors": vectors.tobytes(),
            "starts": starts.astype(np.int64).tobytes(),
            "low": np.minimum.reduceat(vectors, starts).tobytes(),
            "high": np.maximum.reduceat(vectors, starts).tobytes()}],
            pa.schema([("tile", pa.int64()), ("dims", pa.int32())]
                      + [(part.split()[0], pa.binary()) for part in _TILE.split(", ")[2:]]))


@dataclass
class _Tile:
    ids: np.ndarray
    labels: np.ndarray
    asks: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Tile:
        numbers = lambda c: np.frombuffer(row[c]).reshape(-1, row["dims"])
        return cls(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64),
                   np.frombuffer(row["asks"], bool), numbers("vectors"),
                   np.frombuffer(row["starts"], np.int64), numbers("low"), numbers("high"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products; a shorter side counts as if zeros followed."""
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _search(tile: _Tile, queries: list[dict], same: bool, most: int
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, id, score): for each window of each query the tile's best rows in it.

    Windows are numbered through all queries. Only rows of the query's label
    count, or else only those of others, never the query's own id. Each query
    takes the boxes in the order of their upper bounds. It skips boxes outside a
    window, and stops at one strictly below the window's last place so far.
    """
    owner = np.repeat(np.arange(len(queries)), [len(q["windows"]) for q in queries])
    floor = np.array([w["low"] for q in queries for w in q["windows"]], float)
    ceiling = np.array([w["high"] for q in queries for w in q["windows"]], float)
    anchors, labels = (np.array([q[c] for q in queries], np.int64) for c in ("anchor", "label"))
    parts = [np.frombuffer(q["vector"]) for q in queries]
    vectors = np.zeros((len(parts), max(map(len, parts))))
    for k, part in enumerate(parts):
        vectors[k, :len(part)] = part

    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    upper = _products(up, tile.high) + _products(down, tile.low)
    lower = _products(up, tile.low) + _products(down, tile.high)
    first, last = (f.reduceat(tile.labels, tile.starts) for f in (np.minimum, np.maximum))
    inside = (first <= labels[:, None]) & (labels[:, None] <= last)
    upper[~inside if same else inside & (first == last)] = -np.inf

    order = np.argsort(-upper, axis=1, kind="stable")
    ends = np.append(tile.starts[1:], len(tile.ids))
    best = np.full((len(owner), most), -np.inf)
    found = []
    for turn in range(order.shape[1]):
        box = order[owner, turn]
        bound = upper[owner, box]
        live = np.flatnonzero((bound >= floor) & (bound > -np.inf))
        if not len(live):
            break
        live = live[lower[owner[live], box[live]] <= ceiling[live]]
        for k in np.unique(box[live]):
            windows, part = live[box[live] == k], slice(tile.starts[k], ends[k])
            asking, at = np.unique(owner[windows], return_inverse=True)
            scores = _products(vectors[asking], tile.vectors[part])
            fits = ((tile.labels[part] == labels[asking, None]) == same) \
                & (tile.ids[part] != anchors[asking, None])
            scores = np.where(fits, scores, -np.inf)[at]
            scores[(scores < floor[windows, None]) | (scores > ceiling[windows, None])] = -np.inf
            hit, row = np.nonzero(scores > -np.inf)
            found.append((windows[hit], tile.ids[part][row], scores[hit, row]))
            best[windows] = np.sort(np.concatenate([best[windows], scores], 1), 1)[:, -most:]
            floor[windows] = np.maximum(floor[windows], best[windows, 0])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    window, ids, scores = (np.concatenate(c) for c in zip(*found, strict=True))
    kept = np.flatnonzero(scores >= floor[window])
    kept = kept[np.lexsort((ids[kept], -scores[kept], window[kept]))]
    place = np.arange(len(kept)) - np.searchsorted(window[kept], window[kept])
    kept = kept[place < most]
    return window[kept], ids[kept], scores[kept]


def _own_queries(most: int):
    """Each asking row of a tile as a query. What its tile holds bounds the last place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in map(_Tile.of, batch.to_pylist()):
                at = np.flatnonzero(tile.asks)
                for some in (at[k:k + BLOCK] for k in range(0, len(at), BLOCK)):
                    queries = [{"anchor": int(tile.ids[k]), "label": int(tile.labels[k]),
                                "vector": tile.vectors[k].tobytes(),
                                "windows": [{"rank": 0, "low": -np.inf, "high": np.inf}]}
                               for k in some]
                    window, _, scores = _search(tile, queries, True, most)
                    for k in np.flatnonzero(np.bincount(window, minlength=len(some)) == most):
                        queries[k]["windows"][0]["low"] = float(scores[window == k].min())
                    yield pa.RecordBatch.from_pylist(queries, pa.schema(
                        [("anchor", pa.int64()), ("label", pa.int64()), ("vector", pa.binary()),
                         ("windows", pa.list_(pa.struct([("rank", pa.int32()), ("low", pa.float64()),
                                                         ("high", pa.float64())])))]))
    return run


def _best(index: DataFrame, queries: DataFrame, tiles: int, same: bool, most: int) -> DataFrame:
    """(anchor, rank, id, score, place) of the best `most` rows in each window of `queries`."""
    lanes = max(1, min(LANES, tiles))
    blocks = 1 + queries.count() // BLOCK
    asked = (queries.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("anchor", "label", "vector", "windows")).alias("queries"))
             .select("queries", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")))
    dealt = index.withColumn("lane", F.pmod(F.xxhash64("tile"), F.lit(lanes)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ranks = [(q["anchor"], w["rank"]) for q in row["queries"] for w in q["windows"]]
                window, ids, scores = _search(_Tile.of(row), row["queries"], same, most)
                anchor, rank = np.array(ranks, np.int64).reshape(-1, 2)[window].T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(rank.astype(np.int32)), pa.array(ids),
                     pa.array(scores.astype(np.int64))], ["anchor", "rank", "id", "score"])

    found = (dealt.repartition(lanes, "lane").join(asked.repartition(lanes, "lane"), "lane")
             .drop("lane").mapInArrow(run, "anchor long, rank int, id long, score long"))
    order = Window.partitionBy("anchor", "rank").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)


def index_of(rows: DataFrame) -> tuple[DataFrame, int]:
    """Tiles of `rows` (id, label, vector, asks), and how many there are.

    Rows are sorted by label, slab of the first coordinate and second coordinate,
    and last by id, so that a vector with many copies still fills several tiles.
    """
    first, second = (F.coalesce(F.get("vector", F.lit(k)), F.lit(0.0)) for k in (0, 1))
    cuts, n = rows.agg(
        F.percentile_approx(first, [k / SLABS for k in range(1, SLABS)]), F.count("*")).first()
    slab = F.size(F.filter(F.array(*map(F.lit, cuts or [0.0])), lambda cut: cut < first))
    keys = [F.col("label"), slab, second, F.col("id")]
    index = (rows.repartitionByRange(1 + n // TILE, *keys).sortWithinPartitions(*keys)
             .mapInArrow(_as_tiles, _TILE).checkpoint())
    return index, index.count()


def hard_negatives(rows: DataFrame, asks: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which `asks` is true. A score is the inner product of
    two vectors in whole steps of 1 / SCALE; it must stay below 2 ** 53. The
    POSITIVES best other rows of an anchor's label are its positives. For each of
    them, the NEGATIVES best rows of other labels follow whose score lies within
    WINDOW percent of the positive's. Ties go to the smaller id.

    The result is exact: boxes are skipped only if they can't hold a row that
    counts. Rows with a null id, label, vector or component, or one that isn't
    finite, take no part. Of rows that repeat an id, the least by label and vector
    counts. Shorter vectors are filled up with zeros. An anchor without positives
    or negatives has no rows. Other columns are not read.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = (rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
                         & vector.isNotNull()).filter(sound)
             .select(F.col(id_col).cast("long").alias("id"), F.struct(
                 F.xxhash64(label_col).alias("label"), vector.alias("vector"),
                 F.coalesce(asks, F.lit(False)).alias("asks")).alias("row"))
             .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    index, tiles = index_of(known)
    queries = index.mapInArrow(_own_queries(POSITIVES), _QUERY).checkpoint()
    # Below a score of 0 the window is empty.
    positives = (_best(index, queries, tiles, True, POSITIVES).filter("score >= 0")
                 .select("anchor", F.col("place").alias("rank"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score")).checkpoint())
    low, high = (F.lit(p) * F.col("positive_score") / 100.0 for p in WINDOW)
    windows = positives.groupBy("anchor").agg(F.collect_list(F.struct(
        "rank", low.alias("low"), high.alias("high"))).alias("windows"))
    asked = queries.drop("windows").join(windows, "anchor").checkpoint()
    negatives = _best(index, asked, tiles, False, NEGATIVES)
    return negatives.join(positives, ["anchor", "rank"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
