"""Near-duplicate texts by b-bit min-hashes: the lowest bits of each minimum, packed.

Bands of whole minima bring candidates together. Counting unequal bits of the packed
ones estimates a pair's similarity, and what passes is compared on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import shingles, tables
from valuelens.llm.components import connected_components
from valuelens.llm.tables import stored

#: Words in a shingle.
WIDTH = 4
#: Two texts are linked when they share at least this percentage of their shingles.
PERCENT = 80
#: A pair at the threshold shares no band with a probability below one in a million.
BANDS, ROWS = shingles.tune_bands(PERCENT / 100, 1e-6, 40)
MINIMA = BANDS * ROWS
#: Bits kept of each minimum. Different minima still agree in all of them by chance.
BITS = 2
_CHANCE = 2.0 ** -BITS
_WORDS = -(-MINIMA // 64)
#: A pair at the threshold has more unequal minima than this once in three million times:
#: five standard deviations over the expected number.
_UNEQUAL = (1 - PERCENT / 100) * (1 - _CHANCE)
MOST_UNEQUAL = int(MINIMA * _UNEQUAL + 5 * (MINIMA * _UNEQUAL * (1 - _UNEQUAL)) ** 0.5)
#: Texts in a block, and bytes of their sets. A task compares two blocks at most.
BLOCK, BLOCK_BYTES = 1000, 1 << 24
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TURNS = shingles.mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def _minima(items: np.ndarray) -> np.ndarray:
    low = np.full(MINIMA, np.iinfo(np.uint64).max)
    for at in range(0, len(items), 4096):  # so that long texts need little memory
        part = items[at:at + 4096, None] * _TURNS
        np.minimum(low, (part ^ (part >> np.uint64(31))).min(axis=0), out=low)
    return low


def _sketch(minima: np.ndarray) -> np.ndarray:
    """For each of the BITS lowest bits, that of all minima in _WORDS numbers."""
    # The products are odd or even with the items, so bits from higher up are taken.
    bits = shingles.mix(minima)[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None] & np.uint64(1)
    padded = np.zeros((BITS, 64 * _WORDS), np.uint8)
    padded[:, :MINIMA] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.int64).ravel()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            items = shingles.shingle_set(shingles.word_hashes(text or b""), WIDTH)
            if not len(items):
                rows.append((0, None, None, None, None))
                continue
            minima = _minima(items)
            keys = np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                keys = keys * _STEP + minima.reshape(BANDS, ROWS)[:, k]
            # Two sums over the set tell equal sets from others.
            marks = np.array([np.add.reduce(items), np.bitwise_xor.reduce(shingles.mix(items))])
            rows.append((len(items), *marks.view(np.int64).tolist(),
                         shingles.mix(keys).view(np.int64).tolist(), _sketch(minima).tolist()))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2
        yield pa.RecordBatch.from_arrays(
            [batch["id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["id", "n", "low", "high", "keys", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles.shingle_set(shingles.word_hashes(t), WIDTH).tobytes()
                for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "items"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose full sets are similar."""
    for batch in batches:
        passed = [_similar(*(np.frombuffer(batch[c][k].as_buffer(), np.uint64) for c in ("of_a", "of_b")))
                  for k in range(len(batch))]
        yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))


def unequal(a: Column, b: Column) -> Column:
    """Number of minima that differ in their kept bits."""
    apart = [reduce(lambda x, y: x.bitwiseOR(y), (
        F.get(a, F.lit(p * _WORDS + k)).bitwiseXOR(F.get(b, F.lit(p * _WORDS + k)))
        for p in range(BITS))) for k in range(_WORDS)]
    return sum((F.bit_count(x) for x in apart[1:]), F.bit_count(apart[0]))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    side = lambda c: sets.select(F.col("id").alias(c), F.col("items").alias(f"of_{c}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "of_a", "of_b")
    return stored(both.mapInArrow(_confirmed, "a long, b long"))


def _components(links: DataFrame) -> DataFrame:
    return stored(connected_components(links).withColumnRenamed("id", "of"))


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs whose ends are not in the same component yet."""
    a, b = (found.select(F.col("of").alias(c), F.col("component").alias(f"c{c}")) for c in "ab")
    return (pairs.join(a, "a", "left").join(b, "b", "left")
            .filter(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b"))


def _compare(rows: pa.Table) -> pa.Table:
    """Links between similar sets of different components, as few as connect them."""
    ids = rows["id"].to_numpy()
    group = np.unique(rows["c"].to_numpy(), return_inverse=True)[1]
    bits = np.array(rows["sketch"].to_pylist(), np.int64).view(np.uint64).reshape(-1, BITS, _WORDS)
    items = rows["items"]
    links = []
    for k in range(len(ids) - 1):
        others = k + 1 + np.flatnonzero(group[k + 1:] != group[k])
        apart = np.bitwise_count(np.bitwise_or.reduce(bits[others] ^ bits[k], axis=1)).sum(axis=1)
        for j in others[apart <= MOST_UNEQUAL]:
            if group[j] != group[k] and _similar(*(np.frombuffer(items[int(i)].as_buffer(), np.uint64)
                                                   for i in (k, j))):
                group[group == group[j]] = group[k]
                links.append((ids[k], ids[j]))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _left_over(members: DataFrame, found: DataFrame) -> DataFrame:
    """(key, id, c, settled) of the buckets in which some texts are still to be compared.

    All have been compared with the bucket's first text. Pairs of others are left, if
    their components differ. Of buckets with the same texts one is kept.
    """
    placed = (members.join(found.withColumnRenamed("of", "id"), "id", "left")
              .withColumn("c", F.coalesce("component", "id")).drop("component"))
    head = F.min(F.struct("id", "c"))["c"]
    rest = F.col("id") != F.col("first")
    open_ = stored(placed.groupBy("key")
             .agg(F.min(F.when(rest, F.col("c"))).alias("least"), head.alias("head"),
                  F.max(F.when(rest, F.col("c"))).alias("most"), F.count("*").alias("size"),
                  F.bit_xor(F.xxhash64("id")).alias("x"),
                  F.sum(F.shiftright(F.xxhash64("id", F.lit(1)), 20)).alias("y"))
             .filter("least <> most").groupBy("size", "x", "y")
             .agg(F.min(F.struct("key", "head")).alias("b")).select("b.*"))
    return placed.join(open_, "key").select("key", "id", "c", (F.col("c") == F.col("head")).alias("settled"))


def _remaining_links(left: DataFrame, sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the texts of each bucket, in tiles of two blocks.

    Texts of the first one's component are settled: they meet the others, but not
    each other. So a hot group that is mostly one component grows in proportion.
    """
    size = F.octet_length("items")
    rows = stored(left.join(sketches, "id").join(sets, "id"))
    count = lambda c: F.ceil(F.greatest(F.count_if(c) / BLOCK, F.coalesce(
        F.sum(F.when(c, size)), F.lit(0)) / BLOCK_BYTES)).cast("int")
    blocks = stored(rows.groupBy("key").agg(count(~F.col("settled")).alias("open"),
                                            count(F.col("settled")).alias("closed")))
    own = F.pmod(F.xxhash64("id", F.lit(5)), F.when(F.col("settled"), F.col("closed"))
                 .otherwise(F.col("open"))).cast("int")
    upto = lambda c: F.filter(F.sequence(F.lit(0), F.col(c)), lambda k: k < F.col(c))
    tile = lambda kind, i, j: F.struct(F.lit(kind).alias("kind"), i.alias("i"), j.alias("j"))
    me = F.col("own")
    tiles = F.when(F.col("settled"), F.transform(upto("open"), lambda k: tile(1, k, me))).otherwise(
        F.concat(F.transform(upto("open"), lambda k: tile(0, F.least(k, me), F.greatest(k, me))),
                 F.transform(upto("closed"), lambda k: tile(1, me, k))))
    return stored(rows.join(blocks, "key").withColumn("own", own).withColumn("tile", F.explode(tiles))
                  .select("id", "c", "sketch", "items", "key", "tile").groupBy("key", "tile")
                  .applyInArrow(_compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component) for each row of `docs`.

    The component is the least id that a chain of links reaches, the text's own
    included. Texts with equal sets are folded first. In each band's bucket all
    texts are compared with the first one, and then only those that are still in
    different components with each other. Every link is confirmed on full sets.

    A null text or one without words has no shingle and no links. A row with a null
    id keeps a null component. Rows that repeat an id are all returned, and their
    texts' groups become one. Ids are numbers. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures, "id long, n long, low long, high long, keys array<long>, sketch array<long>"))
    known = signed.filter("id is not null and n > 0")
    # Small sides are written first, so that Spark can split the joins' hot keys.
    firsts = stored(known.groupBy("n", "low", "high").agg(F.min("id").alias("a"), F.max("id").alias("z"))
                    .filter("a <> z").drop("z"))
    alike = stored(known.select("n", "low", "high", F.col("id").alias("b"))
                   .join(firsts, ["n", "low", "high"]).filter("a <> b").select("a", "b"))
    single = known.join(alike.select(F.col("b").alias("id")).distinct(), "id", "left_anti")
    postings = single.select("id", F.posexplode("keys").alias("band", "key")).select(
        "id", F.xxhash64("band", "key").alias("key"))
    buckets = stored(postings.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                     .filter("first <> last").drop("last"))
    members = stored(postings.join(buckets, "key"))
    sketches = single.select("id", "sketch")
    side = lambda c: sketches.select(F.col("id").alias(c), F.col("sketch").alias(f"of_{c}"))
    pairs = stored(members.filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
             .distinct().join(side("b"), "b").join(side("a"), "a")
             .withColumn("apart", unequal(F.col("of_a"), F.col("of_b")))
             .filter(F.col("apart") <= MOST_UNEQUAL).select("a", "b", "apart"))

    def sets_of(ids: DataFrame) -> DataFrame:
        ids = stored(ids.distinct())
        return stored(tables.thinned(texts.filter("text is not null"), ids).join(ids, "id")
                      .mapInArrow(_sets, "id long, items binary"))

    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    # Each text's closest candidate comes first. Most others are connected by then.
    closest = pairs.groupBy("b").agg(F.min(F.struct("apart", "a"))["a"].alias("a"))
    links = alike.unionByName(_links(closest, sets))
    links = links.unionByName(_links(_apart(pairs, _components(links)), sets))
    found = _components(links)
    left = stored(_left_over(members, found))
    links = links.unionByName(_remaining_links(left, sketches, sets_of(left.select("id"))))
    found = _components(links)
    return (signed.select("id", "n").join(found, F.col("id") == F.col("of"), "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component")))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_shingles, component_id and kept, which is true for one document of each group."""
    found = near_duplicates(tables.read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
