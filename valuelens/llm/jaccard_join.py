"""Near-duplicate texts: an exact Jaccard join on sets of five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import shingles, tables
from valuelens.llm.components import connected_components
from valuelens.llm.similar_sets import links_in_groups

#: Two texts are linked when they share at least this percentage of their shingles.
PERCENT = 80
#: Bands of min-hashes that bring similar sets together: a pair at the threshold
#: shares no band with a probability below one in a million.
BANDS, ROWS = shingles.tune_bands(PERCENT / 100, 1e-6, 40)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            items = shingles.shingle_set(shingles.word_hashes(text or b""))
            if len(items):
                keys = shingles.band_keys(items, BANDS, ROWS).view(np.int64).tolist()
                low, high = (int(f.reduce(k)) for f, k in
                             ((np.add, items), (np.bitwise_xor, shingles.mix(items))))
                rows.append((len(items), low - (1 << 63), high - (1 << 63), keys,
                             shingles.bitmap(items)))
            else:
                rows.append((0, None, None, None, None))
        n, low, high, keys, bits = zip(*rows, strict=True) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(n, pa.int64()), pa.array(low, pa.int64()),
             pa.array(high, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
             pa.array(bits, pa.binary())], ["id", "n", "low", "high", "keys", "bits"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles.shingle_set(shingles.word_hashes(t)) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([len(s) for s in sets], pa.int64()),
             pa.array([shingles.bitmap(s) for s in sets], pa.binary()),
             pa.array([s.tobytes() for s in sets], pa.binary())],
            ["id", "n", "bits", "items"])


def shared_buckets(postings: DataFrame) -> DataFrame:
    """Of (key, id) postings, those whose key has several ids, as (g, id).

    A count for each key comes first, as most keys have one posting. Of keys with
    the same ids only one is kept, so two copies that agree in many bands meet once.
    Keys are cut to 48 bits: they ship smaller, and the few that then coincide only
    bring more candidates.
    """
    postings = postings.select("id", F.shiftrightunsigned("key", 16).alias("key"))
    repeated = postings.groupBy("key").count().filter("count > 1").select("key")
    members = postings.join(repeated, "key").distinct().checkpoint()
    buckets = (members.groupBy("key")
               .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("x"),
                    F.sum(F.shiftright(F.xxhash64("id", F.lit(1)), 20)).alias("y"))
               .filter("members > 1"))
    kept = buckets.groupBy("members", "x", "y").agg(F.min("key").alias("key"))
    return members.join(kept.select("key"), "key").withColumnRenamed("key", "g").checkpoint()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component): every text with its group of near-duplicates.

    The component is the least id that a chain of links reaches, the text's own
    included. Texts with the same set are first folded into one. Sets that agree
    in a band of min-hashes are compared by their bitmaps, in tiles of similar
    size. Groups of sets that these upper bounds leave together are compared
    exactly, again in tiles, each set being shipped once for each block it meets.

    A null text or one without words has no shingle and no links. A row with a
    null id keeps a null component. Rows that repeat an id are all returned,
    and their texts' groups become one. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    signed = texts.mapInArrow(
        _signatures, "id long, n long, low long, high long, keys array<long>, bits binary"
    ).checkpoint()
    known = signed.filter("id is not null and n > 0")
    firsts = known.groupBy("low", "high").agg(F.min("id").alias("first"))
    alike = (known.select("id", "low", "high").join(firsts, ["low", "high"])
             .filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
             .checkpoint())
    sets = known.join(alike.select(F.col("b").alias("id")), "id", "left_anti")
    postings = (sets.select("id", F.posexplode("keys").alias("band", "key"))
                .select("id", F.xxhash64("band", "key").alias("key")))
    maybe = links_in_groups(shared_buckets(postings), sets, PERCENT, exact=False)
    groups = connected_components(maybe).withColumnRenamed("component", "g").checkpoint()
    compared = (tables.thinned(texts.filter("text is not null"), groups)
                .join(groups.select("id"), "id")
                .mapInArrow(_sets, "id long, n long, bits binary, items binary"))
    links = links_in_groups(groups, compared, PERCENT, exact=True)
    found = connected_components(links.unionByName(alike)).withColumnRenamed("id", "of")
    return (signed.select("id", "n").join(found, F.col("id") == F.col("of"), "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id."""
    found = near_duplicates(tables.read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles",
                        F.col("component").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` with one document left of each near-duplicate group.

    The document with the least id stays; of rows that repeat an id, one stays.
    Rows with a null id or without words stay too.
    """
    dropped = (near_duplicates(docs, id_col, text_col).filter("component < id")
               .select(F.col("id").alias("__dropped_id")).distinct())
    known = docs.filter(F.col(id_col).isNotNull())
    left = known.join(dropped, known[id_col] == dropped["__dropped_id"], "left_anti")
    return left.dropDuplicates([id_col]).unionByName(docs.filter(F.col(id_col).isNull()))
