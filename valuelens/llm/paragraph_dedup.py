"""Passages that repeat across documents, as whole paragraphs or anywhere in the text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from valuelens.llm import shingles, tables
from valuelens.llm.components import connected_components
from valuelens.llm.jaccard_join import shared_buckets
from valuelens.llm.similar_sets import links_in_groups

#: Shorter paragraphs, such as headings and greetings, are not compared.
MIN_WORDS = 20
#: Paragraphs are copies when they share this percentage of their five-word shingles.
PERCENT = 80
#: Tuned for recall: a pair at the threshold is lost once in 100,000 times.
BANDS, ROWS = shingles.tune_bands(PERCENT / 100, 1e-5, 20)
#: Paragraphs that a task remembers, to sign copies once.
REMEMBERED = 200_000
#: Words in a piece of running text. Pieces start at most CHOICE words apart, so
#: they leave no gap, and a common passage of PIECE + CHOICE - 1 words has a common piece.
PIECE, CHOICE = 26, 25


def _paragraphs(text: bytes) -> Iterator[tuple[int, np.ndarray, int]]:
    """(line number, word hashes, key) for each line of MIN_WORDS words or more."""
    for k, line in enumerate(text.split(b"\n")):
        if len(line) >= 2 * MIN_WORDS - 1:
            words = line.lower().split()
            if len(words) >= MIN_WORDS:
                hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
                yield k, hashes, xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _list_paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each paragraph; a copy of one just seen comes without its bands."""
    seen = set()
    for batch in batches:
        rows = []
        for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            for k, words, key in _paragraphs(text):
                bands = None
                if key not in seen:
                    bands = shingles.band_keys(shingles.shingle_set(words), BANDS, ROWS)
                    bands = bands.view(np.int64).tolist()
                    if len(seen) == REMEMBERED:
                        seen.clear()
                    seen.add(key)
                rows.append((doc, k, len(words), key, bands))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
            ["id", "paragraph", "words", "key", "bands"])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the paragraphs at the places that a row names."""
    for batch in batches:
        rows = []
        for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist(), strict=True):
            wanted = set(places)
            for k, words, key in _paragraphs(text):
                if k in wanted:
                    items = shingles.shingle_set(words)
                    rows.append((key, len(items), shingles.bitmap(items), items.tobytes()))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
            ["id", "n", "bits", "items"])


def _pieces(text: bytes) -> Iterator[tuple[int, int, int]]:
    """(line number, first word, key) for pieces of the text, chosen by their hash alone.

    Of each CHOICE consecutive pieces the one with the least hash is taken, so
    neither line breaks nor the surrounding text matter.
    """
    lines = [line.split() for line in text.lower().split(b"\n")]
    ends = np.cumsum([len(line) for line in lines])
    if ends[-1] < PIECE:
        return
    words = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64, ends[-1])
    keys = shingles.window_hashes(words, PIECE)
    windows = np.lib.stride_tricks.sliding_window_view(keys, min(CHOICE, len(keys)))
    starts = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    last = {}
    for line, at, key in zip(np.searchsorted(ends, starts, "right").tolist(), starts.tolist(),
                             keys[starts].view(np.int64).tolist(), strict=True):
        # A piece that overlaps itself, as in a row of equal words, is no copy.
        if at - last.get(key, -PIECE) >= PIECE:
            yield line, at, key
        last[key] = at


def _list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc, *piece) for doc, text in zip(batch["id"].to_pylist(),
                                                   batch["text"].to_pylist(), strict=True)
                for piece in _pieces(text)]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["id", "paragraph", "first_word", "key"])


def _repeated_pieces(texts: DataFrame, removed: DataFrame) -> DataFrame:
    """Pieces with a copy, outside the paragraphs (id, paragraph) already removed."""
    pieces = texts.mapInArrow(
        _list_pieces, "id long, paragraph long, first_word long, key long").checkpoint()
    repeated = pieces.groupBy("key").count().filter("count > 1").select("key")
    left = (pieces.join(repeated, "key")
            .join(removed.distinct(), ["id", "paragraph"], "left_anti").checkpoint())
    sizes = left.groupBy("key").agg(F.count("*").alias("copies"),
                                    F.min(F.struct("id", "first_word")).alias("kept"))
    return (left.join(sizes.filter("copies > 1"), "key")
            .select("id", "paragraph", F.lit(PIECE).cast("long").alias("words"),
                    F.col("key").alias("cluster"),
                    (F.struct("id", "first_word") != F.col("kept")).alias("removed"), "first_word"))


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """(id, paragraph, words, cluster, removed, first_word) for each passage that has a copy.

    Paragraphs are lines of MIN_WORDS words or more, numbered from 0. Equal ones
    are folded first. Different ones that agree in a band of min-hashes are
    compared exactly, and linked paragraphs form a cluster. In each cluster the
    one with the least (id, paragraph) stays, and the others are marked removed.

    What these leave is compared without regard to lines, in pieces of PIECE
    words. Any 50 words that two texts share have a common piece. Equal pieces
    form a cluster, and the one with the least (id, first_word) stays. Their
    paragraph is the line of their first word, whose place in the text is
    first_word; it is null for whole paragraphs. Overlapping pieces cover a
    passage but for 24 words at most at each end.

    Texts that are null or have a null id have no paragraphs. A repeated row
    repeats its paragraphs, of which one row stays. Other columns are not read.
    """
    texts = (docs.select(F.col(id_col).cast("long").alias("id"),
                         F.col(text_col).cast("binary").alias("text"))
             .filter("id is not null and text is not null"))
    places = texts.mapInArrow(
        _list_paragraphs,
        "id long, paragraph long, words long, key long, bands array<long>").checkpoint()
    postings = (places.select(F.col("key").alias("id"), F.posexplode("bands").alias("band", "value"))
                .select("id", F.xxhash64("band", "value").alias("key")))
    meeting = shared_buckets(postings)
    # Only texts with a paragraph that meets another are read for their shingles.
    wanted = (places.select("key", "id", "paragraph")
              .join(meeting.select(F.col("id").alias("key")).distinct(), "key")
              .groupBy("key").agg(F.min(F.struct("id", "paragraph")).alias("at"))
              .groupBy("at.id").agg(F.collect_set("at.paragraph").alias("places")).checkpoint())
    sets = tables.thinned(texts, wanted).join(wanted, "id").mapInArrow(
        _sign, "id long, n long, bits binary, items binary").dropDuplicates(["id"]).checkpoint()
    # The bitmaps part most paragraphs that met by chance. What they leave is compared exactly.
    maybe = links_in_groups(meeting, sets, PERCENT, exact=False)
    groups = connected_components(maybe).withColumnRenamed("component", "g").checkpoint()
    links = links_in_groups(groups, sets, PERCENT, exact=True)
    found = connected_components(links).select(F.col("id").alias("key"), "component")
    grouped = (places.drop("bands").join(found, "key", "left")
               .withColumn("cluster", F.coalesce("component", "key")).drop("component", "key"))
    sizes = grouped.groupBy("cluster").agg(F.count("*").alias("copies"),
                                           F.min(F.struct("id", "paragraph")).alias("kept"))
    whole = (grouped.join(sizes.filter("copies > 1"), "cluster")
             .select("id", "paragraph", "words", "cluster",
                     (F.struct("id", "paragraph") != F.col("kept")).alias("removed"),
                     F.lit(None).cast("long").alias("first_word")).checkpoint())
    return whole.unionByName(
        _repeated_pieces(texts, whole.filter("removed").select("id", "paragraph")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat across or within documents, with the copies to remove."""
    return repeated_paragraphs(tables.read(spark, folder, "documents")).withColumnRenamed(
        "id", "doc_id")
