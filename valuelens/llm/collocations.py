"""Collocations: phrases whose parts stand together more often than their counts explain.

Frequent phrases are found by dynamic itemset counting. The texts form shards that
are scanned in turn, again and again. A phrase is counted from the shard on after
which both its subphrases (without its last and without its first word) have reached
the threshold, for one full cycle. So all lengths are counted in the same scans.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from valuelens.llm import shingles, tables
from valuelens.operators.lookup import join_lookup

#: Words in a phrase.
LENGTHS = (2, 5)
#: Least occurrences of a phrase.
THRESHOLD = 100
#: Phrases listed for each language.
TOP = 2000
#: Shards of a cycle.
SHARDS = 4
#: Counters, one for so many bytes of text. Their number is a power of two up to MAX_SLOTS.
SLOT_BYTES = 64
MAX_SLOTS = 1 << 27
#: Counters in a row that tasks exchange.
CHUNK = 1 << 16
#: Words that a task takes at once.
PART = 1 << 20
#: Phrases that a task sums up before it hands them on.
HELD = 300_000
NEVER = 255
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\n" * 10)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that the order of the words matters


def _pieces(text: bytes) -> list[list[bytes]]:
    """The words of each piece between punctuation marks or line ends, A-Z lower-cased."""
    return [piece.split() for piece in text.lower().translate(_ENDS).split(b"\n")]


def _codes(lang: str, text: bytes, seeds: dict[str, int]) -> tuple[list[list[bytes]], np.ndarray]:
    """A text's pieces, and a 64-bit number for each word of the language with a 0 after each piece."""
    if lang not in seeds:
        seeds[lang] = xxh3_64_intdigest(lang.encode())
    pieces = [p for p in _pieces(text) if p]
    keys = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(pieces)), np.uint64)
    keys = np.maximum(shingles.mix(keys * _STEP + np.uint64(seeds[lang])), 1)
    return pieces, np.insert(keys, np.cumsum([len(p) for p in pieces], dtype=np.int64), 0)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = {}
    for batch in batches:
        counts, words = [], []
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            pieces, codes = _codes(lang, text, seeds)
            counts.append(len(codes) - len(pieces))
            words.append(codes.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["shard"], batch["lang"], pa.array(counts, pa.int64()),
             pa.array(words, pa.binary())], ["shard", "lang", "n", "words"])


def _phrases(words: np.ndarray, reached: np.ndarray, turn: int | None
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, keys, places) of the phrases that are counted in this turn.

    `reached` has, for each slot, the turn after which it had reached the threshold.
    Without a turn, all phrases follow whose own slot has reached it.
    """
    mask = np.uint64(len(reached) - 1)
    keys = words
    places = np.flatnonzero(words)
    for length in range(1, LENGTHS[1] + 1):
        if length > 1:
            # A phrase needs both subphrases, which stand here and one word on.
            both = places[:-1][np.diff(places) == 1]
            since = np.maximum(after[both], after[both + 1])
            places = both[since < NEVER]
            since = since[since < NEVER].astype(np.int64)
            longer = np.zeros_like(words)
            longer[places] = shingles.mix(keys[places] * _STEP + words[places + length - 1])
            keys = longer
        else:
            since = np.full(len(places), -1)
        own = keys[places]
        after = np.full(len(words), NEVER, np.uint8)
        # Others may fill its slot before the phrase itself is counted.
        after[places] = np.maximum(reached[own & mask], np.maximum(since, 0))
        counted = (after[places] < NEVER) if turn is None else (since < turn) & (turn <= since + SHARDS)
        if counted.any():
            yield length, own[counted], places[counted]


def _count_turn(reached, turn: int):
    """A map over encoded texts: how often each slot is hit in this turn."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = reached.value
        total = np.zeros(len(table), np.uint16)
        for words in _in_parts(batches):
            slots = np.concatenate([k & np.uint64(len(table) - 1) for _, k, _ in
                                    _phrases(words, table, turn)] or [words[:0]])
            slots, n = np.unique(slots, return_counts=True)
            slots = slots.astype(np.int64)
            # Beyond the threshold the count no longer matters.
            total[slots] = np.minimum(total[slots] + n, THRESHOLD)
        for chunk in range(0, len(total), CHUNK):
            at = np.flatnonzero(total[chunk:chunk + CHUNK])
            if len(at):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk // CHUNK], pa.int32()),
                     pa.array([at.astype(np.uint16).tobytes()]),
                     pa.array([total[chunk + at].tobytes()])], ["chunk", "slots", "counts"])
    return run


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The words of several texts together, PART or a little more at a time."""
    held, size = [], 0
    for batch in batches:
        for text in batch["words"]:
            held.append(np.frombuffer(text.as_buffer(), np.uint64))
            size += len(held[-1])
            if size >= PART:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _sum_chunk(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counters of one chunk over all tasks, one batch at a time."""
    total, chunk = np.zeros(CHUNK, np.int64), 0
    for part in parts:
        for row in part.to_pylist():
            chunk = row["chunk"]
            total[np.frombuffer(row["slots"], np.uint16)] += np.frombuffer(row["counts"], np.uint16)
    yield pa.RecordBatch.from_arrays(
        [pa.array([chunk], pa.int32()),
         pa.array([np.minimum(total, THRESHOLD).astype(np.uint8).tobytes()])], ["chunk", "counts"])


def reached_slots(encoded: DataFrame, slots: int) -> np.ndarray:
    """For each slot, the turn after which its phrases had reached the threshold, or NEVER.

    Phrases share slots by hash, so a slot may count too much but never too little.
    The table has a fixed size for the driver and the tasks, however many phrases.
    """
    context = encoded.sparkSession.sparkContext
    total, reached = np.zeros(slots, np.uint8), np.full(slots, NEVER, np.uint8)
    last = 0
    for turn in range(SHARDS * LENGTHS[1]):
        if turn >= SHARDS and turn > last + SHARDS:
            break  # all phrases have completed their cycle
        shared = context.broadcast(reached)
        counted = (encoded.filter(F.col("shard") == turn % SHARDS).select("words")
                   .mapInArrow(_count_turn(shared, turn), "chunk int, slots binary, counts binary")
                   .groupBy("chunk").applyInArrow(_sum_chunk, "chunk int, counts binary"))
        for row in counted.collect():  # a byte for each slot
            part = slice(row.chunk * CHUNK, (row.chunk + 1) * CHUNK)
            total[part] = np.minimum(total[part] + np.frombuffer(row.counts, np.uint8), THRESHOLD)
        new = (total >= THRESHOLD) & (reached == NEVER)
        if new.any():
            reached = np.where(new, np.uint8(turn), reached)
            last = turn
        shared.destroy()
    return reached


def _count_phrases(reached):
    """A map over texts: how often the phrases stand in them whose slot has reached it.

    They come in bundles, one for each chunk of slots.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seeds, held, size = {}, {}, [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held.append((lang, *_codes(lang, text, seeds)))
                size += len(held[-1][2])
                if size >= PART:
                    _add_phrases(known, reached.value, held)
                    held, size = [], 0
                    if len(known) > HELD:
                        yield _bundles(known, len(reached.value))
                        known.clear()
        if held:
            _add_phrases(known, reached.value, held)
        yield _bundles(known, len(reached.value))
    return run


def _add_phrases(known: dict, reached: np.ndarray, texts: list[tuple]) -> None:
    """Add the texts' phrases to [lang, phrase, n] by key. Only new ones are spelt out."""
    starts = np.cumsum([0, *(len(codes) for _, _, codes in texts)])
    spoken = {}
    words = np.concatenate([codes for _, _, codes in texts])
    for length, keys, places in _phrases(words, reached, None):
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        for key, at, n in zip(keys.tolist(), places[first].tolist(), counts.tolist(), strict=True):
            entry = known.get(key)
            if entry is None:
                k = int(np.searchsorted(starts, at, "right")) - 1
                if k not in spoken:  # the words and piece ends, as in the codes
                    spoken[k] = [w for p in texts[k][1] for w in (*p, b"")]
                at -= int(starts[k])
                entry = known[key] = [texts[k][0], b" ".join(spoken[k][at:at + length]), 0]
            entry[2] += n


def _bundles(known: dict, slots: int) -> pa.RecordBatch:
    chunks = (np.fromiter(known, np.uint64, len(known)) & np.uint64(slots - 1)) // np.uint64(CHUNK)
    order = np.argsort(chunks, kind="stable")
    chunks, starts = np.unique(chunks[order], return_index=True)
    entries = list(known.values())
    columns = [[entries[k][c] for k in order] for c in range(3)]
    starts = pa.array([*starts, len(order)], pa.int32())
    bundle = lambda values: pa.ListArray.from_arrays(starts, values)
    return pa.RecordBatch.from_arrays(
        [pa.array(chunks.astype(np.int32)), bundle(pa.array(columns[0], pa.string())),
         bundle(pa.array(columns[1], pa.binary()).cast(pa.string())),
         bundle(pa.array(columns[2], pa.int64()))], ["chunk", "langs", "phrases", "counts"])


def _sum_phrases(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent phrases of one chunk of slots, from all tasks' bundles."""
    total = Counter()
    for part in parts:
        for row in part.to_pylist():
            for lang, phrase, n in zip(row["langs"], row["phrases"], row["counts"], strict=True):
                total[lang, phrase] += n
    found = [(*k, n) for k, n in total.items() if n >= THRESHOLD]
    columns = zip(*found, strict=True) if found else [()] * 3
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
        ["lang", "phrase", "a"])


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, words, a) of all frequent words and phrases, (lang, n) of all words).

    `docs` has lang and text. Their numbers a are exact.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int").alias("shard"))
    path = tables.scratch(docs.sparkSession, "encoded-texts")
    (texts.mapInArrow(_encoded, "shard int, lang string, n long, words binary")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    encoded = (docs.sparkSession.read.schema("lang string, n long, words binary, shard int")
               .parquet(path))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = min(MAX_SLOTS, max(CHUNK, 1 << (size // SLOT_BYTES).bit_length()))
    reached = docs.sparkSession.sparkContext.broadcast(reached_slots(encoded, slots))
    found = (texts.drop("shard").mapInArrow(
        _count_phrases(reached),
        "chunk int, langs array<string>, phrases array<string>, counts array<long>")
        .groupBy("chunk").applyInArrow(_sum_phrases, "lang string, phrase string, a long")
        .withColumn("words", F.size(F.split("phrase", " "))).checkpoint())
    return found, encoded.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the TOP phrases of each language.

    `docs` has lang and text; null languages are "und", null texts are empty. A
    phrase has LENGTHS words of one piece of text and occurs a times, THRESHOLD
    at least; n counts all words of the language. Cut in two, with parts that
    occur l and r times, it scores floor(1000 * a * n / (l * r)); the lowest cut
    counts, the first of equal ones. A phrase is left out if a longer one holds it
    and occurs as often. Ties in score go to the more frequent phrase, then to
    the first by its bytes. Repeated rows count each time.
    """
    found, totals = frequent_phrases(docs)
    phrases = found.filter(F.col("words") >= LENGTHS[0])
    parts = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(parts, start, n), " ")
    # If a longer phrase is as frequent, then so is one that is longer by a word.
    within = phrases.select("lang", "a", F.explode(F.array(
        part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    kept = phrases.join(within, ["lang", "phrase", "a"], "left_anti")
    cut = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
           .withColumn("left", part(F.lit(1), F.col("k")))
           .withColumn("right", part(F.col("k") + 1, F.col("words") - F.col("k"))))
    counts = lambda side, name: found.select("lang", F.col("phrase").alias(side),
                                             F.col("a").alias(name))
    big = lambda c: f"cast({c} as decimal(19, 0))"
    both = (cut.join(counts("left", "l"), ["lang", "left"])
            .join(counts("right", "r"), ["lang", "right"]))
    scored = join_lookup(both, totals, "lang").withColumn("score", F.expr(
        f"({big('1000 * a')} * {big('n')}) div ({big('l')} * {big('r')})"))
    lowest = (scored.groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "n", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the folder's documents by language."""
    return collocations(tables.read(spark, folder, "documents"))
