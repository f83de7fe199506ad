"""Texts that quote benchmark items, also with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from valuelens.llm import shingles, tables

#: Words in a template window. Items with fewer words are looked for verbatim, as a whole.
WIDTH = 6
#: Share of an item's windows that a text must hold to count as quoting it.
SHARE = 0.5
#: So many consecutive words of an item also count as a quote, however long the item is.
RUN = 13
#: Bits of the filter that keeps a text's other windows out of the join.
FILTER_BITS = 1 << 23
#: Units of measure, which stand for one another in a template.
UNITS = frozenset("""
    % $ € £ mm cm m km in ft yd mi mg g kg lb oz t ml l s ms min h hr kwh w kw v a hz
    meter meters metre metres kilometer kilometers mile miles inch inches foot feet yard yards
    gram grams kilogram kilograms pound pounds ounce ounces ton tons liter liters litre litres
    second seconds minute minutes hour hours day days week weeks month months year years
    dollar dollars euro euros cent cents percent degree degrees
""".split())
_NUMBER = regex.compile(r"[+-]?[$€£]?\d[\d.,:/]*(st|nd|rd|th|%)?")
_NAME = regex.compile(r"\p{Lu}\p{Ll}[\p{L}'-]*")
_EDGE = ".,;:!?\"'()[]{}<>*#&|"
NUMBER, UNIT, NAME, ENDS = 1, 2, 3, 4


class _Words(dict):
    """Numbers each distinct word; the lists hold what the word stands for."""

    SIZE = 300_000

    def __init__(self):
        super().__init__()
        self.plain = np.zeros(self.SIZE, np.uint64)  # hash of the word itself
        self.kind = np.zeros(self.SIZE, np.uint8)  # its slot, plus ENDS if it ends a sentence

    def __missing__(self, word: str) -> int:
        k = self[word] = len(self)
        core = word.strip(_EDGE) or word
        small = core.lower()
        self.plain[k] = xxh3_64_intdigest(small)
        # Most words are small letters only, and can be neither numbers nor names.
        kind = UNIT if small in UNITS else 0
        if not kind and not (core.isalpha() and core == small):
            kind = NUMBER if _NUMBER.fullmatch(core) else NAME if _NAME.fullmatch(core) else 0
        ends = word.rstrip("\"')")[-1:] in (".", "!", "?")
        if kind or ends:
            self.kind[k] = kind + ENDS * ends
        return k

    def look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self) + len(words) > self.SIZE:
            self.clear()
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.plain[ids], self.kind[ids]

    def clear(self) -> None:
        super().clear()
        self.kind[:] = 0


def templates(text: str, known: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window hashes, replaced words, all words) of a text.

    Numbers, units and names (capitalised words inside a sentence) become typed
    placeholders. A window with more placeholders than words keeps its values,
    as its template would fit any table. The second array has, for each word,
    its hash if a placeholder replaced it, or 0; window k is of words k and on.
    The third has the hashes of all words.
    """
    words = text.split()
    parts = [known.look_up(words[at:at + known.SIZE])  # a long text may have more than fit
             for at in range(0, max(1, len(words)), known.SIZE)]
    plain, kind = (np.concatenate(p) for p in zip(*parts, strict=True))
    slot = kind % ENDS
    opens = np.ones(len(kind), bool)  # a capital says nothing at the start of a sentence
    opens[1:] = kind[:-1] >= ENDS
    slot[opens & (slot == NAME)] = 0
    hashes = shingles.window_hashes(np.where(slot > 0, slot, plain), WIDTH)
    before = np.concatenate([[0], np.cumsum(slot > 0)])
    full = (before[WIDTH:] - before[:-WIDTH]) * 2 > WIDTH
    if full.any():
        hashes = np.where(full, shingles.window_hashes(plain, WIDTH), hashes)
    return hashes, np.where(slot > 0, plain, np.uint64(0)), plain


def _verbatim(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of `width` words, apart from those of templates."""
    return shingles.window_hashes(words, width) + np.uint64(width)


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Positions of the hashes whose bit is set in the bitmap."""
    bits = hashes & np.uint64(FILTER_BITS - 1)
    return np.flatnonzero(marks[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1)


def _windows(rows: DataFrame, wanted: np.ndarray | None, short: tuple[int, ...] = ()) -> DataFrame:
    """(id, at, h, slots, width) for each window of each row's text, if `wanted` may hold it.

    Runs of the widths in `short` are windows too. Without `wanted`, a text of fewer
    than WIDTH words is one window.
    """
    session = rows.sparkSession
    shared = None if wanted is None else session.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            ids, at, h, slots, width = [], [], [], [], []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found, replaced, plain = templates(text, known)
                widths = short if shared is not None else (len(plain),) if 0 < len(plain) < WIDTH else ()
                for size in (WIDTH, *widths):
                    if size < WIDTH:
                        found = _verbatim(plain, size)
                    kept = np.arange(len(found)) if shared is None else _marked(found, shared.value)
                    ids += [key] * len(kept)
                    at.append(kept)
                    h.append(found[kept].view(np.int64))
                    slots.append((replaced[kept[:, None] + np.arange(WIDTH)] if size == WIDTH else
                                  np.zeros((len(kept), WIDTH), np.uint64)).view(np.int64))
                    width += [size] * len(kept)
            flat = np.concatenate(slots).ravel() if slots else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()),
                 pa.array(np.concatenate(at) if at else [], pa.int64()),
                 pa.array(np.concatenate(h) if h else [], pa.int64()),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(0, len(flat) + 1, WIDTH), pa.int32()), pa.array(flat)),
                 pa.array(width, pa.int32())],
                ["id", "at", "h", "slots", "width"])

    return (rows.filter("id is not null and text is not null")
            .mapInArrow(run, "id long, at long, h long, slots array<long>, width int"))


def _filter_of(windows: DataFrame) -> np.ndarray:
    """A bitmap of the windows' hashes: of a fixed size, whatever the benchmark's."""
    place = windows.select((F.col("h").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("p"))
    found = place.groupBy(F.bitmap_bucket_number("p").alias("k")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in found.toLocalIterator():
        at = (row.k - 1) * 4096
        out[at:at + 4096] = np.frombuffer(bytes(row.bits), np.uint8)
    return out


def quoted_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, item_id, share) for each text that quotes a benchmark item.

    Windows of WIDTH template words are joined by hash. At each alignment of a
    text with an item, one value of the item must always be replaced by the same
    value in the text, otherwise only windows with unchanged values count. The
    share is that of the item's windows found in the text. It is SHARE at least,
    or the text holds RUN consecutive words of the item at one alignment.

    An item of fewer than WIDTH words is quoted, with share 1, where all its words stand
    one after another, whatever their case and the punctuation around them.

    Null texts and items, and items without words, match nothing.
    Texts with a null id are left out. Repeated rows count once. Other columns
    are not read.
    """
    items = _windows(benchmark.select(F.col("item_id").cast("long").alias("id"), "text"),
                     None).checkpoint()
    short = tuple(r.width for r in items.filter(F.col("width") < WIDTH).select("width").distinct().collect())
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items_side = items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "h",
                              F.col("slots").alias("item_slots")).distinct()
    # A window that keeps its values may hold a word that only one side takes for a name.
    replaced = F.filter(F.arrays_zip("item_slots", "slots"),
                        lambda p: (p["item_slots"] != 0) & (p["slots"] != 0))
    same = F.forall(replaced, lambda p: p["item_slots"] == p["slots"])
    aligned = (_windows(texts, _filter_of(items), short).join(items_side, "h")
               .groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("offset"))
               .agg(F.array_sort(F.collect_set("item_at")).alias("all"),
                    F.array_sort(F.collect_set(F.when(same, F.col("item_at")))).alias("same"),
                    F.array_distinct(F.flatten(F.collect_set(replaced))).alias("pairs")))
    steady = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_slots")))
    whole = items.groupBy(F.col("id").alias("item_id")).agg(F.count_distinct("at").alias("windows"))
    ahead = RUN - WIDTH  # from the first to the last window of a run
    runs = F.filter("found", lambda at, k: F.get("found", k + ahead) == at + ahead)
    return (aligned.withColumn("found", F.when(steady, F.col("all")).otherwise(F.col("same")))
            .withColumn("run", F.size(runs) > 0).groupBy("id", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
                 F.max("run").alias("run"))
            .join(whole, "item_id").withColumn("share", F.col("found") / F.col("windows"))
            .filter((F.col("share") >= SHARE) | F.col("run")).select("id", "item_id", "share"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote benchmark items: doc_id, item_id, share."""
    return quoted_items(tables.read(spark, folder, "documents"),
                        tables.read(spark, folder, "benchmark")).withColumnRenamed("id", "doc_id")


def without_quotes(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that quote no benchmark item, and those with a null doc_id."""
    found = quoted_items(docs, benchmark).select(F.col("id").alias("__quoting")).distinct()
    return docs.join(found, docs["doc_id"] == found["__quoting"], "left_anti")
