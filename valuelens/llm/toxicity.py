"""A toxicity score from subword embeddings under a linear softmax."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from valuelens.llm import shingles, tables
from valuelens.operators.lookup import maybe_broadcast

#: Labelled texts that training reads, about so many of them. The driver holds them.
TRAIN_ROWS = 4_000
#: Rows of the subword table, and the length of its vectors.
BUCKETS = 1 << 16
DIMS = 4
#: Lengths of the subwords, in bytes.
SIZES = (3, 4, 5, 6, 7, 8)
#: A text is scored in windows of this many words; the most toxic one decides. Longer
#: windows dilute single words, and held-out accuracy falls.
WINDOW = 2
#: Training words in fewer texts than this share one neutral vector.
MIN_TEXTS = 3
THRESHOLD = 0.3
#: Texts and new words that a task takes at once.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 500, 20_000
#: Of a toxic text's windows, the share with the highest scores counts as toxic;
#: it shrinks over the thirds of the training, as the model learns which they are.
TOXIC_SHARES = (1.0, 0.1, 0.05)
_EDGE = b".,;:!?#*$%&|\"'()[]<>-"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) for each of the words itself and for its runs of SIZES bytes, edges marked."""
    marked = [b"<" + w.lower().strip(_EDGE) + b">" for w in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    text = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(marked)), lengths)
    room = np.cumsum(lengths)[owner] - np.arange(len(text))
    owners = [np.arange(len(marked))]
    buckets = [np.fromiter(map(xxh3_64_intdigest, marked), np.uint64, len(marked))]
    runs = text.copy()
    for size in range(2, min(max(SIZES), len(text)) + 1):
        runs = runs[:-1] * _STEP + text[size - 1:]
        if size in SIZES:
            whole = room[:len(runs)] >= size
            owners.append(owner[:len(runs)][whole])
            buckets.append(shingles.mix(runs[whole]))
    return np.concatenate(owners), (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int32)


class _Bags:
    """Sums of table rows over bags, and the gradients back to the rows."""

    def __init__(self, members: np.ndarray, sizes: np.ndarray, rows: int):
        self.members, self.sizes = members, np.maximum(sizes, 1)
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        self.order = np.argsort(members, kind="stable")
        self.owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[self.order]
        self.rows, self.firsts = np.unique(members[self.order], return_index=True)
        self.shape = rows

    def mean(self, table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[self.members], self.starts) / self.sizes[:, None]

    def back(self, grad: np.ndarray) -> np.ndarray:
        out = np.zeros((self.shape, grad.shape[1]), np.float32)
        grad = (grad / self.sizes[:, None]).astype(np.float32)
        out[self.rows] = np.add.reduceat(grad[self.owner], self.firsts)
        return out


def train(texts: list[bytes], labels: list[int], steps: int = 60) -> tuple[np.ndarray, float, float]:
    """Fit embeddings and softmax together; returns (bucket scores, slope, offset).

    A window's vector is the mean of its words' vectors, a word's the mean of its
    subwords'. Windows inherit their text's label, at first all of them and then
    those that score highest. As the softmax is linear, each
    bucket's vector can then be replaced by one number. Slope and offset turn a
    text's highest window into a probability. If all labels are equal, each text gets
    their share of toxic ones; without labels it gets a score near 0.
    """
    clean = lambda text: (w.lower().strip(_EDGE) for w in text.split())
    spread = Counter(w for text in texts for w in set(clean(text)))
    ids = {w: k for k, w in enumerate((w for w, n in spread.items() if n >= MIN_TEXTS), 1)}
    del spread
    members = [np.fromiter((ids.get(w, 0) for w in clean(text)), np.int32) for text in texts]
    lengths = np.array([len(m) for m in members], np.int64)
    if not lengths.sum() or len(set(labels)) < 2:
        rate = (sum(labels) + 0.5) / (len(labels) + 1) if labels else 1e-6
        return np.zeros(BUCKETS, np.float32), 0.0, float(np.log(rate / (1 - rate)))
    windows = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(texts)), windows)
    sizes = np.full(len(owner), WINDOW)
    sizes[np.cumsum(windows)[lengths > 0] - 1] = (lengths[lengths > 0] - 1) % WINDOW + 1
    word, bucket = subwords(list(ids))
    order = np.argsort(word, kind="stable")
    # Bag 0 is that of all rare words, with a vector of its own.
    words = _Bags(np.concatenate([[BUCKETS], bucket[order]]).astype(np.int32),
                  np.concatenate([[1], np.bincount(word, minlength=len(ids))]), BUCKETS + 1)
    bags = _Bags(np.concatenate(members), sizes, len(ids) + 1)
    del members
    y = np.array(labels, np.float32)
    aside = np.arange(len(texts)) % 5 == 4  # these fit the probability, not the embeddings
    target = np.stack([1 - y[owner], y[owner]], 1)
    rng = np.random.default_rng(0)
    params = [rng.normal(0, 0.01, (BUCKETS + 1, DIMS)).astype(np.float32),
              rng.normal(0, 0.3, (DIMS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        table, weights, bias = params
        vectors = bags.mean(words.mean(table))
        logits = vectors @ weights + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        if (step - 1) % -(-steps // len(TOXIC_SHARES)) == 0:
            share = TOXIC_SHARES[(step - 1) * len(TOXIC_SHARES) // steps]
            used = (_rank_within(owner, -p[:, 1]) < share) | (y[owner] == 0)
            used = (used & ~aside[owner])[:, None]
        error = ((p - target) * used / used.sum()).astype(np.float32)
        grads = [words.back(bags.back(error @ weights.T)), vectors.T @ error, error.sum(0)]
        for param, grad, (m, v) in zip(params, grads, moments, strict=True):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    table, weights, _ = params
    scores = (table @ (weights[:, 1] - weights[:, 0])).astype(np.float32)
    per_window = bags.mean(words.mean(scores[:, None]))[:, 0]
    top = np.full(len(texts), per_window.min())
    np.maximum.at(top, owner, per_window)
    if len(set(y[aside])) < 2:
        aside = ~aside
    return scores, *_calibrate(top[aside], y[aside])


def _rank_within(owner: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Rank of each value among those of its owner, as a share from 0 to below 1."""
    order = np.lexsort((key, owner))
    sizes = np.bincount(owner)
    firsts = np.cumsum(sizes) - sizes
    rank = np.empty(len(owner))
    rank[order] = np.arange(len(owner)) - firsts[owner[order]]
    return rank / sizes[owner]


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit of y on x, by Newton steps."""
    a, mean, spread = np.zeros(2), x.mean(), x.std() + 1e-9
    features = np.stack([(x - mean) / spread, np.ones_like(x)], 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ a, -30, 30)))
        hessian = (features * (p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        a += np.clip(np.linalg.solve(hessian, features.T @ (y - p) - 1e-3 * a), -2, 2)
    slope = max(0.0, a[0] / spread)
    return float(slope), float(a[1] - slope * mean)


def score(docs: DataFrame, model: tuple[np.ndarray, float, float], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, score) for each row of `docs`: the probability that its text is toxic.

    The whole text is scored, in windows. A null text or one without words gets
    the score of a text whose windows are all neutral. Every row is returned,
    also with a null or repeated id. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers

    def learn(known: dict[bytes, float], texts: list[list[bytes]]) -> None:
        """Score the words that are not known yet, many at once."""
        if len(known) > 400_000:
            known.clear()
        words = list(set(chain.from_iterable(texts)).difference(known))
        for new in (words[k:k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)):
            word, bucket = subwords(new)
            total = np.bincount(word, shared.value[0][bucket], len(new))
            known.update(zip(new, (total / np.bincount(word, minlength=len(new))).tolist(), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        _, slope, offset = shared.value
        for batch in (b.slice(k, TEXTS_AT_ONCE) for b in batches
                      for k in range(0, len(b), TEXTS_AT_ONCE)):
            tops = []
            texts = [(text or b"").split() for text in batch["text"].to_pylist()]
            learn(known, texts)
            for words in texts:
                values = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
                if len(words):
                    starts = np.arange(0, len(words), WINDOW)
                    sizes = np.diff(np.append(starts, len(words)))
                    tops.append((np.add.reduceat(values, starts) / sizes).max())
                else:
                    tops.append(0.0)
            p = 1 / (1 + np.exp(-np.clip(slope * np.array(tops, float) + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(p, pa.float64())],
                                             ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def training_rows(docs: DataFrame, labels: DataFrame, label_col: str = "toxic") -> DataFrame:
    """About TRAIN_ROWS labelled texts (text, label), or all if there are fewer.

    The hash of their ids decides, so only chosen texts are fetched. Texts of any
    length are taken whole. Labels that are null or have no text are left out.
    """
    known = labels.filter(F.col(label_col).isNotNull()).select(
        "doc_id", F.col(label_col).cast("int").alias("label"))
    share = min(1.0, TRAIN_ROWS / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(maybe_broadcast(chosen), "doc_id").filter("text is not null")
            .select("text", "label"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from three quarters of the labelled ones.

    Rows whose crc32 of the id leaves 2 when divided by 4 are held out: their
    labels are not read. Returns doc_id, held_out, score and predicted, which is
    1 from a score of THRESHOLD on.
    """
    docs = tables.read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    seen = tables.read(spark, folder, "labels").filter(~held_out)
    # Sorted, as sums in another order would give another model.
    sample = sorted(training_rows(docs, seen).collect())
    model = train([bytes(r.text) for r in sample], [r.label for r in sample])
    return (score(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
