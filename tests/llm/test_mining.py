"""Hard negatives, collocations and min-hash groups against brute force.

All texts and vectors here are made up for the tests.
"""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_corpus import LONG, TEXTS, edited, prose, words_of
from valuelens.llm import collocations, hard_negatives, minhash_dedup, warc


def nearest_by_brute_force(rows):
    rows = {i: (label, np.floor(256 * np.array(v, float))) for i, label, v in rows
            if i is not None and label is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in (i for i in rows if i % 5 == 0):
        score = {i: int(v @ rows[a][1]) for i, (_, v) in rows.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0]][:5]:
            fits = [i for i in order if rows[i][0] != rows[a][0]
                    and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("dims", [1, 3, 16])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, dims):
    for name, size in (("TILE", 60), ("LEAF", 8), ("BLOCK", 7)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(dims)
    # A third of all rows are copies of one vector, and many scores are equal.
    rows = [(k, "abc"[k % 3], [0.5] * dims if k % 3 == 1 and k % 2 else
             (rng.integers(-3, 6, dims) / 4).tolist()) for k in range(240)]
    rows += [(1000, None, [1.0] * dims), (1005, "a", None), (1010, "a", [None] * dims),
             (1015, "b", [float("nan")] * dims), (None, "b", [1.0] * dims), (1020, "alone", [0.1] * dims)]
    frame = spark.createDataFrame(rows + rows[:40], "vec_id long, label string, embedding array<double>")
    frame = frame.withColumn("score", F.lit(1)).withColumn("lane", F.lit(1))
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == nearest_by_brute_force(rows)
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def collocations_by_brute_force(docs, threshold, top):
    counts, words = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").replace("X", "x")):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            counts.update((lang, *w[k:k + n]) for n in range(1, 6) for k in range(len(w) - n + 1))
    found = {k: a for k, a in counts.items() if a >= threshold and len(k) > 2}
    inside = {(k[0], *k[i:j]) for k, a in found.items() for i in range(1, len(k))
              for j in range(i + 2, len(k) + 1) if j - i < len(k) - 1 and counts[k[0], *k[i:j]] == a}
    out = []
    for lang in words:
        scored = []
        for k in found.keys() - inside:
            if k[0] == lang:
                cuts = [(counts[k[:c]], counts[lang, *k[c:]]) for c in range(2, len(k))]
                score, _, (left, right) = min(
                    (1000 * found[k] * words[lang] // (x * y), c, (x, y)) for c, (x, y) in enumerate(cuts))
                scored.append((-score, -found[k], " ".join(k[1:]).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, x, y, words[lang], -s)
                for rank, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark, monkeypatch):
    for name, value in (("THRESHOLD", 4), ("TOP", 40), ("PART", 500), ("HELD", 50)):
        monkeypatch.setattr(collocations, name, value)
    rng = random.Random(3)
    docs = []
    for k in range(300):
        words = [rng.choice("abcdefgh") + rng.choice(["", "é", "X"]) for _ in range(rng.randrange(30))]
        text = "".join(w + rng.choice([" ", " ", "\t", "  ", ". ", "\n"]) for w in words)
        docs.append((rng.choice(["en", "de", None]), f"{text} once upon a time" if k % 9 == 0 else text))
    docs += [("en", "en en en en en en"), ("de", "de de de de de de"), ("en", None), ("fr", ""), ("en", docs[0][1])]
    frame = spark.createDataFrame(docs, "lang string, text string")
    got = collocations.collocations(frame.withColumn("shard", F.lit(1)).withColumn("a", F.lit(1)))
    assert sorted(map(tuple, got.collect())) == collocations_by_brute_force(docs, 4, 40)
    assert collocations.collocations(frame.limit(0)).count() == 0


def groups_by_brute_force(texts):
    sets = {}
    for i, t in texts:
        w = [x.lower() for x in words_of(t)]
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets if i is not None}
    links = [(a, b) for a, b in itertools.combinations(group, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group.get(i)) for i, s in sets.items()}


def test_min_hash_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 9)
    # A chain of edits: its ends are linked only through the texts between them.
    chain = [LONG]
    for k in range(25):
        chain.append(edited(chain[-1], (7 * k) % 100, (7 * k + 3) % 100))
    texts = [*TEXTS, *((100 + (k * 11) % 26, t) for k, t in enumerate(chain)),
             *((200 + k, edited(chain[12], k, 50)) for k in range(40))]
    frame = spark.createDataFrame(texts, "doc_id long, text string").withColumn("n", F.lit(1))
    found = minhash_dedup.near_duplicates(frame.withColumn("key", F.lit(1))).collect()
    assert len(found) == len(texts)
    assert {r.id: (r.n_shingles, r.component) for r in found} == groups_by_brute_force(texts)
    assert minhash_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_the_estimate_keeps_similar_texts():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 1 << 62, 1000).astype(np.uint64)
    sketch = lambda s: minhash_dedup._sketch(minhash_dedup._minima(s)).view(np.uint64).reshape(
        minhash_dedup.BITS, -1)
    unequal = lambda a, b: int(np.bitwise_count(np.bitwise_or.reduce(sketch(a) ^ sketch(b))).sum())
    assert unequal(items, items) == 0
    assert unequal(items[:900], items[100:]) <= minhash_dedup.MOST_UNEQUAL  # they share 80 %
    assert unequal(items[:500], items[500:]) > minhash_dedup.MOST_UNEQUAL


def test_archives_of_other_versions_are_read_whole(spark, tmp_path):
    def record(version, name, body):
        return (f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{name}>\r\n"
                f"Content-Length: {len(body) + 19}\r\n\r\nHTTP/1.1 200 OK\r\n\r\n{body}\r\n\r\n")

    (tmp_path / "old").write_text("".join(record("1.0", k, f"old {k}") for k in range(3)), newline="")
    (tmp_path / "new").write_text("".join(record("1.1", k, f"new {k}") for k in range(3, 5)), newline="")
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert sorted(bytes(r.payload) for r in rows) == [b"new 3", b"new 4", b"old 0", b"old 1", b"old 2"]
    (tmp_path / "broken").write_text("WARC/1.0\r\nWARC-Type: response\r\n\r\nno length", newline="")
    with pytest.raises(Exception, match="not a WARC record"):
        warc.read_archives(spark, str(tmp_path)).collect()
