"""The corpus operators against brute force, round trips and held-out rows.

All texts and pages here are made up for the tests.
"""

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from valuelens.llm import (components, decontamination, jaccard_join, license_scan, mixing,
                           paragraph_dedup, quality, sharding, tables, token_counts, toxicity, warc)

VOCABULARY = [a + b for a in "bcdfglmnprst" for b in ("a", "ero", "in", "olu", "ust", "é")]
# The result's names, to see that extra columns of the same name do no harm.
SCHEMA = "doc_id long, text string, lang string, source string, n_words int, shard string, kept int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(n))


def edited(text, *places):
    words = text.split(" ")
    for k in places:
        words[k] = "edited"
    return " ".join(words)


LONG = prose(1, 100)
TEXTS = [
    (1, LONG), (2, LONG), (3, edited(LONG, 40)), (4, edited(LONG, 40, 80)), (5, prose(2, 100)),
    (6, ""), (7, None), (8, "  \n\t"), (9, "two words"), (10, "TWO  words"),
    (11, prose(3, 30) + "\n" + LONG), (12, prose(4, 3000)), (12, prose(4, 3000)),
    (None, LONG), (13, "Licensed under the Apache License, Version 2.0."), (14, "a b a b " * 40),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, lang, source, 0, "x", 1) for (i, t), lang, source in
            zip(TEXTS, itertools.cycle(["en", "fr", None]), itertools.cycle(["a", "a", None]))]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 20)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(found.collect()) == dict.fromkeys(range(1, 21), 1) | dict.fromkeys(
        range(100, 140), 100)


def test_near_duplicates_equal_all_pairs(docs):
    got = {r.id: (r.n_shingles, r.component)
           for r in jaccard_join.near_duplicates(docs).collect()}
    sets = {}
    for i, t in TEXTS:
        w = [x.lower() for x in words_of(t)]
        sets[i] = ({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4
                   else {tuple(w)} if w else set())
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a, b in itertools.permutations(group, 2):
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert got == {i: (len(s), group.get(i)) for i, s in sets.items()}


def test_hot_groups_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("valuelens.llm.similar_sets.BLOCK", 7)
    rows = [(k, edited(LONG, k)) for k in range(60)] + [(100 + k, prose(k + 50, 60)) for k in range(9)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.component for r in found.collect()} == {k: 0 for k in range(60)} | {
        100 + k: 100 + k for k in range(9)}


def test_thinned_rows_keep_all_wanted_ids(spark):
    left = tables.thinned(spark.range(3000), spark.range(0, 3000, 10))
    ids = {r.id for r in left.collect()}
    assert ids >= set(range(0, 3000, 10)) and len(ids) < 330
    assert tables.thinned(spark.range(30), spark.range(0)).count() == 0


def test_one_of_each_group_stays(docs):
    left = jaccard_join.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 5, 6, 7, 8, 9, 11, 12, 13, 14]


def test_quality_counts_equal_plain_python(docs):
    measured = quality.measure(docs.select("doc_id", "lang", "text"))
    rows = quality.decide(measured, quality.language_references(measured)).collect()
    assert len(rows) == len(TEXTS)
    text = dict(TEXTS)
    for r in rows:
        t = text[r.doc_id] or ""
        w = words_of(t)
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        repeated = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(5)} \
            if len(w) < 1000 else set()
        lines = [x for x in t.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        failed = len(w) < 10 or 100 * len(repeated) > 20 * len(w)
        assert r.base_failed == failed and not (failed and r.kept)
    assert quality.good_documents(docs).columns == docs.columns


def test_quality_rejects_what_looks_unlike_its_language(spark):
    usual = ["the", "of", "and", "to"]
    normal = [" ".join(w for p in zip(prose(k, 80).split(), itertools.cycle(usual)) for w in p)
              for k in range(30)]
    junk = " ".join(w + "$$$" for w in prose(99, 120).split())
    docs = spark.createDataFrame([(k, "en", t) for k, t in enumerate([*normal, junk])],
                                 "doc_id long, lang string, text string")
    assert sorted(r.doc_id for r in quality.good_documents(docs).collect()) == list(range(30))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [t for _, t in TEXTS] + [
        "it's  we'll\n\n x y　z   end  ", "<|endoftext|> a<|endoftext|>", "12345 3/4 ١٢",
        "你好\U0001f600\U0001f600 ok\x1c\x85", "don't DON'T '" + "ab" * 500, " ", "\n \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    plain = Tokenizer.from_file(path)
    assert got == {k: (len((t or "").encode()), len(plain.encode(t or "").ids))
                   for k, t in enumerate(texts)}


def test_toxicity_of_unseen_texts_and_spellings(spark):
    rng = random.Random(5)
    texts, labels = [], []
    for k in range(400):
        words = prose(k, 40).split()
        toxic = k % 4 == 0
        for _ in range(3 * toxic):
            words[rng.randrange(40)] = rng.choice(["grobnik", "zwurfel", "kwaxotl"])
        texts.append(" ".join(words))
        labels.append(int(toxic))
    model = toxicity.train([t.encode() for t in texts[:300]], labels[:300])
    rows = [*enumerate(texts[300:]), (1000, prose(7, 30) + " grobniks"), (1001, None), (1002, "")]
    got = dict(toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect())
    right = [(got[k] >= toxicity.THRESHOLD) == bool(y) for k, y in enumerate(labels[300:])]
    assert np.mean(right) > 0.95
    assert got[1000] > 0.3 > got[1001] == got[1002] >= 0


def test_quotes_with_other_numbers_and_names(spark):
    item = "A train leaves the old station at 9 and Peter walks 12 km to meet it before 9 tonight."
    other = item.replace("9", "7").replace("Peter", "Maria").replace("12", "30")
    mixed_up = other.replace("before 7", "before 8")
    benchmark = spark.createDataFrame([(0, item), (1, None), (2, "short one"), (0, item)],
                                      "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"{prose(1, 30)} {item} {prose(2, 9)}"), (2, f"{prose(3, 30)} {other}"), (3, mixed_up),
         (4, prose(5, 200)), (5, None), (6, ""), (7, "1 2 3 4 5 6 7 8 9 10 11 12"), (None, item)],
        "doc_id long, text string")
    found = decontamination.quoted_items(docs, benchmark).collect()
    assert {(r.id, r.item_id) for r in found} == {(1, 0), (2, 0)}
    left = decontamination.without_quotes(docs, benchmark).collect()
    assert {r.doc_id for r in left} == {None, 3, 4, 5, 6, 7}


def test_items_shorter_than_a_window_match_whole(spark):
    benchmark = spark.createDataFrame(
        [(0, "What is 7 times 8?"), (1, "photosynthesis"), (2, " "), (3, "Name the largest planet.")],
        "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"{prose(1, 30)} what is 7 times 8 {prose(2, 9)}"), (2, "What is 9 times 8?"),
         (3, "photosynthesis"), (4, f"{prose(3, 9)} Photosynthesis! name the largest planet"),
         (5, "name the largest, planet"), (6, "what is 7 times"), (7, ""), (8, None)],
        "doc_id long, text string")
    found = decontamination.quoted_items(docs, benchmark).collect()
    assert {(r.id, r.item_id, r.share) for r in found} == {
        (1, 0, 1.0), (3, 1, 1.0), (4, 1, 1.0), (4, 3, 1.0), (5, 3, 1.0)}


def test_short_quotes_of_long_items(spark):
    item = prose(1, 300).split()
    docs = [(1, f"{prose(2, 40)} {' '.join(item[100:113])} {prose(3, 40)}"),
            (2, f"{prose(4, 40)} {' '.join(item[100:112])} {prose(5, 40)}")]
    found = decontamination.quoted_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert [r.id for r in found.collect()] == [1]


def test_quotes_with_one_inconsistent_value(spark):
    item = f"so {prose(1, 8)} 25 {prose(2, 30)} 25 {prose(3, 8)}"
    copy = item.replace("25", "31", 1)
    found = decontamination.quoted_items(
        spark.createDataFrame([(1, copy)], "doc_id long, text string"),
        spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert [(r.id, r.share) for r in found] == [(1, 38 / 44)]


def test_each_prefix_of_the_schedule_keeps_the_weights():
    slots = mixing.slots_of_weights({"a": 0.61, "b": 0.3, "c": 0.085, "d": 0.005}, 200)
    order = mixing.schedule(slots)
    done = dict.fromkeys(slots, 0)
    for at, (source, block, slot) in enumerate(order, 1):
        assert slot == at - 1 and block == done[source]
        done[source] += 1
        assert all(abs(done[s] - at * n / 200) < 1 for s, n in slots.items())
    assert done == slots


def test_targets_hold_among_many_sources(spark, monkeypatch):
    assert mixing.slots_of_weights({"a": 0.5} | {str(k): 0.5 / 999 for k in range(999)})["a"] == 5000
    monkeypatch.setattr(mixing, "BLOCK_BYTES", 10)
    monkeypatch.setattr(mixing, "SPAN", 100)
    small = {str(k): (1 + k % 5) / 3600 for k in range(600)}
    weights = {"a": 0.5} | small
    total = sum(weights.values())
    names = ["a"] * 6000 + [s for s in small for _ in range(12)]
    docs = spark.createDataFrame([(k, "x" * 10, s) for k, s in enumerate(names)],
                                 "doc_id long, text string, source string")
    placed = mixing.place(docs, weights).select("source", "block", "slot").distinct().collect()
    assert len({r.slot for r in placed}) == len(placed)
    # At its slot, a source has had `block` blocks and its weight asks for `due`.
    for r in placed:
        due = r.slot * weights[r.source] / total
        assert -1 < due - r.block < (1 if r.source == "a" else 1.05)


def test_queued_blocks_take_the_next_free_turn(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SPAN", 7)
    rng = np.random.default_rng(3)
    times = sorted(np.concatenate([rng.uniform(0, 90, 60), rng.uniform(40, 44, 30), [200.5]]).tolist())
    blocks = spark.createDataFrame([("a", k, t) for k, t in enumerate(times)],
                                   "own string, block long, time double")
    free, want = 0, {}
    for k, time in enumerate(times):
        want[k] = max(free, int(time))
        free = want[k] + 1
    assert {r.block: r.turn for r in mixing.queued(blocks).collect()} == want


def test_mixing_keeps_all_rows(docs, spark):
    assert sorted(map(str, mixing.mixed(docs).collect())) == sorted(map(str, docs.collect()))
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_shards_fit_and_only_large_ones_split(spark):
    docs = spark.createDataFrame([(k, "x" * (900 if k % 50 == 0 else 40)) for k in range(600)]
                                 + [(1000, "y" * 5000), (None, None)], "doc_id long, text string")
    rows = sharding.assign(docs, 1000).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.bytes)
    assert len(rows) == 602
    assert all(sum(b) <= 1000 or b == [5000] for b in shards.values())
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)
    assert {r.shard for r in sharding.assign(docs).collect()} == {"s"}


def test_shards_keep_the_order_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_BYTES", 200)
    docs = spark.createDataFrame([(k, "x" * 40, "ab"[k % 3 == 0]) for k in range(300)],
                                 "doc_id long, text string, source string")
    weights = {"a": 1, "b": 3}
    order = [r.doc_id for r in mixing.mixed(docs, weights).collect()]
    shards = {}
    for r in sharding.sharded(mixing.mixed(docs), 3000, weights).collect():
        shards.setdefault(r.shard, []).append(r.doc_id)
    assert len(shards) > 3 and sum(map(len, shards.values())) == 300
    assert all(ids == sorted(ids, key=order.index) for ids in shards.values())


def test_shards_take_the_order_that_the_mix_left(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_BYTES", 200)
    docs = spark.createDataFrame([(k, "x" * 40, "ab"[k % 3 == 0]) for k in range(300)],
                                 "doc_id long, text string, source string")
    mix = corpus_pipeline.mix_sources(spark, docs, "")
    # Turned round, the order can only come from the stage before.
    turned = mix.withColumn(corpus_pipeline.MIX_SLOT, -mix[corpus_pipeline.MIX_SLOT])
    slots = {r.doc_id: r[corpus_pipeline.MIX_SLOT] for r in turned.collect()}
    got = corpus_pipeline.cut_shards(spark, turned, "")
    ids = [r.doc_id for r in got.collect()]
    assert got.columns == [*docs.columns, "shard"]
    assert ids == sorted(slots, key=lambda k: (slots[k], k))


def test_licence_notices(docs):
    rows = {r.id: r for r in license_scan.scan(docs.select(F.col("doc_id").alias("id"), "text"))
            .collect()}
    r = rows[13]
    assert (r.n_words, r.n_base, r.first_word, r.last_word) == (8, 1, 3, 3)
    assert (r.base_labels, r.labels, r.score) == ("apache", "apache,apache-2.0", 1.0)
    assert (rows[7].n_words, rows[7].n_base, rows[7].first_word, rows[7].labels) == (0, 0, None, "")


def test_a_key_phrase_alone_is_no_notice(spark):
    template, phrase = license_scan.TEMPLATES["bsd"]
    others = template.removeprefix(phrase).replace(" are ", " ")
    # All words after the phrase are equally rare, and one of them stands far from it.
    rows = [(1, template), (2, f"{phrase} {prose(1, 30)} are"), (3, others),
            (4, " ".join(reversed(phrase.split()))), *((k, prose(k, 30)) for k in range(5, 9))]
    found = {r.id: r for r in license_scan.scan(
        spark.createDataFrame(rows, "id long, text string")).collect()}
    assert (found[1].labels, found[2].labels) == ("bsd", "")
    assert found[1].score > 0.99 and 0 < found[2].score < license_scan.MIN_SCORE


def test_a_notice_in_every_text_keeps_its_label(spark):
    template, _ = license_scan.TEMPLATES["bsd"]
    rows = [(k, f"{prose(k, 20)}. {template.capitalize()}: {prose(k + 50, 20)}") for k in range(6)]
    found = license_scan.scan(spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.labels for r in found} == {"bsd"} and min(r.score for r in found) > 0.99


def test_licence_scores_equal_every_alignment_of_every_template(spark):
    rng = random.Random(7)
    # Made-up licences, one of them as long as a full licence text.
    notices = [("long", prose(70, 2000), prose(70, 3)), ("short", "Do as you please.", "as you please"),
               ("long", prose(71, 40), prose(71, 2)), ("none", "", "x"), ("null", None, "x"), (None, "a b", "a b")]
    texts = []
    for k in range(40):
        words = rng.choice(notices[:3])[1].split()
        for _ in range(int(len(words) * rng.choice([0, 0.2, 0.4, 0.5]))):
            words[rng.randrange(3, len(words)) if len(words) > 4 else 0] = rng.choice(["please", "other"])
        texts.append(f"{prose(k, rng.randrange(30))} {' '.join(words)} {prose(k + 99, 9)}")
    rows = [*enumerate(texts), (None, None), (99, ""), (99, "do as you please " * 2)]
    frame = spark.createDataFrame(notices, "label string, template string, phrase string")
    got = sorted(((r.id, r.labels, r.score) for r in license_scan.scan(
        spark.createDataFrame(rows, "id long, text string"), frame).collect()), key=repr)

    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    sets = [set(split(t)) for _, t in rows]
    weight = lambda w: 1 + math.log((len(rows) + 1) / (sum(w in s for s in sets) + 1))
    known = [(label, split(t), " ".join(split(p))) for label, t, p in notices[:3]]
    weights = {w: weight(w) for _, t, _ in known for w in t}
    want = []
    for i, text in rows:
        words, labels, best = split(text), set(), 0.0
        for label, template, phrase in known:
            if f" {phrase} " in f" {' '.join(words)} ":
                total = sum(weights[w] for w in template)
                share = max(sum(weights[w] for k, w in enumerate(template)
                                if 0 <= s + k < len(words) and words[s + k] == w) / total
                            for s in range(-len(template), len(words)))
                labels |= {label} if share >= license_scan.MIN_SCORE else set()
                best = max(best, share)
        want.append((i, ",".join(sorted(labels)), best))
    want.sort(key=repr)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    # Below the least score, alignments without a rare word need not be looked at.
    fits = [(g[2], w[2]) for g, w in zip(got, want) if w[2] >= license_scan.MIN_SCORE]
    assert all(math.isclose(g, w) for g, w in fits) and 5 < len(fits) < len(want) - 5


def test_repeated_paragraphs(docs):
    found = paragraph_dedup.repeated_paragraphs(docs.filter("doc_id <> 12")).collect()
    assert {(r.id, r.paragraph, r.removed) for r in found} == {
        (1, 0, False), (2, 0, True), (3, 0, True), (4, 0, True), (11, 1, True)}


def test_repeated_passages_across_lines_and_inside_them(spark):
    passage = prose(1, 50).split()
    wrapped = lambda n: "\n".join(" ".join(passage[k:k + n]) for k in range(0, 50, n))
    rows = [(1, f"{prose(2, 9)}\n{wrapped(12)}"), (2, f"{wrapped(7)}\n{prose(3, 9)}"),
            (3, f"{prose(4, 200)} {' '.join(passage)} {prose(5, 200)}"), (4, prose(6, 300))]
    found = paragraph_dedup.repeated_paragraphs(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.removed) for r in found} == {(1, False), (2, True), (3, True)}
    texts = {k: t.split() for k, t in rows}
    assert all(" ".join(texts[r.id][r.first_word:r.first_word + r.words]) in " ".join(passage)
               for r in found)


def test_archives_round_trip_with_segments(spark, tmp_path):
    marker = "x" * 90 + warc.VERSION + "\r\n\r\nbody é"
    pages = [(1, "http://a.example/", "é" * 700), (2, None, "é" * 700), (3, "http://b.example/\r\nx", marker),
             (4, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", "é" * 700), (7, "u", marker)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_pages(frame, path, segment=150)
    rows = warc.read_archives(spark, path).collect()
    assert all(r.sound for r in rows) and len(rows) == len(pages)
    got = {int(r.record_id.split(":")[2]): r for r in rows if r.record_id.startswith("urn:page")}
    for page, _, html in pages:
        if page in (2, 7):
            assert (got[page].record_type, got[page].refers_to) == (
                "revisit", f"urn:page:{ {2: 1, 7: 3}[page]}")
            assert got[page].stated == len(html.encode())
        elif page:
            assert bytes(got[page].payload).decode() == (html or "")
            assert got[page].digest == hashlib.sha256((html or "").encode()).hexdigest()


def test_pipeline_stages_take_odd_and_empty_tables(docs, spark, tmp_path):
    spark.createDataFrame([(0, prose(2, 100))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, str(tmp_path))
            slot = [corpus_pipeline.MIX_SLOT] if name == "source mixing" else []
            assert out.columns == docs.columns + slot or name == "sharding"
            assert out.count() <= rows.count()
