"""Licence notices in texts, found through an index of their rare words and those words' places."""

from __future__ import annotations

import json
import math
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import tables

#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {
    "apache license": "apache",
    "general public license": "gpl",
    "mit license": "mit",
}
#: Usual notices by licence: the template's words, and a phrase that must stand in the text.
TEMPLATES = {
    "agpl-3.0": ("licensed under the gnu affero general public license version 3",
                 "affero general public license"),
    "all-rights-reserved": ("all rights reserved", "all rights reserved"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "bsd": ("redistribution and use in source and binary forms with or without modification "
            "are permitted provided that the following conditions are met",
            "redistribution and use in source and binary forms"),
    "cc-by": ("licensed under cc by 4 0", "cc by 4 0"),
    "cc-by-creative": ("this work is licensed under a creative commons attribution 4 0 "
                       "international license", "creative commons attribution 4 0"),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc 4 0"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "cc by sa 4 0"),
    "gpl-2.0": ("licensed under the gnu general public license version 2",
                "general public license version 2"),
    "gpl-3.0": ("licensed under the gnu general public license version 3",
                "general public license version 3"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose "
            "with or without fee is hereby granted", "permission to use copy modify"),
    "lgpl": ("licensed under the gnu lesser general public license",
             "lesser general public license"),
    "mit": ("released under the mit license", "mit license"),
    "mit-text": ("permission is hereby granted free of charge to any person obtaining a copy of "
                 "this software and associated documentation files the software to deal in the "
                 "software without restriction", "permission is hereby granted free of charge"),
    "mpl-2.0": ("subject to the terms of the mozilla public license v 2 0",
                "mozilla public license"),
}
#: Share of a template's weight that must stand at the right places.
MIN_SCORE = 0.6

_WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain(text: Column) -> Column:
    """The text's words in lower case, with one space between them."""
    return F.btrim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _WORD_BREAK, " "))


def _words(text: Column) -> Column:
    return F.split(_plain(text), " ")


def _places(phrase: str) -> Column:
    """Positions in `words` at which the phrase's words stand consecutively."""
    first, *rest = phrase.split()
    follows = lambda i: reduce(lambda a, b: a & b,
                               (F.get("words", i + k) == w for k, w in enumerate(rest, 1)),
                               F.lit(True))
    spots = F.transform("words", lambda w, i: F.when((w == first) & follows(i), i))
    both = F.array_contains("words", first) & F.array_contains("words", phrase.split()[-1])
    return F.when(both, F.array_compact(spots)).otherwise(F.array().cast("array<int>"))


def word_weights(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Weight of each word of the vocabulary: 1, and more the fewer of `texts` have it.

    There are as many results as the vocabulary has words, however many texts.
    """
    seen = F.array_intersect("words", _data(vocabulary, "array<string>"))
    # The empty word counts all texts.
    counts = dict(texts.select(F.explode(F.concat(seen, F.array(F.lit("")))).alias("word"))
                  .groupBy("word").count().collect())
    total = counts.get("", 0)
    return {w: 1 + math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def _data(value: object, kind: str) -> Column:
    """A constant of any size as one literal."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def rare_words(template: list[str], weights: dict[str, float]) -> list[str]:
    """The rarest words of a template, without which less than MIN_SCORE of its weight is left.

    A text that fits the template therefore has at least one of them in its place.
    """
    times, rare = Counter(template), []
    total = left = sum(weights[w] for w in template)
    for word in sorted(times, key=lambda w: (-weights[w], w)):
        if left < MIN_SCORE * total - 1e-9:
            break
        rare.append(word)
        left -= times[word] * weights[word]
    return rare


def _fits(texts: DataFrame, templates: list[tuple[str, list[str], str]],
          weights: dict[str, float]) -> DataFrame:
    """`texts` with `fits`: an array of (t, share), for each template t and place it may stand at."""
    postings: dict[str, list[dict[str, int]]] = {}
    notices = []
    for t, (_, words, phrase) in enumerate(templates):
        total, rare = sum(weights[w] for w in words), set(rare_words(words, weights))
        notices.append({"phrase": f" {phrase} ", "words": [
            {"w": w, "share": weights[w] / total} for w in words]})
        for k, word in enumerate(words):
            if word in rare:
                postings.setdefault(word, []).append({"t": t, "k": k})
    index = _data(postings, "map<string, array<struct<t: int, k: int>>>")
    notice = _data(notices, "array<struct<phrase: string, words: array<struct<w: string, share: double>>>>")
    rarest_first = sorted(postings, key=lambda w: (-weights[w], w))

    starts = lambda i: F.transform(index[F.get("words", i)], lambda p: F.struct(
        p["t"].alias("t"), (i - p["k"]).alias("start")))
    in_place = lambda start: lambda x, k: F.when(F.get("words", start + k) == x["w"], x["share"])
    share = lambda s: F.aggregate(
        F.array_compact(F.transform(notice[s["t"]]["words"], in_place(s["start"]))), F.lit(0.0),
        lambda a, x: a + x)
    return (texts
            .withColumn("rare", F.array_intersect(_data(rarest_first, "array<string>"), "words"))
            .withColumn("spots", F.when(F.size("rare") > 0, F.array_compact(F.transform(
                "words", lambda w, i: F.when(F.array_contains("rare", w), i)))))
            .withColumn("starts", F.array_distinct(F.flatten(F.transform("spots", starts))))
            .withColumn("named", F.filter(
                F.array_distinct(F.transform("starts", lambda s: s["t"])),
                lambda t: F.contains("plain", notice[t]["phrase"])))
            .withColumn("fits", F.transform(
                F.filter("starts", lambda s: F.array_contains("named", s["t"])),
                lambda s: F.struct(s["t"].alias("t"), F.least(F.lit(1.0), share(s)).alias("share")))))


def scan(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) per text.

    Base labels come from PHRASES, with the number of places where one stands and
    the first and last of them. The other labels are those of the templates whose
    words fit the text at one alignment with a score of MIN_SCORE or more, and whose
    key phrase stands in the text. Each word counts by its rarity in `docs`, and at
    least by 1. The score is the best fit, or 1 if a phrase was found, or else 0.

    An index lists where each template's rarest words stand in it. A text's words are
    looked up there, and each place found gives an alignment of text and template.

    `docs` has id and text. A null text has no words. Every row is returned, also
    with a null or repeated id. `notices` has label, template and phrase, such as whole
    licence texts with a phrase that must stand in them; without it, TEMPLATES are
    used. It is small enough for every task to hold. Its rows with a null, or without
    words in the template or phrase, find nothing.
    """
    if notices is None:
        templates = [(label, t.split(), phrase) for label, (t, phrase) in TEMPLATES.items()]
    else:
        templates = [(r.label, r.words, " ".join(r.phrase)) for r in notices.select(
            "label", _words(F.col("template")).alias("words"), _words(F.col("phrase")).alias("phrase"))
            .dropna().collect() if r.words[0] and r.phrase[0]]

    plain = docs.select("id", F.concat(F.lit(" "), _plain(F.coalesce("text", F.lit(""))),
                                       F.lit(" ")).alias("plain"))
    split = plain.withColumn("words", F.split(F.btrim("plain"), " "))
    weights = word_weights(split, sorted({w for _, words, _ in templates for w in words}))
    n_words = F.when(F.get("words", F.lit(0)) == "", 0).otherwise(F.size("words")).cast("long")
    found = _fits(split, templates, weights).select(
        "id", "fits", n_words.alias("n_words"),
        *(_places(p).alias(f"p{k}") for k, p in enumerate(PHRASES)))
    spots = F.concat(*(F.col(f"p{k}") for k in range(len(PHRASES))))
    base = F.array_compact(F.array(*(F.when(F.size(f"p{k}") > 0, F.lit(label))
                                     for k, label in enumerate(PHRASES.values()))))
    names = _data([label for label, _, _ in templates], "array<string>")
    more = F.coalesce(F.transform(F.filter("fits", lambda f: f["share"] >= MIN_SCORE),
                                  lambda f: names[f["t"]]), F.array().cast("array<string>"))
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max(F.transform("fits", lambda f: f["share"])), F.lit(0.0))
    return found.select(
        "id", "n_words", F.size(spots).cast("long").alias("n_base"),
        F.array_min(spots).cast("long").alias("first_word"),
        F.array_max(spots).cast("long").alias("last_word"), text(base).alias("base_labels"),
        text(F.concat(base, more)).alias("labels"),
        F.when(F.size(spots) > 0, 1.0).otherwise(best).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    docs = tables.read(spark, folder, "documents")
    return scan(docs.select(F.col("doc_id").alias("id"), "text")).withColumnRenamed("id", "doc_id")
