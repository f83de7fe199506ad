"""Quality rules: repetition, and divergence from how a language usually looks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm import tables

_SPACE = " \t\n\x0b\f\r"
WINDOW = 5
MIN_WORDS = 10
#: Most words in repeated windows, in percent of all words.
MAX_REPEATED = 20
#: Texts with fewer characters or words say too little for a histogram.
GUARD_CHARS = 200
GUARD_WORDS = 50
#: Largest Jensen-Shannon distances (0 to 1) to the language's mean histograms.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.45
#: A text may not pass both of these lower limits: it looks odd and lacks common words.
BOTH_DISTANCES = (0.13, 0.215)
#: The most common words of each language that has a reference.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich".split(),
    "en": "the of and to in a is that for it".split(),
    "es": "de la que el en y a los se del".split(),
    "fr": "de la le et les des en un du une".split(),
}


def _lacking(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _by_language(lang: Column, values: dict[str, list]) -> Column:
    """The array that `values` has for the language, or null."""
    out = F.lit(None)
    for k, v in values.items():
        out = F.when(lang == k, F.array(*map(F.lit, v))).otherwise(out)
    return out


def _counts(rows: DataFrame) -> DataFrame:
    """Add the words, their counts and both histograms to rows with lang and text."""
    trimmed = F.btrim("text", F.lit(_SPACE))
    usual = sorted({w for words in COMMON_WORDS.values() for w in words})
    # Most characters are small letters and spaces. The classes are counted in the rest.
    split = rows.select(
        "*", F.when(trimmed != "", F.split(trimmed, r"[ \t-\r]+"))
        .otherwise(F.array().cast("array<string>")).alias("words"),
        F.regexp_replace("text", r"[a-z \t-\r]+", "").alias("rare"))
    sized = split.select(
        "*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _lacking(F.col("rare"), r"[#*$%&|<>]+").alias("n_symbols"),
        _lacking(F.col("rare"), "[A-Z]+").alias("capitals"),
        _lacking(F.col("rare"), "[0-9]+").alias("digits"),
        _lacking(F.col("rare"), r"""[.,;:!?'"()-]+""").alias("marks"),
        F.least(F.octet_length("rare") - F.length("rare"), F.length("rare")).alias("accents"),
        F.filter("words", lambda w: w.isin(usual)).alias("known"),
        _by_language(F.col("lang"), COMMON_WORDS).alias("list"))
    counted = sized.withColumn("hits", F.transform(
        "list", lambda w: F.size("known") - F.size(F.array_remove("known", w))))
    spaces = F.length("text") - F.col("word_chars")
    parts = [spaces, *map(F.col, ("n_symbols", "capitals", "digits", "marks", "accents"))]
    rest = F.greatest(F.lit(0), F.length("text") - sum(parts[1:], parts[0]))
    others = F.col("n_words") - F.aggregate("hits", F.lit(0), lambda a, b: a + b)
    return counted.select(
        *rows.columns, "words", "n_words", "word_chars", "n_symbols",
        F.array(*(c.cast("double") for c in (*parts, rest))).alias("classes"),
        F.concat(F.col("hits").cast("array<double>"), F.array(others.cast("double")))
        .alias("common"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda c: c / total)


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of a histogram to a reference of shares, 0 to 1."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = F.zip_with(_shares(counts), reference,
                       lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def _long_enough() -> Column:
    return (F.col("n_chars") >= GUARD_CHARS) & (F.col("n_words") >= GUARD_WORDS)


def language_references(measured: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Per language, the mean shares of its character classes and common words.

    All texts long enough for the guards count, each with the same weight. There
    is a result for each language of COMMON_WORDS at most, however many texts.
    """
    shares = (measured.filter(F.col("lang").isin(*COMMON_WORDS)).filter(_long_enough())
              .select("lang", _shares(F.col("classes")).alias("c"),
                      _shares(F.col("common")).alias("w")))
    words = max(map(len, COMMON_WORDS.values())) + 1
    means = shares.groupBy("lang").agg(
        F.array(*(F.avg(F.get("c", F.lit(k))) for k in range(7))).alias("c"),
        F.array(*(F.avg(F.get("w", F.lit(k))) for k in range(words))).alias("w"))
    return {r.lang: (r.c, r.w) for r in means.collect()}


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words in windows that the text has twice or more.

    Windows are compared by 64-bit hashes. Where all differ, nothing is sorted.
    """
    word = lambda i, k: F.get("keys", i + k)
    keyed = rows.withColumn("keys", F.transform("words", lambda w: F.xxhash64(w)))
    hashed = keyed.withColumn("hashes", F.when(
        F.col("n_words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW),
                    lambda i: F.xxhash64(*(word(i, k) for k in range(WINDOW))))))
    pairs = hashed.withColumn("pairs", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    near = lambda p, k: F.coalesce(F.get("pairs", k)["h"] == p["h"], F.lit(False))
    places = pairs.withColumn("places", F.sort_array(F.transform(
        F.filter("pairs", lambda p, k: near(p, k - 1) | near(p, k + 1)), lambda p: p["i"])))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"),
                              (i + WINDOW).alias("end")), lambda a: a["n"])
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def measure(texts: DataFrame) -> DataFrame:
    """Replace the text of rows with lang and text by its counts and histograms."""
    rows = texts.withColumn("text", F.coalesce("text", F.lit("")))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    counted = _repeated_words(_counts(rows).withColumn("lines", lines))
    return counted.select(
        *(c for c in texts.columns if c != "text"), F.length("text").alias("n_chars"), "n_words",
        "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", "classes", "common")


def decide(measured: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    """Add base_failed, both distances and kept to measured texts.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED percent of
    the words in repeated windows. kept: not base_failed, and the histograms no
    farther from the language's references than allowed. A text below the guards,
    or in a language without a reference (null included), is judged by the base
    rules alone.
    """
    far = [F.when(_long_enough(), distance(F.col(c), _by_language(
               F.col("lang"), {k: v[n] for k, v in references.items()})))
           if references else F.lit(None).cast("double")
           for n, c in enumerate(("classes", "common"))]
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    a, b = F.col("class_distance"), F.col("word_distance")
    odd = ((a > MAX_CLASS_DISTANCE) | (b > MAX_WORD_DISTANCE)
           | ((a > BOTH_DISTANCES[0]) & (b > BOTH_DISTANCES[1])))
    # Always true. It keeps a filter on the verdict from being moved below the steps
    # above, where each element of an array would work out the whole array again.
    once = F.monotonically_increasing_id() >= 0
    judged = measured.select("*", failed.alias("base_failed"), far[0].alias("class_distance"),
                             far[1].alias("word_distance"))
    return judged.select("*", (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False)) & once)
                         .alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and decision for each document. A null text has no words."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = measure(docs).checkpoint()  # some numbers for each text, but no text
    return decide(measured, language_references(measured)).drop("lang", "classes", "common")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the rules, with all their columns."""
    own = docs.select("lang", "text", F.struct(*docs.columns).alias("row"))
    references = language_references(measure(own.select("lang", "text")))
    return decide(measure(own), references).filter("kept").select("row.*")
