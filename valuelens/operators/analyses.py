"""Price/performance analyses over the clean model, score and price tables.

The central metric is the value score: a model's mean benchmark score divided
by the blended cost of its latest price, where blended cost is the mean of
input and output cost per million tokens. A free model has a null value
score. Every function takes and returns DataFrames and leaves its inputs
unchanged; ranks use unrounded values and rounding is applied last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens import settings
from valuelens.functions import (
    blended_cost,
    exact_mean,
    label_position,
    pct_change,
    round_half_away,
    safe_ratio,
)
from valuelens.operators.lookup import join_lookup, maybe_broadcast
from valuelens.operators.ranking import latest_by, materialize, order_statistics, rank_desc


# ---------------------------------------------------------------- building blocks

def latest_price(prices: DataFrame) -> DataFrame:
    """Per model, the price row with the greatest effective_date, even a future one."""
    latest = latest_by(prices, ["model_id"], "effective_date",
                       ["input_cost_per_1m", "output_cost_per_1m", "currency"])
    return latest.select("model_id", "input_cost_per_1m", "output_cost_per_1m", "currency",
                         "effective_date", blended_cost().alias("avg_cost_per_1m"))


def avg_score(scores: DataFrame) -> DataFrame:
    """Plain mean of all score rows per model; every row counts once."""
    return scores.groupBy("model_id").agg(exact_mean("score").alias("avg_score"),
                                          F.count(F.lit(1)).alias("score_rows"))


def mapping_table(spark: SparkSession, mapping: Mapping[str, str | Sequence[str]] | None = None
                  ) -> DataFrame:
    """Suite-to-category table from a mapping; a value may be one suite or a list of suites."""
    mapping = settings.CATEGORY_OF_SUITE if mapping is None else mapping
    rows = []
    for k, v in mapping.items():
        if isinstance(v, str):
            rows.append((k, v))
        else:  # category -> suites
            rows.extend((suite, k) for suite in v)
    return spark.createDataFrame(rows, "benchmark_name string, category string")


def categorized_scores(scores: DataFrame, categories: DataFrame) -> DataFrame:
    """Score rows with their category; suites without a category are left out."""
    return join_lookup(scores, categories.select("benchmark_name", "category"), "benchmark_name")


def category_scores(scores: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean score and row count per model and category."""
    return (categorized_scores(scores, categories)
            .groupBy("model_id", "category")
            .agg(exact_mean("score").alias("category_score"),
                 F.count(F.lit(1)).alias("score_rows")))


def latest_suite_scores(scores: DataFrame) -> DataFrame:
    """Per model and suite, the score recorded last and how many dates were recorded.

    A clean table holds one score per model, suite and date, so the latest
    date is unique; date and score are fixed-width, which keeps this a hash
    aggregate over the largest table.
    """
    return (scores.groupBy("model_id", "benchmark_name")
            .agg(F.max("recorded_date").alias("recorded_date"),
                 F.max_by("score", "recorded_date").alias("score"),
                 F.count(F.lit(1)).alias("dates_recorded")))


def tier_intervals(tiers: DataFrame) -> DataFrame:
    """Each tier as the half-open cost interval (lower, upper] it takes.

    A model falls in the first tier, by tier_order, whose bound is at least
    its cost, so a tier starts above the largest bound of the tiers before
    it; a tier after an unbounded one is never reached.
    """
    before = Window.orderBy("tier_order").rowsBetween(Window.unboundedPreceding, -1)
    return tiers.select(
        "tier", "tier_order",
        F.col("max_cost_per_1m").alias("_upper"),
        F.max("max_cost_per_1m").over(before).alias("_lower"),
        F.coalesce(F.max(F.col("max_cost_per_1m").isNull().cast("int")).over(before),
                   F.lit(0)).alias("_closed"),
    )


def assign_tier(df: DataFrame, tiers: DataFrame, cost: str = "avg_cost_per_1m") -> DataFrame:
    """Adds price_tier and tier_order from the tier table by inclusive upper bounds."""
    intervals = maybe_broadcast(tier_intervals(tiers))
    c = F.col(cost)
    cond = ((F.col("_closed") == 0)
            & (F.col("_lower").isNull() | (c > F.col("_lower")))
            & (F.col("_upper").isNull() | (c <= F.col("_upper"))))
    return (df.join(intervals, cond, "left")
            .withColumnRenamed("tier", "price_tier")
            .drop("_upper", "_lower", "_closed"))


def default_tiers(spark: SparkSession) -> DataFrame:
    rows = [(label, bound, i + 1) for i, (label, bound) in enumerate(settings.TIERS)]
    return spark.createDataFrame(rows, "tier string, max_cost_per_1m double, tier_order bigint")


# ---------------------------------------------------------------- model summary

def value_scores(models: DataFrame, scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Every catalogue column plus current cost, mean score and value score.

    Only models with at least one score and one price are present.
    """
    price = latest_price(prices).select("model_id", "avg_cost_per_1m")
    score = avg_score(scores).select("model_id", F.col("avg_score").alias("avg_benchmark_score"))
    catalogue = models.drop("batch_id", "loaded_at")
    return (catalogue.join(price, "model_id").join(score, "model_id")
            .withColumn("value_score", safe_ratio("avg_benchmark_score", "avg_cost_per_1m")))


def model_summary(models: DataFrame, scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Unrounded current blended cost, mean score and value score per model."""
    return value_scores(models, scores, prices).select(
        "model_id", "provider", "model_name", "tokens_per_second",
        "avg_cost_per_1m", "avg_benchmark_score", "value_score")


# ---------------------------------------------------------------- the six reports

def value_ranking(summary: DataFrame) -> DataFrame:
    """All models ranked by value score, highest first, free models last."""
    ranked = rank_desc(summary, "value_score", "value_rank")
    return ranked.select(
        "model_id", "provider", "model_name",
        round_half_away("avg_benchmark_score", 2).alias("avg_benchmark_score"),
        round_half_away("avg_cost_per_1m", 4).alias("avg_cost_per_1m"),
        round_half_away("value_score", 4).alias("value_score"),
        "value_rank",
    ).orderBy("value_rank", "model_id")


def value_ranking_history(models: DataFrame, scores: DataFrame, prices: DataFrame,
                          until: date) -> DataFrame:
    """The value ranking at the end of every month up to that of `until`, unrounded.

    Each model's months hold what became known in them. Running sums of scores and
    the last price so far then give its state, so no row is joined to all the
    months after it. Values equal to 9 places share a rank; free models come last.
    """
    month = lambda c: F.trunc(c, "month").alias("month")
    by = ["model_id", "month"]
    units = F.sum(F.col("score").cast("decimal(30,8)")).alias("units")
    scored = scores.groupBy("model_id", month("recorded_date")).agg(units, F.count("*").alias("n"))
    priced = prices.groupBy("model_id", month("effective_date")).agg(
        F.max_by(blended_cost(), F.col("effective_date")).alias("cost"))
    last = F.trunc(F.lit(until), "month")
    known = materialize(scored.join(priced, by, "full").where(F.col("month") <= last))
    every = known.groupBy("model_id").agg(F.min("month").alias("first")).select(
        "model_id", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("model_id").orderBy("month")
    state = every.join(known, by, "left").select(
        *by, F.last("cost", ignorenulls=True).over(so_far).alias("avg_cost_per_1m"),
        (F.sum("units").over(so_far).cast("double")
         / F.sum("n").over(so_far).cast("double")).alias("avg_benchmark_score"))
    valued = (state.where("avg_cost_per_1m is not null and avg_benchmark_score is not null")
              .withColumn("value_score", safe_ratio("avg_benchmark_score", "avg_cost_per_1m"))
              .withColumn("_tied", round_half_away("value_score", 9)))
    ranked = rank_desc(valued, "_tied", "value_rank", by=["month"])
    return join_lookup(ranked, models.select("model_id", "provider"), "model_id").select(
        "month", "model_id", "provider", "avg_cost_per_1m", "avg_benchmark_score", "value_score",
        "value_rank")


def best_per_tier(summary: DataFrame, tiers: DataFrame) -> DataFrame:
    """The single highest-value model of each non-empty price tier.

    Null values count lowest and ties go to the smallest model_id. The pick is
    an aggregation per tier, so a tier holding most models is combined
    map-side.
    """
    tiered = assign_tier(summary, tiers).where(F.col("price_tier").isNotNull())
    order_key = F.struct(F.col("value_score").isNull().alias("missing"),
                         (-F.col("value_score")).alias("neg_value"),
                         F.col("model_id").alias("model_id"))
    best = tiered.groupBy("price_tier", "tier_order").agg(
        F.min(F.struct(order_key.alias("k"), "provider", "model_name", "avg_benchmark_score",
                       "avg_cost_per_1m", "value_score")).alias("_b"))
    return best.select(
        "price_tier", F.col("_b.k.model_id").alias("model_id"),
        F.col("_b.provider").alias("provider"), F.col("_b.model_name").alias("model_name"),
        round_half_away("_b.avg_benchmark_score", 2).alias("avg_benchmark_score"),
        round_half_away("_b.avg_cost_per_1m", 4).alias("avg_cost_per_1m"),
        round_half_away("_b.value_score", 4).alias("value_score"),
        "tier_order",
    ).orderBy("tier_order").drop("tier_order")


def _category_order(c: str = "category"):
    return label_position(c, settings.CATEGORY_ORDER)


def category_ranks(models: DataFrame, scores: DataFrame, categories: DataFrame) -> DataFrame:
    """(category, model_id, provider, model_name, category_score, category_rank), unrounded."""
    per = category_scores(scores, categories)
    ranked = rank_desc(per, "category_score", "category_rank", by=["category"])
    return ranked.join(models.select("model_id", "provider", "model_name"), "model_id").select(
        "category", "model_id", "provider", "model_name", "category_score", "category_rank")


def category_ranking(models: DataFrame, scores: DataFrame, categories: DataFrame) -> DataFrame:
    """Every model ranked within each category by its mean category score."""
    ranked = category_ranks(models, scores, categories)
    return (ranked.withColumn("category_score", round_half_away("category_score", 2))
            .orderBy(_category_order(), "category", "category_rank", "model_id"))


def price_evolution(models: DataFrame, prices: DataFrame) -> DataFrame:
    """Every price with its version number and percent change from the previous price.

    Windows run per model; a model's price history has one row per
    effective date, so no window partition grows with the data volume.
    """
    w = Window.partitionBy("model_id").orderBy("effective_date")
    cost = blended_cost()
    hist = prices.select(
        "model_id", "effective_date", cost.alias("_cost"),
        F.lag(cost).over(w).alias("_prev"),
        F.row_number().over(w).cast("bigint").alias("price_version"))
    return (hist.join(models.select("model_id", "provider"), "model_id")
            .select("provider", "model_id", "effective_date",
                    round_half_away("_cost", 4).alias("avg_cost_per_1m"),
                    round_half_away(pct_change("_cost", "_prev"), 2).alias("pct_change_from_prev"),
                    "price_version")
            .orderBy("provider", "model_id", "effective_date"))


def speed_vs_cost(summary: DataFrame) -> DataFrame:
    """Models ranked by throughput per dollar of current blended cost."""
    with_ratio = summary.withColumn(
        "speed_per_dollar", safe_ratio("tokens_per_second", "avg_cost_per_1m"))
    ranked = rank_desc(with_ratio, "speed_per_dollar", "efficiency_rank")
    return ranked.select(
        "model_id", "provider", "model_name", "tokens_per_second",
        round_half_away("avg_cost_per_1m", 4).alias("avg_cost_per_1m"),
        round_half_away("avg_benchmark_score", 2).alias("avg_benchmark_score"),
        round_half_away("speed_per_dollar", 4).alias("speed_per_dollar"),
        "efficiency_rank",
    ).orderBy("efficiency_rank", "model_id")


def benchmark_leaders(models: DataFrame, scores: DataFrame) -> DataFrame:
    """Every score row holding its suite's top score, ties kept."""
    tops = scores.groupBy("benchmark_name").agg(F.max("score").alias("score"))
    leaders = join_lookup(scores.select("benchmark_name", "model_id", "score"), tops,
                          ["benchmark_name", "score"], how="left_semi")
    return (leaders.join(models.select("model_id", "provider", "model_name"), "model_id")
            .select("benchmark_name", "model_id", "provider", "model_name", "score",
                    F.lit(1).cast("bigint").alias("benchmark_rank"))
            .orderBy("benchmark_name", "model_id"))


# ---------------------------------------------------------------- chart data and more

def benchmark_matrix(models: DataFrame, scores: DataFrame,
                     suites: Sequence[str] = settings.SUITES,
                     on_duplicate: str = "latest") -> DataFrame:
    """One row per scored model, one column per suite, then provider.

    A model scored on one suite at several dates shows its latest score with
    `on_duplicate="latest"`; `"raise"` refuses such input instead. Every
    requested suite gets a column, so the schema does not depend on the data.
    """
    if on_duplicate not in ("latest", "raise"):
        raise ValueError(f"on_duplicate must be 'latest' or 'raise', not {on_duplicate!r}")
    latest = latest_suite_scores(scores)
    if on_duplicate == "raise":
        repeated = latest.where(F.col("dates_recorded") > 1).select(
            "model_id", "benchmark_name").limit(1).collect()
        if repeated:
            m, b = repeated[0]
            raise ValueError(f"model {m!r} has more than one score for suite {b!r}")
    wide = (latest.groupBy("model_id")
            .pivot("benchmark_name", list(suites))
            .agg(F.max("score")))
    for s in suites:
        if s not in wide.columns:
            wide = wide.withColumn(s, F.lit(None).cast("double"))
    return (wide.join(models.select("model_id", "provider"), "model_id")
            .select("model_id", *[F.col(f"`{s}`") for s in suites], "provider")
            .orderBy("model_id"))


def price_timeline(models: DataFrame, prices: DataFrame) -> DataFrame:
    """Unrounded blended cost of every price row with its provider, by date."""
    return (prices.join(models.select("model_id", "provider"), "model_id")
            .select("provider", "model_id", "effective_date",
                    blended_cost().alias("avg_cost_per_1m"))
            .orderBy("effective_date", "model_id"))


def category_top_k(models: DataFrame, scores: DataFrame, categories: DataFrame,
                   k: int = settings.TOP_K) -> DataFrame:
    """Models ranked k or better per category, ties kept, scores unrounded."""
    ranked = category_ranks(models, scores, categories)
    return (ranked.where(F.col("category_rank") <= k)
            .select("category", "model_id", "provider",
                    F.col("category_score").alias("score"), "category_rank")
            .orderBy("category", "category_rank", "model_id"))


def category_podium(top_k: DataFrame) -> DataFrame:
    """One model per category and occupied rank, the smallest model_id among ties."""
    pick = (top_k.groupBy("category", "category_rank")
            .agg(F.min(F.struct("model_id", "provider", "score")).alias("_p")))
    return (pick.select("category", F.col("_p.model_id").alias("model_id"),
                        F.col("_p.provider").alias("provider"), F.col("_p.score").alias("score"),
                        "category_rank")
            .orderBy(_category_order(), "category", "category_rank"))


def speed_cost_points(summary: DataFrame) -> DataFrame:
    """Scatter points: cost, throughput and a bubble of 8 times the mean score."""
    return summary.select(
        "model_id", "provider", "avg_cost_per_1m", "tokens_per_second",
        (F.col("avg_benchmark_score") * F.lit(8.0)).alias("bubble_size")).orderBy("model_id")


def value_bars(summary: DataFrame) -> DataFrame:
    """Unrounded value score per model, ascending, nulls last."""
    return (summary.select("model_id", "provider", "value_score")
            .orderBy(F.asc_nulls_last("value_score"), "model_id"))


def provider_value(summary: DataFrame) -> DataFrame:
    """Mean of the models' value scores per provider, providers compared exactly."""
    return (summary.groupBy("provider").agg(F.avg("value_score").alias("mean_value_score"))
            .orderBy(F.asc_nulls_last("mean_value_score"), "provider"))


def distinct_providers(models: DataFrame) -> DataFrame:
    """Distinct provider texts with their number of models, by code point."""
    return (models.groupBy("provider").agg(F.count_distinct("model_id").alias("models"))
            .orderBy(F.col("provider").cast("binary")))


def price_tiers(summary: DataFrame, tiers: DataFrame) -> DataFrame:
    """Tier of each priced model from its unrounded current blended cost."""
    return assign_tier(summary, tiers).select("model_id", "avg_cost_per_1m", "price_tier")


def category_mapping(raw_scores: DataFrame, categories: DataFrame,
                     other: str = settings.UNMAPPED_CATEGORY) -> DataFrame:
    """Each suite name in the score landing, null included, with its category and row count."""
    names = raw_scores.groupBy("benchmark_name").agg(F.count(F.lit(1)).alias("rows"))
    mapped = join_lookup(names, categories.select("benchmark_name", "category"),
                         "benchmark_name", how="left")
    return mapped.select("benchmark_name", F.coalesce("category", F.lit(other)).alias("category"),
                         "rows")


# ---------------------------------------------------------------- load monitoring

def quarantine_by_batch(quarantined: DataFrame) -> DataFrame:
    """Rejected landing rows per table, load batch and outcome, to find the exports that
    bring most of the bad rows."""
    return (quarantined.groupBy("table_name", "batch_id", "outcome")
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("table_name", "batch_id", "outcome"))


def score_lateness(scores: DataFrame, late_days: int = settings.LATE_DAYS) -> DataFrame:
    """Per load batch of clean scores: rows, rows recorded more than `late_days` before they
    landed, and the exact median and largest lag in days.

    A batch may hold most of the rows; the median comes from counts per
    distinct lag, so no batch is gathered in one task.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.col("recorded_date"))
    rows = materialize(scores.select("batch_id", lag.alias("lag_days")))
    per = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > F.lit(late_days)).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"))
    median = order_statistics(rows, "lag_days", {"median_lag_days": 0.5}, by=["batch_id"],
                              once=False).select("batch_id", "median_lag_days")
    return (per.join(median, "batch_id", "left")
            .select("batch_id", "rows", "late_rows", "median_lag_days", "max_lag_days")
            .orderBy("batch_id"))


def score_freshness(scores: DataFrame, as_of: date | None) -> DataFrame:
    """Per model and suite, the latest recorded date and its age in days at `as_of`."""
    latest = scores.groupBy("model_id", "benchmark_name").agg(
        F.max("recorded_date").alias("recorded_date"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("recorded_date"))
    return latest.withColumn("age_days", age.cast("bigint"))


# ---------------------------------------------------------------- vendors and publishers

def provider_price_trend(models: DataFrame, prices: DataFrame, as_of: date | None) -> DataFrame:
    """Per provider and month up to that of `as_of`, the mean blended cost of the prices in
    effect on the month's last day, each priced model counting once.

    A price covers the months from its own to the one before its successor's, so
    each price row is expanded to its months without a join on dates.
    """
    month = F.trunc("effective_date", "month")
    history = Window.partitionBy("model_id").orderBy("effective_date")
    last = F.trunc(F.lit(as_of).cast("date"), "month")
    spans = prices.select(
        "model_id", blended_cost().alias("cost"), month.alias("first"),
        F.least(F.add_months(F.lead(month).over(history), -1), last).alias("last"))
    monthly = spans.where("first <= last").select(
        "model_id", "cost",
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return (monthly.join(models.select("model_id", "provider"), "model_id")
            .groupBy("provider", "month")
            .agg(F.avg("cost").alias("avg_cost_per_1m"), F.count(F.lit(1)).alias("models"))
            .orderBy("provider", "month"))


def source_bias(scores: DataFrame) -> DataFrame:
    """Per publishing site, how far its scores lie above those of the other sites.

    For each model and suite that a site shares with others, its mean is compared
    with the mean of all the others' rows; the differences are then averaged. The
    score rows are summed per model, suite and site before anything is compared,
    so a model with most of the rows is no hot group.
    """
    site = F.lower(F.regexp_extract(F.coalesce("source_url", F.lit("")),
                                    r"(?s)^.*?://([^/?#]*)", 1))
    own = scores.groupBy("model_id", "benchmark_name", site.alias("source")).agg(
        F.sum("score").alias("total"), F.count(F.lit(1)).alias("rows"))
    pair = Window.partitionBy("model_id", "benchmark_name")
    others = F.col("pair_rows") - F.col("rows")
    difference = F.when(others > 0, F.col("total") / F.col("rows")
                        - (F.col("pair_total") - F.col("total")) / others)
    return (own.withColumn("pair_total", F.sum("total").over(pair))
            .withColumn("pair_rows", F.sum("rows").over(pair))
            .withColumn("difference", difference)
            .groupBy("source")
            .agg(F.sum("rows").alias("scores"), F.count("difference").alias("compared_pairs"),
                 F.avg("difference").alias("mean_difference"))
            .orderBy("source"))
