"""Report jobs: each reads the stored clean tables of a landing folder and runs one analysis.

Every job takes the Spark session and the landing folder and returns a lazy
DataFrame. The clean tables are built once for the landed files (see
`valuelens.plans.refresh`) and read back from the shared store, so reports
never repeat the cleaning work.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens import schema as S
from valuelens import settings
from valuelens.functions import nan_to_null
from valuelens.operators import analyses as A
from valuelens.operators import substitutes
from valuelens.plans.refresh import CLEANED_LANDINGS_SQL, read_clean
from valuelens.sources.landing import read_table


def categories(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The configured suite-to-category mapping."""
    return read_table(spark, landing_dir, S.SUITE_CATEGORIES)


def tiers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The configured price tiers."""
    return read_table(spark, landing_dir, S.TIER_BOUNDS).withColumn(
        "max_cost_per_1m", nan_to_null("max_cost_per_1m"))


def summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = read_clean(spark, landing_dir)
    return A.model_summary(t[S.MODELS], t[S.SCORES], t[S.PRICES])


def model_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unrounded current cost, mean score and value score per model."""
    return summary(spark, landing_dir)


def value_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The value metric with every catalogue column kept."""
    t = read_clean(spark, landing_dir)
    return A.value_scores(t[S.MODELS], t[S.SCORES], t[S.PRICES])


def value_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Models ranked by benchmark score per dollar, with display rounding."""
    return A.value_ranking(summary(spark, landing_dir))


def latest_load(spark: SparkSession, landing_dir: str) -> date:
    """The day of the latest load of scores or prices; the first of all days if there is none."""
    loaded = [read_table(spark, landing_dir, name).agg(F.max("loaded_at")).first()[0]
              for name in (S.SCORES, S.PRICES)]
    latest = max((x for x in loaded if x is not None), default=None)
    return date(1, 1, 1) if latest is None else latest.date()


def value_ranking_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The value ranking as it stood at the end of every month, up to the latest load."""
    t = read_clean(spark, landing_dir)
    return A.value_ranking_history(t[S.MODELS], t[S.SCORES], t[S.PRICES],
                                   latest_load(spark, landing_dir))


def cheaper_substitutes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per paid model, the cheapest other model that is no worse in any respect."""
    t = read_clean(spark, landing_dir)
    return substitutes.cheaper_substitutes(
        A.value_scores(t[S.MODELS], t[S.SCORES], t[S.PRICES]), t[S.SCORES])


def best_per_tier(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The highest-value model of each non-empty price tier."""
    return A.best_per_tier(summary(spark, landing_dir), tiers(spark, landing_dir))


def category_ranking(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Models ranked within each category by mean category score."""
    t = read_clean(spark, landing_dir)
    return A.category_ranking(t[S.MODELS], t[S.SCORES], categories(spark, landing_dir))


def price_evolution(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every price with its version and percent change from the previous one."""
    t = read_clean(spark, landing_dir)
    return A.price_evolution(t[S.MODELS], t[S.PRICES])


def speed_vs_cost(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Models ranked by throughput per dollar."""
    return A.speed_vs_cost(summary(spark, landing_dir))


def benchmark_leaders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Score rows holding their suite's top score."""
    t = read_clean(spark, landing_dir)
    return A.benchmark_leaders(t[S.MODELS], t[S.SCORES])


def benchmark_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Model-by-suite score matrix with provider."""
    t = read_clean(spark, landing_dir)
    return A.benchmark_matrix(t[S.MODELS], t[S.SCORES])


def price_timeline(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Blended cost of every price row by date."""
    t = read_clean(spark, landing_dir)
    return A.price_timeline(t[S.MODELS], t[S.PRICES])


def category_top_k(spark: SparkSession, landing_dir: str, k: int = 3) -> DataFrame:
    """Models ranked k or better per category, ties kept."""
    t = read_clean(spark, landing_dir)
    return A.category_top_k(t[S.MODELS], t[S.SCORES], categories(spark, landing_dir), k)


def category_podium(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One model per category and occupied rank 1 to 3."""
    return A.category_podium(category_top_k(spark, landing_dir, 3))


def speed_cost_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Speed versus cost scatter points."""
    return A.speed_cost_points(summary(spark, landing_dir))


def value_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Value score per model in ascending order."""
    return A.value_bars(summary(spark, landing_dir))


def provider_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean value score per provider."""
    return A.provider_value(summary(spark, landing_dir))


def distinct_providers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct providers of the clean catalogue with their model counts."""
    return A.distinct_providers(read_clean(spark, landing_dir)[S.MODELS])


def avg_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean of all score rows per model."""
    return A.avg_score(read_clean(spark, landing_dir)[S.SCORES])


def category_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean score per model and category."""
    return A.category_scores(read_clean(spark, landing_dir)[S.SCORES],
                             categories(spark, landing_dir))


def latest_price(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The current price of every priced model."""
    return A.latest_price(read_clean(spark, landing_dir)[S.PRICES])


def latest_suite_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The last recorded score per model and suite."""
    return A.latest_suite_scores(read_clean(spark, landing_dir)[S.SCORES])


def price_tiers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Price tier of every priced and scored model."""
    return A.price_tiers(summary(spark, landing_dir), tiers(spark, landing_dir))


def category_mapping(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Category of every suite name found in the raw score landing."""
    return A.category_mapping(read_table(spark, landing_dir, S.SCORES),
                              categories(spark, landing_dir))


def sql_query(spark: SparkSession, landing_dir: str, sql: str | None = None) -> DataFrame:
    """Run SQL text over the stored clean tables, registered under their landing names.

    Without SQL text, the load summary of the clean tables is returned.
    """
    t = read_clean(spark, landing_dir)
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    if sql is None:
        sql = ("SELECT 'model_catalog' AS table_name, count(*) AS rows FROM model_catalog "
               "UNION ALL SELECT 'score_runs', count(*) FROM score_runs "
               "UNION ALL SELECT 'price_points', count(*) FROM price_points")
    return spark.sql(sql)


def table_preview(spark: SparkSession, landing_dir: str, n: int = 5) -> DataFrame:
    """First and last n rows of the stored price table in key order.

    Each side is a top-n (Spark keeps n rows per task before merging), so
    only 2n rows ever meet in one place.
    """
    prices = read_clean(spark, landing_dir)[S.PRICES].drop("batch_id", "loaded_at")
    cols = prices.columns
    w_head = Window.orderBy("model_id", "effective_date")
    w_tail = Window.orderBy(F.desc("model_id"), F.desc("effective_date"))
    head = (prices.orderBy("model_id", "effective_date").limit(n)
            .select(F.lit("head").alias("position"),
                    F.row_number().over(w_head).cast("bigint").alias("row_number"), *cols))
    tail = (prices.orderBy(F.desc("model_id"), F.desc("effective_date")).limit(n)
            .select(F.lit("tail").alias("position"),
                    F.row_number().over(w_tail).cast("bigint").alias("row_number"), *cols))
    return head.unionByName(tail).orderBy("position", "row_number")


def score_lateness(spark: SparkSession, landing_dir: str,
                   late_days: int = settings.LATE_DAYS) -> DataFrame:
    """Per load batch of the clean score table: rows, late rows, median and largest lag."""
    return A.score_lateness(read_clean(spark, landing_dir)[S.SCORES], late_days)


def _last_load(spark: SparkSession, landing_dir: str, table: str) -> date | None:
    """Day of the latest load of a landing, rejected rows included."""
    return read_table(spark, landing_dir, table).agg(F.to_date(F.max("loaded_at"))).first()[0]


def score_freshness(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Age of the latest clean score per model and suite at the latest score load."""
    return A.score_freshness(read_clean(spark, landing_dir)[S.SCORES],
                             _last_load(spark, landing_dir, S.SCORES))


def provider_price_trend(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean blended cost in effect per provider and month, up to the latest price load."""
    t = read_clean(spark, landing_dir)
    return A.provider_price_trend(t[S.MODELS], t[S.PRICES],
                                  _last_load(spark, landing_dir, S.PRICES))


def source_bias(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far each publishing site's scores lie above those of the other sites."""
    return A.source_bias(read_clean(spark, landing_dir)[S.SCORES])


# Reference SQL (DuckDB dialect) over the raw landings, extending the cleaning
# rules of valuelens.plans.refresh. Rounding is written as sign * floor(|x| *
# 10^n + 0.5) / 10^n, half away from zero, the same formula the Spark jobs use.
_SUMMARY_SQL = CLEANED_LANDINGS_SQL + """,
latest AS (
  SELECT model_id, input_cost_per_1m, output_cost_per_1m, currency, effective_date,
         (input_cost_per_1m + output_cost_per_1m) / 2.0 AS avg_cost_per_1m
  FROM (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY effective_date DESC) AS rn
        FROM clean_prices) WHERE rn = 1),
avgs AS (
  SELECT model_id, CAST(sum(CAST(score AS DECIMAL(30,8))) AS DOUBLE) / count(*) AS avg_benchmark_score,
         count(*) AS score_rows
  FROM clean_scores GROUP BY model_id),
summary AS (
  SELECT m.model_id, m.provider, m.model_name, m.tokens_per_second, l.avg_cost_per_1m,
         a.avg_benchmark_score, a.avg_benchmark_score / NULLIF(l.avg_cost_per_1m, 0) AS value_score
  FROM clean_models m JOIN latest l USING (model_id) JOIN avgs a USING (model_id)),
cat_scores AS (
  SELECT s.model_id, c.category,
         CAST(sum(CAST(s.score AS DECIMAL(30,8))) AS DOUBLE) / count(*) AS category_score,
         count(*) AS score_rows
  FROM clean_scores s JOIN suite_categories c USING (benchmark_name) GROUP BY ALL),
cat_ranked AS (
  SELECT c.category, c.model_id, m.provider, m.model_name, c.category_score,
         rank() OVER (PARTITION BY c.category ORDER BY c.category_score DESC) AS category_rank
  FROM cat_scores c JOIN clean_models m USING (model_id)),
tiered AS (
  SELECT s.*, (SELECT t.tier FROM tier_bounds t
               WHERE t.max_cost_per_1m IS NULL OR isnan(t.max_cost_per_1m)
                  OR t.max_cost_per_1m >= s.avg_cost_per_1m
               ORDER BY t.tier_order LIMIT 1) AS price_tier,
         (SELECT t.tier_order FROM tier_bounds t
               WHERE t.max_cost_per_1m IS NULL OR isnan(t.max_cost_per_1m)
                  OR t.max_cost_per_1m >= s.avg_cost_per_1m
               ORDER BY t.tier_order LIMIT 1) AS tier_order
  FROM summary s)
"""

MODEL_SUMMARY_SQL = _SUMMARY_SQL + "SELECT * FROM summary"

VALUE_SCORES_SQL = _SUMMARY_SQL + """
SELECT m.model_id, m.provider, m.model_name, m.version, m.release_date, m.context_window_tokens,
       m.tokens_per_second, s.avg_cost_per_1m, s.avg_benchmark_score, s.value_score
FROM clean_models m JOIN summary s USING (model_id)
"""

VALUE_RANKING_SQL = _SUMMARY_SQL + """
SELECT model_id, provider, model_name,
       sign(avg_benchmark_score) * floor(abs(avg_benchmark_score) * 100 + 0.5) / 100 + 0.0 AS avg_benchmark_score,
       sign(avg_cost_per_1m) * floor(abs(avg_cost_per_1m) * 10000 + 0.5) / 10000 + 0.0 AS avg_cost_per_1m,
       sign(value_score) * floor(abs(value_score) * 10000 + 0.5) / 10000 + 0.0 AS value_score,
       rank() OVER (ORDER BY value_score DESC NULLS LAST) AS value_rank
FROM summary
"""

BEST_PER_TIER_SQL = _SUMMARY_SQL + """
SELECT price_tier, model_id, provider, model_name,
       sign(avg_benchmark_score) * floor(abs(avg_benchmark_score) * 100 + 0.5) / 100 + 0.0,
       sign(avg_cost_per_1m) * floor(abs(avg_cost_per_1m) * 10000 + 0.5) / 10000 + 0.0,
       sign(value_score) * floor(abs(value_score) * 10000 + 0.5) / 10000 + 0.0
FROM (SELECT *, row_number() OVER (PARTITION BY price_tier
                                   ORDER BY value_score DESC NULLS LAST, model_id) AS rn
      FROM tiered WHERE price_tier IS NOT NULL)
WHERE rn = 1
"""

CATEGORY_RANKING_SQL = _SUMMARY_SQL + """
SELECT category, model_id, provider, model_name,
       sign(category_score) * floor(abs(category_score) * 100 + 0.5) / 100 + 0.0 AS category_score,
       category_rank
FROM cat_ranked
"""

PRICE_EVOLUTION_SQL = _SUMMARY_SQL + """
SELECT m.provider, p.model_id, p.effective_date,
       sign(p.c) * floor(abs(p.c) * 10000 + 0.5) / 10000 + 0.0 AS avg_cost_per_1m,
       sign(x) * floor(abs(x) * 100 + 0.5) / 100 + 0.0 AS pct_change_from_prev,
       price_version
FROM (SELECT *, (c - prev) / NULLIF(prev, 0) * 100.0 AS x FROM (
        SELECT model_id, effective_date, (input_cost_per_1m + output_cost_per_1m) / 2.0 AS c,
               lag((input_cost_per_1m + output_cost_per_1m) / 2.0)
                 OVER (PARTITION BY model_id ORDER BY effective_date) AS prev,
               row_number() OVER (PARTITION BY model_id ORDER BY effective_date) AS price_version
        FROM clean_prices)) p
JOIN clean_models m USING (model_id)
"""

SPEED_VS_COST_SQL = _SUMMARY_SQL + """
SELECT model_id, provider, model_name, tokens_per_second,
       sign(avg_cost_per_1m) * floor(abs(avg_cost_per_1m) * 10000 + 0.5) / 10000 + 0.0,
       sign(avg_benchmark_score) * floor(abs(avg_benchmark_score) * 100 + 0.5) / 100 + 0.0,
       sign(spd) * floor(abs(spd) * 10000 + 0.5) / 10000 + 0.0,
       rank() OVER (ORDER BY spd DESC NULLS LAST) AS efficiency_rank
FROM (SELECT *, tokens_per_second / NULLIF(avg_cost_per_1m, 0) AS spd FROM summary)
"""

BENCHMARK_LEADERS_SQL = _SUMMARY_SQL + """
SELECT benchmark_name, model_id, provider, model_name, score, benchmark_rank
FROM (SELECT s.benchmark_name, s.model_id, m.provider, m.model_name, s.score,
             rank() OVER (PARTITION BY s.benchmark_name ORDER BY s.score DESC) AS benchmark_rank
      FROM clean_scores s JOIN clean_models m USING (model_id))
WHERE benchmark_rank = 1
"""

LATEST_SUITE_SCORES_SQL = _SUMMARY_SQL + """
SELECT model_id, benchmark_name, recorded_date, score, dates_recorded
FROM (SELECT *, row_number() OVER (PARTITION BY model_id, benchmark_name
                                   ORDER BY recorded_date DESC) AS rn,
             count(*) OVER (PARTITION BY model_id, benchmark_name) AS dates_recorded
      FROM clean_scores) WHERE rn = 1
"""

BENCHMARK_MATRIX_SQL = _SUMMARY_SQL + """,
last_scores AS (
  SELECT model_id, benchmark_name, score FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, benchmark_name
                                 ORDER BY recorded_date DESC) AS rn FROM clean_scores)
  WHERE rn = 1)
SELECT l.model_id,
       max(CASE WHEN benchmark_name = 'MMLU' THEN score END) AS "MMLU",
       max(CASE WHEN benchmark_name = 'HumanEval' THEN score END) AS "HumanEval",
       max(CASE WHEN benchmark_name = 'MATH' THEN score END) AS "MATH",
       max(CASE WHEN benchmark_name = 'GPQA' THEN score END) AS "GPQA",
       m.provider
FROM last_scores l JOIN clean_models m USING (model_id)
GROUP BY l.model_id, m.provider
"""

PRICE_TIMELINE_SQL = _SUMMARY_SQL + """
SELECT m.provider, p.model_id, p.effective_date,
       (p.input_cost_per_1m + p.output_cost_per_1m) / 2.0 AS avg_cost_per_1m
FROM clean_prices p JOIN clean_models m USING (model_id)
"""

CATEGORY_TOP_K_SQL = _SUMMARY_SQL + """
SELECT category, model_id, provider, category_score AS score, category_rank
FROM cat_ranked WHERE category_rank <= 3
"""

CATEGORY_PODIUM_SQL = _SUMMARY_SQL + """
SELECT category, model_id, provider, category_score AS score, category_rank
FROM (SELECT *, row_number() OVER (PARTITION BY category, category_rank ORDER BY model_id) AS rn
      FROM cat_ranked WHERE category_rank <= 3)
WHERE rn = 1
"""

SPEED_COST_POINTS_SQL = _SUMMARY_SQL + """
SELECT model_id, provider, avg_cost_per_1m, tokens_per_second, 8 * avg_benchmark_score AS bubble_size
FROM summary
"""

VALUE_BARS_SQL = _SUMMARY_SQL + "SELECT model_id, provider, value_score FROM summary"

PROVIDER_VALUE_SQL = _SUMMARY_SQL + """
SELECT provider, avg(value_score) AS mean_value_score FROM summary GROUP BY provider
"""

DISTINCT_PROVIDERS_SQL = _SUMMARY_SQL + """
SELECT provider, count(DISTINCT model_id) AS models FROM clean_models GROUP BY provider
"""

AVG_SCORE_SQL = _SUMMARY_SQL + "SELECT model_id, avg_benchmark_score AS avg_score, score_rows FROM avgs"

CATEGORY_SCORES_SQL = _SUMMARY_SQL + "SELECT * FROM cat_scores"

LATEST_PRICE_SQL = _SUMMARY_SQL + "SELECT * FROM latest"

PRICE_TIERS_SQL = _SUMMARY_SQL + "SELECT model_id, avg_cost_per_1m, price_tier FROM tiered"

CATEGORY_MAPPING_SQL = """
SELECT s.benchmark_name, coalesce(c.category, 'other') AS category, count(*) AS rows
FROM score_runs s LEFT JOIN suite_categories c ON s.benchmark_name = c.benchmark_name
GROUP BY s.benchmark_name, c.category
"""

TABLE_PREVIEW_SQL = _SUMMARY_SQL + """
SELECT 'head' AS position, row_number() OVER (ORDER BY model_id, effective_date) AS row_number,
       model_id, input_cost_per_1m, output_cost_per_1m, currency, effective_date, source_url
FROM clean_prices QUALIFY row_number <= 5
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY model_id DESC, effective_date DESC),
       model_id, input_cost_per_1m, output_cost_per_1m, currency, effective_date, source_url
FROM clean_prices QUALIFY row_number() OVER (ORDER BY model_id DESC, effective_date DESC) <= 5
"""

SCORE_LATENESS_SQL = CLEANED_LANDINGS_SQL + """,
lags AS (
  SELECT batch_id, date_diff('day', recorded_date, CAST(loaded_at AS DATE)) AS lag_days
  FROM clean_scores)
SELECT batch_id, count(*) AS rows, count_if(lag_days > 90) AS late_rows,
       quantile_cont(lag_days, 0.5) AS median_lag_days, max(lag_days) AS max_lag_days
FROM lags GROUP BY batch_id
"""

SCORE_FRESHNESS_SQL = CLEANED_LANDINGS_SQL + """
SELECT model_id, benchmark_name, max(recorded_date) AS recorded_date,
       date_diff('day', max(recorded_date),
                 (SELECT CAST(max(loaded_at) AS DATE) FROM score_runs)) AS age_days
FROM clean_scores GROUP BY model_id, benchmark_name
"""

PROVIDER_PRICE_TREND_SQL = CLEANED_LANDINGS_SQL + """,
months AS (
  SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('month', min(effective_date)) FROM clean_prices)::TIMESTAMP,
    (SELECT date_trunc('month', max(loaded_at)) FROM price_points)::TIMESTAMP,
    INTERVAL 1 MONTH)) AS DATE) AS month),
in_effect AS (
  SELECT month, model_id,
         arg_max((input_cost_per_1m + output_cost_per_1m) / 2.0, effective_date) AS cost
  FROM months JOIN clean_prices ON effective_date <= last_day(month) GROUP BY month, model_id)
SELECT provider, month, avg(cost) AS avg_cost_per_1m, count(*) AS models
FROM in_effect JOIN clean_models USING (model_id) GROUP BY provider, month
"""

SOURCE_BIAS_SQL = CLEANED_LANDINGS_SQL + """,
sited AS (
  SELECT model_id, benchmark_name, score, CASE WHEN contains(source_url, '://')
    THEN lower(regexp_extract(substr(source_url, strpos(source_url, '://') + 3), '^[^/?#]*'))
    ELSE '' END AS source
  FROM clean_scores),
pairs AS (
  SELECT DISTINCT model_id, benchmark_name, source FROM sited),
differences AS (
  SELECT p.source, avg(s.score) FILTER (s.source = p.source)
                   - avg(s.score) FILTER (s.source <> p.source) AS difference
  FROM pairs p JOIN sited s USING (model_id, benchmark_name)
  GROUP BY p.model_id, p.benchmark_name, p.source)
SELECT source, (SELECT count(*) FROM sited s WHERE s.source = d.source) AS scores,
       count(difference) AS compared_pairs, avg(difference) AS mean_difference
FROM differences d GROUP BY source
"""

# Every month end sees the rows dated up to it, found here by a plain range join.
VALUE_RANKING_HISTORY_SQL = CLEANED_LANDINGS_SQL + """,
months AS (
  SELECT CAST(unnest(generate_series(
           date_trunc('month', least((SELECT min(recorded_date) FROM clean_scores),
                                     (SELECT min(effective_date) FROM clean_prices))),
           date_trunc('month', greatest((SELECT max(loaded_at) FROM score_runs),
                                        (SELECT max(loaded_at) FROM price_points))),
           INTERVAL 1 MONTH)) AS DATE) AS month),
costs AS (
  SELECT month, model_id, arg_max((input_cost_per_1m + output_cost_per_1m) / 2.0,
                                  effective_date) AS avg_cost_per_1m
  FROM months JOIN clean_prices ON effective_date <= last_day(month) GROUP BY ALL),
means AS (
  SELECT month, model_id,
         CAST(sum(CAST(score AS DECIMAL(30,8))) AS DOUBLE) / count(*) AS avg_benchmark_score
  FROM months JOIN clean_scores ON recorded_date <= last_day(month) GROUP BY ALL),
valued AS (
  SELECT *, avg_benchmark_score / NULLIF(avg_cost_per_1m, 0) AS value_score
  FROM costs JOIN means USING (month, model_id))
SELECT month, model_id, provider, avg_cost_per_1m, avg_benchmark_score, value_score,
       rank() OVER (PARTITION BY month
                    ORDER BY floor(value_score * 1e9 + 0.5) DESC NULLS LAST) AS value_rank
FROM valued JOIN clean_models USING (model_id)
"""

CHEAPER_SUBSTITUTES_SQL = _SUMMARY_SQL + """,
suites AS (
  SELECT model_id, benchmark_name, floor(
           CAST(sum(CAST(score AS DECIMAL(30,8))) AS DOUBLE) / count(*) * 1e9 + 0.5) AS score
  FROM clean_scores GROUP BY ALL),
paid AS (
  SELECT s.*, m.context_window_tokens AS context FROM summary s JOIN clean_models m USING (model_id)
  WHERE value_score IS NOT NULL),
matches AS (
  SELECT a.model_id, b.model_id AS substitute_id, b.avg_cost_per_1m AS cost
  FROM paid a JOIN paid b ON b.avg_cost_per_1m < a.avg_cost_per_1m AND b.context >= a.context
                         AND b.tokens_per_second >= a.tokens_per_second
  WHERE NOT EXISTS (
    SELECT 1 FROM suites x LEFT JOIN suites y
      ON y.model_id = b.model_id AND y.benchmark_name = x.benchmark_name
    WHERE x.model_id = a.model_id AND (y.score IS NULL OR y.score < x.score))),
best AS (
  SELECT model_id, substitute_id, cost FROM matches
  QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY cost, substitute_id) = 1)
SELECT model_id, avg_cost_per_1m, substitute_id,
       (avg_cost_per_1m - cost) / avg_cost_per_1m * 100 AS saving_pct
FROM paid LEFT JOIN best USING (model_id)
"""
