"""Clean the raw landings into the stored clean tables and quarantine.

The clean tables are built once per set of landed files and kept in a
versioned store in the shared folder; every report reads them from there.
A rerun with the same landed files finds the stored tables and reuses them;
new or replaced files trigger a fresh build, committed atomically.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens import schema as S
from valuelens.operators import analyses, cleaning
from valuelens.sources.landing import landing_fingerprint, read_landings
from valuelens.sources.store import TableStore, new_run_id

QUARANTINE = "quarantine"
OUTCOME_COUNTS = "outcome_counts"
CLEAN_TABLES = (S.MODELS, S.SCORES, S.PRICES)


def clean_store(spark: SparkSession, landing_dir: str, root: str | None = None) -> TableStore:
    """The store holding the clean tables derived from one landing folder."""
    return TableStore.for_source(spark, landing_dir, "clean", root)


def build_clean_store(spark: SparkSession, landing_dir: str, store: TableStore | None = None,
                      force: bool = False) -> TableStore:
    """Clean the landings and commit clean tables, quarantine and counts together.

    Skips the work when the store already holds tables built from the same
    landed files, so a rerun after a stop ends with identical tables.
    """
    store = store or clean_store(spark, landing_dir)
    fingerprint = landing_fingerprint(spark, landing_dir)
    current = store.current()
    names = (*CLEAN_TABLES, QUARANTINE, OUTCOME_COUNTS)
    if not force and all(n in current and current[n][2] == fingerprint for n in names):
        return store

    run_id = new_run_id()
    paths = stage_clean(store, read_landings(spark, landing_dir), run_id)
    clean_counts = spark.createDataFrame(
        [(name, spark.read.parquet(paths[name]).count()) for name in CLEAN_TABLES],
        "table_name string, rows bigint")
    counts = cleaning.outcome_counts(spark.read.parquet(paths[QUARANTINE]), clean_counts)
    paths[OUTCOME_COUNTS] = store.stage(OUTCOME_COUNTS, counts.coalesce(1), run_id)

    store.commit(run_id, paths, fingerprint)
    return store


def stage_clean(store: TableStore, raw: dict[str, DataFrame], run_id: str) -> dict[str, str]:
    """Write the clean tables and the quarantine of `raw`, and return their paths."""
    paths: dict[str, str] = {}
    rejected, kept_ids = [], None
    for spec in S.SPECS.values():  # the models come first
        # Read for both outputs. The copy in the store is small and outlives a lost executor.
        decided = store.spark.read.parquet(store.stage(
            f"{spec.name}_outcomes", cleaning.decided_rows(raw[spec.name], spec, kept_ids), run_id))
        paths[spec.name] = store.stage(spec.name, cleaning.clean_rows(decided, spec), run_id)
        if spec.name == S.MODELS:
            kept_ids = store.spark.read.parquet(paths[spec.name]).select("model_id")
        rejected.append(cleaning.quarantine(raw[spec.name], decided, spec))
    paths[QUARANTINE] = store.stage(QUARANTINE, reduce(DataFrame.unionByName, rejected), run_id)
    return paths


def ensure_clean_store(spark: SparkSession, landing_dir: str) -> TableStore:
    """The clean store for a landing folder, built first when missing or out of date."""
    return build_clean_store(spark, landing_dir)


def read_clean(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The stored clean model, score and price tables, by landing table name."""
    store = ensure_clean_store(spark, landing_dir)
    return store.read_all(CLEAN_TABLES)


def clean_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How every landing row was handled: (table_name, outcome, rows)."""
    return ensure_clean_store(spark, landing_dir).read(OUTCOME_COUNTS)


def clean_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored clean model table: one current, valid row per model."""
    return read_clean(spark, landing_dir)[S.MODELS]


def clean_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored clean score table: one current score per model, suite and date."""
    return read_clean(spark, landing_dir)[S.SCORES]


def clean_prices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The stored clean price history: one current price per model and effective date."""
    return read_clean(spark, landing_dir)[S.PRICES]


def quarantine_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landing row that did not reach a clean table, with its outcome and load position."""
    return (ensure_clean_store(spark, landing_dir).read(QUARANTINE)
            .select("table_name", "outcome", "row_key", "model_id", "batch_id", "loaded_at"))


def quarantine_by_batch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """(table_name, batch_id, outcome, rows): rejected landing rows per load batch."""
    return analyses.quarantine_by_batch(ensure_clean_store(spark, landing_dir).read(QUARANTINE))


def row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Number of rows in each stored clean table."""
    store = ensure_clean_store(spark, landing_dir)
    counts = None
    for name in CLEAN_TABLES:
        c = store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


# Reference SQL (DuckDB dialect) over the raw landings registered under their
# table names. It restates the cleaning rules with window functions, row by
# row, and serves as an independent check of the Spark plan. CLEANED_LANDINGS
# is a block of named subqueries that the other reference queries extend.
CLEANED_LANDINGS_SQL = """
WITH m_flag AS (
  SELECT *, COALESCE(
      model_id IS NOT NULL AND provider IS NOT NULL AND model_name IS NOT NULL
      AND version IS NOT NULL AND release_date IS NOT NULL
      AND context_window_tokens IS NOT NULL AND tokens_per_second IS NOT NULL
      AND regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND substr(release_date, 1, 4) <> '0000'
      AND strftime(try_strptime(release_date, '%Y-%m-%d'), '%Y-%m-%d') = release_date
      AND context_window_tokens > 0 AND tokens_per_second > 0
      AND NOT isnan(tokens_per_second), FALSE) AS ok
  FROM model_catalog),
m_copy AS (
  SELECT *, row_number() OVER (
      PARTITION BY model_id, provider, model_name, version, release_date,
                   context_window_tokens, tokens_per_second
      ORDER BY loaded_at DESC, batch_id DESC) AS copy_no
  FROM m_flag WHERE ok),
m_key AS (
  SELECT model_id, max(loaded_at) AS t_max FROM m_copy WHERE copy_no = 1 GROUP BY model_id),
m_tie AS (
  SELECT c.model_id, count(*) AS at_max FROM m_copy c JOIN m_key k
    ON c.model_id = k.model_id AND c.loaded_at = k.t_max
  WHERE c.copy_no = 1 GROUP BY c.model_id),
m_out AS (
  SELECT * EXCLUDE (ok), 'invalid' AS outcome FROM m_flag WHERE NOT ok
  UNION ALL
  SELECT c.* EXCLUDE (ok, copy_no),
         CASE WHEN c.copy_no > 1 THEN 'duplicate'
              WHEN c.loaded_at < k.t_max THEN 'superseded'
              WHEN t.at_max > 1 THEN 'conflict' ELSE 'kept' END
  FROM m_copy c JOIN m_key k USING (model_id) JOIN m_tie t USING (model_id)),
s_flag AS (
  SELECT *, COALESCE(
      model_id IS NOT NULL AND benchmark_name IS NOT NULL AND score IS NOT NULL
      AND source_url IS NOT NULL AND recorded_date IS NOT NULL
      AND regexp_full_match(recorded_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND substr(recorded_date, 1, 4) <> '0000'
      AND strftime(try_strptime(recorded_date, '%Y-%m-%d'), '%Y-%m-%d') = recorded_date
      AND score >= 0 AND score <= 100 AND NOT isnan(score)
      AND benchmark_name IN ('MMLU', 'HumanEval', 'MATH', 'GPQA'), FALSE) AS ok
  FROM score_runs),
s_copy AS (
  SELECT *, row_number() OVER (
      PARTITION BY model_id, benchmark_name, score, source_url, recorded_date
      ORDER BY loaded_at DESC, batch_id DESC) AS copy_no
  FROM s_flag WHERE ok),
s_key AS (
  SELECT model_id, benchmark_name, recorded_date, max(loaded_at) AS t_max
  FROM s_copy WHERE copy_no = 1 GROUP BY ALL),
s_tie AS (
  SELECT c.model_id, c.benchmark_name, c.recorded_date, count(*) AS at_max
  FROM s_copy c JOIN s_key k
    ON c.model_id = k.model_id AND c.benchmark_name = k.benchmark_name
   AND c.recorded_date = k.recorded_date AND c.loaded_at = k.t_max
  WHERE c.copy_no = 1 GROUP BY ALL),
s_pre AS (
  SELECT * EXCLUDE (ok), 'invalid' AS outcome FROM s_flag WHERE NOT ok
  UNION ALL
  SELECT c.* EXCLUDE (ok, copy_no),
         CASE WHEN c.copy_no > 1 THEN 'duplicate'
              WHEN c.loaded_at < k.t_max THEN 'superseded'
              WHEN t.at_max > 1 THEN 'conflict' ELSE 'kept' END
  FROM s_copy c JOIN s_key k USING (model_id, benchmark_name, recorded_date)
  JOIN s_tie t USING (model_id, benchmark_name, recorded_date)),
s_out AS (
  SELECT * EXCLUDE (outcome),
         CASE WHEN outcome = 'kept' AND NOT EXISTS (
                SELECT 1 FROM m_out m WHERE m.outcome = 'kept' AND m.model_id = s_pre.model_id)
              THEN 'orphan' ELSE outcome END AS outcome
  FROM s_pre),
p_flag AS (
  SELECT *, COALESCE(
      model_id IS NOT NULL AND input_cost_per_1m IS NOT NULL AND output_cost_per_1m IS NOT NULL
      AND currency IS NOT NULL AND effective_date IS NOT NULL AND source_url IS NOT NULL
      AND regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND substr(effective_date, 1, 4) <> '0000'
      AND strftime(try_strptime(effective_date, '%Y-%m-%d'), '%Y-%m-%d') = effective_date
      AND input_cost_per_1m >= 0 AND output_cost_per_1m >= 0
      AND NOT isnan(input_cost_per_1m) AND NOT isnan(output_cost_per_1m), FALSE) AS ok
  FROM price_points),
p_copy AS (
  SELECT *, row_number() OVER (
      PARTITION BY model_id, input_cost_per_1m, output_cost_per_1m, currency,
                   effective_date, source_url
      ORDER BY loaded_at DESC, batch_id DESC) AS copy_no
  FROM p_flag WHERE ok),
p_key AS (
  SELECT model_id, effective_date, max(loaded_at) AS t_max
  FROM p_copy WHERE copy_no = 1 GROUP BY ALL),
p_tie AS (
  SELECT c.model_id, c.effective_date, count(*) AS at_max
  FROM p_copy c JOIN p_key k
    ON c.model_id = k.model_id AND c.effective_date = k.effective_date AND c.loaded_at = k.t_max
  WHERE c.copy_no = 1 GROUP BY ALL),
p_pre AS (
  SELECT * EXCLUDE (ok), 'invalid' AS outcome FROM p_flag WHERE NOT ok
  UNION ALL
  SELECT c.* EXCLUDE (ok, copy_no),
         CASE WHEN c.copy_no > 1 THEN 'duplicate'
              WHEN c.loaded_at < k.t_max THEN 'superseded'
              WHEN t.at_max > 1 THEN 'conflict' ELSE 'kept' END
  FROM p_copy c JOIN p_key k USING (model_id, effective_date)
  JOIN p_tie t USING (model_id, effective_date)),
p_out AS (
  SELECT * EXCLUDE (outcome),
         CASE WHEN outcome = 'kept' AND NOT EXISTS (
                SELECT 1 FROM m_out m WHERE m.outcome = 'kept' AND m.model_id = p_pre.model_id)
              THEN 'orphan' ELSE outcome END AS outcome
  FROM p_pre),
clean_models AS (
  SELECT model_id, provider, model_name, version, CAST(release_date AS DATE) AS release_date,
         context_window_tokens, tokens_per_second, batch_id, loaded_at
  FROM m_out WHERE outcome = 'kept'),
clean_scores AS (
  SELECT model_id, benchmark_name, score, source_url, CAST(recorded_date AS DATE) AS recorded_date,
         batch_id, loaded_at
  FROM s_out WHERE outcome = 'kept'),
clean_prices AS (
  SELECT model_id, input_cost_per_1m, output_cost_per_1m, currency,
         CAST(effective_date AS DATE) AS effective_date, source_url, batch_id, loaded_at
  FROM p_out WHERE outcome = 'kept')
"""

CLEAN_TABLES_SQL = CLEANED_LANDINGS_SQL + """
SELECT 'model_catalog' AS table_name, outcome, count(*) AS rows FROM m_out GROUP BY outcome
UNION ALL SELECT 'score_runs', outcome, count(*) FROM s_out GROUP BY outcome
UNION ALL SELECT 'price_points', outcome, count(*) FROM p_out GROUP BY outcome
"""

CLEAN_CATALOG_SQL = CLEANED_LANDINGS_SQL + "SELECT * FROM clean_models"
CLEAN_SCORES_SQL = CLEANED_LANDINGS_SQL + "SELECT * FROM clean_scores"
CLEAN_PRICES_SQL = CLEANED_LANDINGS_SQL + "SELECT * FROM clean_prices"

QUARANTINE_ROWS_SQL = CLEANED_LANDINGS_SQL + """
SELECT 'model_catalog' AS table_name, outcome, coalesce(model_id, '') AS row_key,
       model_id, batch_id, loaded_at FROM m_out WHERE outcome <> 'kept'
UNION ALL
SELECT 'score_runs', outcome,
       coalesce(model_id, '') || '|' || coalesce(benchmark_name, '') || '|' || coalesce(recorded_date, ''),
       model_id, batch_id, loaded_at FROM s_out WHERE outcome <> 'kept'
UNION ALL
SELECT 'price_points', outcome, coalesce(model_id, '') || '|' || coalesce(effective_date, ''),
       model_id, batch_id, loaded_at FROM p_out WHERE outcome <> 'kept'
"""

ROW_COUNTS_SQL = CLEANED_LANDINGS_SQL + """
SELECT 'model_catalog' AS table_name, count(*) AS rows FROM clean_models
UNION ALL SELECT 'score_runs', count(*) FROM clean_scores
UNION ALL SELECT 'price_points', count(*) FROM clean_prices
"""

QUARANTINE_BY_BATCH_SQL = f"""
SELECT table_name, batch_id, outcome, count(*) AS rows
FROM ({QUARANTINE_ROWS_SQL}) q
GROUP BY table_name, batch_id, outcome
"""
