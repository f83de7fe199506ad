"""Load jobs: validation of raw landings, full reloads, batch appends and surrogate ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens import schema as S
from valuelens.functions import key_text, parse_iso_date
from valuelens.operators import appends as AP
from valuelens.operators import validation as V
from valuelens.operators.ranking import dense_index
from valuelens.plans.refresh import read_clean
from valuelens.sources.landing import landing_fingerprint, read_landings, read_table
from valuelens.sources.store import TableStore, new_run_id

#: In the commit log, the start of a rejected portion's name.
REJECTED = "rejected/"


# Each check returns its counts. With fail=True it raises instead if a rule is violated,
# so a load that calls it stops.

def check_not_null(spark: SparkSession, landing_dir: str, fail: bool = False) -> DataFrame:
    """Missing values per table and required column of the raw landings."""
    return V.checked(V.check_not_null(read_landings(spark, landing_dir)), fail)


def check_range(spark: SparkSession, landing_dir: str, fail: bool = False) -> DataFrame:
    """Values outside the allowed ranges per table and column."""
    return V.checked(V.check_range(read_landings(spark, landing_dir)), fail)


def check_domain(spark: SparkSession, landing_dir: str, fail: bool = False) -> DataFrame:
    """Suite names outside the allowed set, with their row counts."""
    return V.checked(V.check_domain(read_table(spark, landing_dir, S.SCORES)), fail)


def check_dates(spark: SparkSession, landing_dir: str, fail: bool = False) -> DataFrame:
    """Date texts that are not real YYYY-MM-DD dates per table and column."""
    return V.checked(V.check_dates(read_landings(spark, landing_dir)), fail)


def check_unique(spark: SparkSession, landing_dir: str, fail: bool = False) -> DataFrame:
    """Key values held by more than one row."""
    return V.checked(V.check_unique(read_landings(spark, landing_dir)), fail, "copies")


def check_foreign_key(spark: SparkSession, landing_dir: str, fail: bool = False) -> DataFrame:
    """Orphan score and price rows; with fail=True, raise naming table, column and count."""
    counts = V.check_foreign_key(read_landings(spark, landing_dir))
    if fail:
        V.raise_on_foreign_keys(counts)
    return counts


def _stored_columns(spec: S.TableSpec, df: DataFrame) -> DataFrame:
    return df.select(*[parse_iso_date(c).alias(c) if c == spec.date_column else F.col(c)
                       for c in spec.business_columns])


def table_reload(spark: SparkSession, landing_dir: str, store: TableStore | None = None
                 ) -> DataFrame:
    """Check all three landings, then replace the stored tables only if no rule is violated.

    The rule counts are computed and materialised before anything is written;
    the three tables are then staged and committed together, so a reader sees
    either the old tables or the new ones, never a mix. Same inputs give the
    same stored tables.
    """
    store = store or TableStore.for_source(spark, landing_dir, "reload")
    raw = read_landings(spark, landing_dir)
    rows = V.reload_rules(raw).collect()
    result = spark.createDataFrame(
        [(r["table_name"], r["rule"], int(r["violations"])) for r in rows],
        "table_name string, rule string, violations bigint")
    if all(r["violations"] == 0 for r in rows):
        fingerprint = landing_fingerprint(spark, landing_dir)
        current = store.current()
        if not all(n in current and current[n][2] == fingerprint for n in S.RAW_TABLES):
            run_id = new_run_id()
            paths = {spec.name: store.stage(spec.name, _stored_columns(spec, raw[spec.name]), run_id)
                     for spec in S.SPECS.values()}
            store.commit(run_id, paths, fingerprint)
    return result


def _appended(store: TableStore, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The rows that earlier runs appended, by table, with dates as text like a landing's."""
    folders: dict[str, dict[str, list[str]]] = {}
    for portion, path in paths.items():
        base = path.rsplit("/", 1)[0]  # one run's folder, which holds one folder for each batch
        folders.setdefault(portion.split("/")[0], {}).setdefault(base, []).append(path)
    out = {}
    for name, runs in folders.items():
        date = S.SPECS[name].date_column
        parts = [store.spark.read.option("basePath", base).parquet(*found)
                 .withColumn("batch_id", F.col("batch_id").cast("bigint"))
                 for base, found in runs.items()]
        out[name] = reduce(DataFrame.unionByName, parts).withColumn(date, F.col(date).cast("string"))
    return out


def table_append(spark: SparkSession, landing_dir: str, store: TableStore | None = None
                 ) -> DataFrame:
    """Apply load batches in order as validated all-or-nothing appends.

    Returns (batch_id, table_name, rows_in, accepted, rows_added). The stored
    tables hold the accepted portions, one folder per table and batch. New
    portions are checked against all that is stored, also from other landings.
    The portions of a run become visible together, and the commit log keeps
    every decision, so a restart neither appends a batch twice nor changes its mind.
    """
    store = store or TableStore.for_source(spark, landing_dir, "append")
    return append_portions(store, read_landings(spark, landing_dir))


def append_portions(store: TableStore, raw: dict[str, DataFrame]) -> DataFrame:
    """As table_append, for rows with batch_id and loaded_at from anywhere."""
    spark = store.spark
    accepted, known = {}, {}
    for entry, (path, _, _) in store.current().items():
        table, batch = entry.removeprefix(REJECTED).split("/batch=")
        known[table, int(batch)] = not entry.startswith(REJECTED)
        if known[table, int(batch)]:
            accepted[entry] = path
    decisions = AP.plan_appends(raw, known, _appended(store, accepted))
    run_id, paths = new_run_id(), {}
    for name in AP.APPEND_ORDER:
        new = {b: ok for b, t, _, ok in decisions if t == name and (name, b) not in known}
        paths |= {f"{REJECTED}{name}/batch={b}": "" for b, ok in new.items() if not ok}
        batches = [b for b, ok in new.items() if ok]
        if batches:
            rows = AP.accepted_rows(spark, raw[name], S.SPECS[name], batches)
            # Rebalancing keeps a batch's rows together, but splits a large batch over tasks.
            path = store.stage(name, rows.hint("rebalance", "batch_id"), run_id,
                               partition_by="batch_id")
            paths |= {f"{name}/batch={b}": f"{path}/batch_id={b}" for b in batches}
    if paths:
        store.commit(run_id, paths)
    return spark.createDataFrame(
        [(b, t, n, ok, n if ok else 0) for b, t, n, ok in decisions],
        "batch_id bigint, table_name string, rows_in bigint, accepted boolean, rows_added bigint")


def append_columns(spark: SparkSession, landing_dir: str,
                   columns: tuple[str, ...] = ("model_id", "input_cost_per_1m",
                                               "output_cost_per_1m", "effective_date",
                                               "source_url"),
                   store: TableStore | None = None) -> DataFrame:
    """Append price rows with only the chosen columns, and return them as they were bound.

    Columns bind by name, and an unchosen currency becomes USD. The rows are appended
    as in table_append, batch by batch and after the batch's catalogue rows.
    """
    store = store or TableStore.for_source(spark, landing_dir, "append-columns")
    raw = read_landings(spark, landing_dir)
    bound = AP.append_columns(raw[S.PRICES], list(columns), keep=S.LOAD_COLUMNS)
    append_portions(store, raw | {S.PRICES: bound, S.SCORES: raw[S.SCORES].limit(0)})
    return bound.drop(*S.LOAD_COLUMNS)


def surrogate_ids(spark: SparkSession, landing_dir: str, store: TableStore | None = None
                  ) -> DataFrame:
    """A distinct integer id for every clean score and price row, stable across appends.

    The rows are stored with their ids. A later run adds a part with the rows whose key
    is new, numbered from the stored maximum plus one, and never rewrites older parts.
    """
    store = store or TableStore.for_source(spark, landing_dir, "ids")
    clean = read_clean(spark, landing_dir)
    run_id, paths, out = new_run_id(), {}, []
    current = store.current()
    for spec in (S.SCORE_SPEC, S.PRICE_SPEC):
        parts = [path for name, (path, _, _) in current.items() if name.startswith(f"{spec.name}/")]
        rows = clean[spec.name].withColumn("row_key", key_text(spec.key))
        top, first = 0, not parts
        if parts:
            stored = spark.read.parquet(*parts)
            top = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
            rows = rows.join(stored.select("row_key"), "row_key", "left_anti")
        if not parts or not rows.isEmpty():
            numbered = dense_index(rows, ["row_key"], "id").withColumn("id", F.col("id") + F.lit(top))
            path = store.stage(spec.name, numbered, run_id)
            paths[f"{spec.name}/{run_id}"] = path
            parts.append(path)
        numbered = spark.read.parquet(*parts)
        if not first:  # rows stored earlier may be clean no longer
            known = clean[spec.name].select(key_text(spec.key).alias("row_key"))
            numbered = numbered.join(known, "row_key", "left_semi")
        out.append(numbered.select(F.lit(spec.name).alias("table_name"), "row_key", "id"))
    if paths:
        store.commit(run_id, paths)
    return reduce(DataFrame.unionByName, out)


# Reference SQL (DuckDB dialect) over the raw landings.
_DATE_OK = ("regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({c}, 1, 4) <> '0000' "
            "AND strftime(try_strptime({c}, '%Y-%m-%d'), '%Y-%m-%d') = {c}")

CHECK_NOT_NULL_SQL = """
SELECT 'model_catalog' AS table_name, column_name, violations FROM (
  UNPIVOT (SELECT count_if(model_id IS NULL) AS model_id, count_if(provider IS NULL) AS provider,
                  count_if(model_name IS NULL) AS model_name, count_if(version IS NULL) AS version,
                  count_if(release_date IS NULL) AS release_date,
                  count_if(context_window_tokens IS NULL) AS context_window_tokens,
                  count_if(tokens_per_second IS NULL) AS tokens_per_second FROM model_catalog)
  ON COLUMNS(*) INTO NAME column_name VALUE violations)
UNION ALL
SELECT 'score_runs', column_name, violations FROM (
  UNPIVOT (SELECT count_if(model_id IS NULL) AS model_id, count_if(benchmark_name IS NULL) AS benchmark_name,
                  count_if(score IS NULL) AS score, count_if(source_url IS NULL) AS source_url,
                  count_if(recorded_date IS NULL) AS recorded_date FROM score_runs)
  ON COLUMNS(*) INTO NAME column_name VALUE violations)
UNION ALL
SELECT 'price_points', column_name, violations FROM (
  UNPIVOT (SELECT count_if(model_id IS NULL) AS model_id,
                  count_if(input_cost_per_1m IS NULL) AS input_cost_per_1m,
                  count_if(output_cost_per_1m IS NULL) AS output_cost_per_1m,
                  count_if(currency IS NULL) AS currency, count_if(effective_date IS NULL) AS effective_date,
                  count_if(source_url IS NULL) AS source_url FROM price_points)
  ON COLUMNS(*) INTO NAME column_name VALUE violations)
"""

CHECK_RANGE_SQL = """
SELECT 'model_catalog' AS table_name, 'context_window_tokens' AS column_name,
       count_if(context_window_tokens <= 0) AS violations FROM model_catalog
UNION ALL SELECT 'model_catalog', 'tokens_per_second',
       count_if(tokens_per_second <= 0 OR isnan(tokens_per_second)) FROM model_catalog
UNION ALL SELECT 'score_runs', 'score', count_if(score < 0 OR score > 100 OR isnan(score)) FROM score_runs
UNION ALL SELECT 'price_points', 'input_cost_per_1m',
       count_if(input_cost_per_1m < 0 OR isnan(input_cost_per_1m)) FROM price_points
UNION ALL SELECT 'price_points', 'output_cost_per_1m',
       count_if(output_cost_per_1m < 0 OR isnan(output_cost_per_1m)) FROM price_points
"""

CHECK_DOMAIN_SQL = """
SELECT benchmark_name, count(*) AS violations FROM score_runs
WHERE benchmark_name IS NOT NULL AND benchmark_name NOT IN ('MMLU', 'HumanEval', 'MATH', 'GPQA')
GROUP BY benchmark_name
"""

CHECK_DATES_SQL = f"""
SELECT 'model_catalog' AS table_name, 'release_date' AS column_name,
       count_if(release_date IS NOT NULL AND NOT coalesce({_DATE_OK.format(c='release_date')}, FALSE))
       AS violations FROM model_catalog
UNION ALL SELECT 'score_runs', 'recorded_date',
       count_if(recorded_date IS NOT NULL AND NOT coalesce({_DATE_OK.format(c='recorded_date')}, FALSE))
       FROM score_runs
UNION ALL SELECT 'price_points', 'effective_date',
       count_if(effective_date IS NOT NULL AND NOT coalesce({_DATE_OK.format(c='effective_date')}, FALSE))
       FROM price_points
"""

CHECK_UNIQUE_SQL = """
SELECT 'model_catalog' AS table_name, model_id AS key_value, count(*) AS copies
FROM model_catalog WHERE model_id IS NOT NULL GROUP BY model_id HAVING count(*) > 1
UNION ALL
SELECT 'score_runs', model_id || '|' || benchmark_name || '|' || recorded_date, count(*)
FROM score_runs WHERE model_id IS NOT NULL AND benchmark_name IS NOT NULL AND recorded_date IS NOT NULL
GROUP BY model_id, benchmark_name, recorded_date HAVING count(*) > 1
UNION ALL
SELECT 'price_points', model_id || '|' || effective_date, count(*)
FROM price_points WHERE model_id IS NOT NULL AND effective_date IS NOT NULL
GROUP BY model_id, effective_date HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT 'score_runs' AS table_name, 'model_id' AS column_name, count(*) AS orphans
FROM score_runs s WHERE s.model_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM model_catalog m WHERE m.model_id = s.model_id)
UNION ALL
SELECT 'price_points', 'model_id', count(*)
FROM price_points p WHERE p.model_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM model_catalog m WHERE m.model_id = p.model_id)
"""

APPEND_COLUMNS_SQL = """
SELECT model_id, input_cost_per_1m, output_cost_per_1m, 'USD' AS currency, effective_date, source_url
FROM price_points
"""
