"""Publishing jobs: the standard report suite, site exports, chart data and the full refresh.

All of them read the stored clean tables. The model summary is computed
once per run and written to the shared folder, so every report built on it
sees the same rows and none recomputes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from valuelens import schema as S
from valuelens.operators import analyses as A
from valuelens.plans import evaluation
from valuelens.plans.refresh import (
    CLEAN_TABLES,
    QUARANTINE,
    build_clean_store,
    clean_store,
)
from valuelens.plans.reports import categories, tiers
from valuelens.sources import sinks
from valuelens.sources.store import TableStore, new_run_id

# The six standard reports, in order, with the dataset names of the site export.
REPORTS = (
    ("value_ranking", "value_score_ranking"),
    ("best_per_tier", "best_per_tier"),
    ("category_ranking", "category_rankings"),
    ("price_evolution", "price_evolution"),
    ("speed_vs_cost", "speed_vs_cost"),
    ("benchmark_leaders", "top_model_per_benchmark"),
)

# The five standard charts and the datasets behind them.
CHARTS = (
    ("01", "provider_value"),
    ("02", "speed_cost_points"),
    ("03", "value_bars"),
    ("04", "benchmark_matrix"),
    ("05", "category_podium"),
)


class _Stored:
    """The stored clean tables and a shared, materialised model summary."""

    def __init__(self, spark: SparkSession, landing_dir: str, store: TableStore):
        self.spark = spark
        self.landing_dir = landing_dir
        self.t = store.read_all(CLEAN_TABLES)  # raises StoreEmptyError when none are stored
        summary = A.model_summary(self.t[S.MODELS], self.t[S.SCORES], self.t[S.PRICES])
        # Written once to the shared checkpoint folder; every report reads it.
        self.summary = summary.checkpoint(eager=True)

    def report(self, name: str) -> DataFrame:
        t, s = self.t, self.summary
        builders: dict[str, Callable[[], DataFrame]] = {
            "value_ranking": lambda: A.value_ranking(s),
            "best_per_tier": lambda: A.best_per_tier(s, tiers(self.spark, self.landing_dir)),
            "category_ranking": lambda: A.category_ranking(
                t[S.MODELS], t[S.SCORES], categories(self.spark, self.landing_dir)),
            "price_evolution": lambda: A.price_evolution(t[S.MODELS], t[S.PRICES]),
            "speed_vs_cost": lambda: A.speed_vs_cost(s),
            "benchmark_leaders": lambda: A.benchmark_leaders(t[S.MODELS], t[S.SCORES]),
            "provider_value": lambda: A.provider_value(s),
            "speed_cost_points": lambda: A.speed_cost_points(s),
            "value_bars": lambda: A.value_bars(s),
            "benchmark_matrix": lambda: A.benchmark_matrix(t[S.MODELS], t[S.SCORES]),
            "category_podium": lambda: A.category_podium(A.category_top_k(
                t[S.MODELS], t[S.SCORES], categories(self.spark, self.landing_dir), 3)),
        }
        return builders[name]()


def run_report_suite(spark: SparkSession, landing_dir: str, store: TableStore) -> DataFrame:
    """The six reports in order; the first failure stops the run and is raised."""
    stored = _Stored(spark, landing_dir, store)
    rows = []
    for position, (name, _) in enumerate(REPORTS, start=1):
        rows.append((position, name, stored.report(name).count()))
    return spark.createDataFrame(rows, "position bigint, report string, rows bigint")


def report_suite(spark: SparkSession, landing_dir: str) -> DataFrame:
    """(position, report, rows) for the six standard reports over the stored clean tables."""
    build_clean_store(spark, landing_dir)
    return run_report_suite(spark, landing_dir, clean_store(spark, landing_dir))


def _export(spark: SparkSession, landing_dir: str, store: TableStore, out: TableStore,
            items: tuple[tuple[str, str], ...], writer: str) -> list[tuple[str, str, int]]:
    """Write each named dataset under a fresh run folder, commit them together, count read-back."""
    stored = _Stored(spark, landing_dir, store)
    run_id = new_run_id()
    paths = {}
    for report, dataset in items:
        df = stored.report(report)
        path = out.table_path(dataset, run_id)
        if writer == "json":
            sinks.write_json(df, path)
        else:
            df.write.mode("errorifexists").parquet(path)
        paths[dataset] = path
    out.commit(run_id, paths)
    counted = []
    for report, dataset in items:
        reader = spark.read.json if writer == "json" else spark.read.parquet
        counted.append((report, dataset, reader(paths[dataset]).count()))
    return counted


def json_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Export the six reports as JSON record datasets; returns (dataset, rows) read back."""
    build_clean_store(spark, landing_dir)
    out = TableStore.for_source(spark, landing_dir, "site")
    counted = _export(spark, landing_dir, clean_store(spark, landing_dir), out, REPORTS, "json")
    return spark.createDataFrame([(d, n) for _, d, n in counted], "dataset string, rows bigint")


def chart_data_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store the data of the five standard charts; returns (chart_id, dataset, rows)."""
    build_clean_store(spark, landing_dir)
    out = TableStore.for_source(spark, landing_dir, "charts")
    items = tuple((d, d) for _, d in CHARTS)
    counted = _export(spark, landing_dir, clean_store(spark, landing_dir), out, items, "parquet")
    ids = dict((d, c) for c, d in CHARTS)
    return spark.createDataFrame([(ids[d], d, n) for _, d, n in counted],
                                 "chart_id string, dataset string, rows bigint")


VALUE_RANKING_SCHEMA = S.struct(
    "model_id string, provider string, model_name string, avg_benchmark_score double, "
    "avg_cost_per_1m double, value_score double, value_rank bigint")


def csv_export(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the value ranking as headered CSV to a fresh folder and return what reads back."""
    build_clean_store(spark, landing_dir)
    stored = _Stored(spark, landing_dir, clean_store(spark, landing_dir))
    out = TableStore.for_source(spark, landing_dir, "csv")
    run_id = new_run_id()
    path = sinks.write_csv(stored.report("value_ranking"), out.table_path("value_ranking", run_id))
    out.commit(run_id, {"value_ranking": path})
    return sinks.read_csv(spark, path, VALUE_RANKING_SCHEMA)


def full_refresh(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Clean and store, then export, chart and evaluate; (stage, output, rows) per output.

    Each stage commits its outputs atomically, and the clean stage is skipped
    when the stored tables already match the landed files, so a rerun after a
    stop at any point ends with the same outputs and counts.
    """
    store = build_clean_store(spark, landing_dir)
    rows = []
    for name in (*CLEAN_TABLES, QUARANTINE):
        rows.append(("store", name, store.read(name).count()))
    site = TableStore.for_source(spark, landing_dir, "site")
    for _, dataset, n in _export(spark, landing_dir, store, site, REPORTS, "json"):
        rows.append(("export", dataset, n))
    charts = TableStore.for_source(spark, landing_dir, "charts")
    for _, dataset, n in _export(spark, landing_dir, store, charts,
                                 tuple((d, d) for _, d in CHARTS), "parquet"):
        rows.append(("chart", dataset, n))
    out = TableStore.for_source(spark, landing_dir, "evaluation")
    report = evaluation.evaluate_store(spark, store, out)
    rows.append(("evaluate", "bootstrap_report", report.count()))
    return spark.createDataFrame(rows, "stage string, output string, rows bigint")

