"""Declared schemas, keys and row rules of the landing and clean tables.

Landing tables arrive loosely typed: dates are ISO text as exported and every
business column may be null. Each landing row carries the load batch that
delivered it and the time it landed. Clean tables hold one current, valid row
per natural key with parsed dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LOAD_COLUMNS = ("batch_id", "loaded_at")

MODELS = "model_catalog"
SCORES = "score_runs"
PRICES = "price_points"
RAW_TABLES = (MODELS, SCORES, PRICES)

SUITE_CATEGORIES = "suite_categories"
TIER_BOUNDS = "tier_bounds"


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(spec: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' (types as in _TYPES)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_struct = struct


MODEL_CATALOG_SCHEMA = _struct(
    "model_id string, provider string, model_name string, version string, "
    "release_date string, context_window_tokens bigint, tokens_per_second double, "
    "batch_id bigint, loaded_at timestamp_ntz"
)
SCORE_RUNS_SCHEMA = _struct(
    "model_id string, benchmark_name string, score double, source_url string, "
    "recorded_date string, batch_id bigint, loaded_at timestamp_ntz"
)
PRICE_POINTS_SCHEMA = _struct(
    "model_id string, input_cost_per_1m double, output_cost_per_1m double, "
    "currency string, effective_date string, source_url string, "
    "batch_id bigint, loaded_at timestamp_ntz"
)
SUITE_CATEGORIES_SCHEMA = _struct("benchmark_name string, category string")
TIER_BOUNDS_SCHEMA = _struct("tier string, max_cost_per_1m double, tier_order bigint")


@dataclass(frozen=True)
class TableSpec:
    """What the loader knows about one landing table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    date_column: str
    # (column, lowest allowed, highest allowed, lowest is exclusive)
    ranges: tuple[tuple[str, float | None, float | None, bool], ...] = ()
    # (column, allowed values), compared exactly
    domains: tuple[tuple[str, tuple[str, ...]], ...] = ()
    references_models: bool = False

    @property
    def business_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if f.name not in LOAD_COLUMNS)

    @property
    def value_columns(self) -> tuple[str, ...]:
        """Business columns outside the natural key."""
        return tuple(c for c in self.business_columns if c not in self.key)


# The loader's rules: context and throughput above 0, scores 0 to 100, costs
# at least 0, and the suite exactly one of the four benchmark suites.
MODEL_SPEC = TableSpec(
    name=MODELS,
    schema=MODEL_CATALOG_SCHEMA,
    key=("model_id",),
    date_column="release_date",
    ranges=(
        ("context_window_tokens", 0, None, True),
        ("tokens_per_second", 0, None, True),
    ),
)
SCORE_SPEC = TableSpec(
    name=SCORES,
    schema=SCORE_RUNS_SCHEMA,
    key=("model_id", "benchmark_name", "recorded_date"),
    date_column="recorded_date",
    ranges=(("score", 0, 100, False),),
    domains=(("benchmark_name", ("MMLU", "HumanEval", "MATH", "GPQA")),),
    references_models=True,
)
PRICE_SPEC = TableSpec(
    name=PRICES,
    schema=PRICE_POINTS_SCHEMA,
    key=("model_id", "effective_date"),
    date_column="effective_date",
    ranges=(
        ("input_cost_per_1m", 0, None, False),
        ("output_cost_per_1m", 0, None, False),
    ),
    references_models=True,
)

SPECS = {MODELS: MODEL_SPEC, SCORES: SCORE_SPEC, PRICES: PRICE_SPEC}
