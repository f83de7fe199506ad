"""The loader's rules run as validation jobs over raw landings.

Each check returns violation counts instead of failing row by row, so a load
can report every problem at once; `raise_on_violations` turns the counts into
an error. Counts come from one aggregation pass per table (with map-side
combine), plus a key aggregation for uniqueness and an anti-join for
references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens import schema as S
from valuelens.functions import is_iso_date, key_text
from valuelens.operators.lookup import join_lookup


# Violations that an error message names.
MOST_NAMED = 20


class LoadRuleViolation(ValueError):
    """Raised when a load breaks one of the loader's rules."""


def _counts(df: DataFrame, table: str, named: dict[str, Column], label: str,
            value: str = "violations") -> DataFrame:
    """One aggregation pass, then one row per named count."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(named.values())])
    rows = [F.struct(F.lit(name).alias(label), F.col(f"c{i}").alias(value))
            for i, name in enumerate(named)]
    return agg.select(F.lit(table).alias("table_name"), F.explode(F.array(*rows)).alias("_r")) \
        .select("table_name", f"_r.{label}", f"_r.{value}")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _any_null(spec: S.TableSpec) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.business_columns])


def _range_broken(column: str, lo, hi, lo_exclusive: bool) -> Column:
    c = F.col(column)
    bad = F.isnan(c.cast("double"))
    if lo is not None:
        bad = bad | ((c <= F.lit(lo)) if lo_exclusive else (c < F.lit(lo)))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return c.isNotNull() & bad


def check_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    """Nulls per table and business column, zero counts included."""
    frames = []
    for spec in S.SPECS.values():
        named = {c: F.col(c).isNull() for c in spec.business_columns}
        frames.append(_counts(raw[spec.name], spec.name, named, "column_name"))
    return _union(frames)


def check_range(raw: dict[str, DataFrame]) -> DataFrame:
    """Non-null values breaking a range rule, per table and column."""
    frames = []
    for spec in S.SPECS.values():
        if spec.ranges:
            named = {col: _range_broken(col, lo, hi, ex) for col, lo, hi, ex in spec.ranges}
            frames.append(_counts(raw[spec.name], spec.name, named, "column_name"))
    return _union(frames)


def check_domain(scores: DataFrame) -> DataFrame:
    """Each non-null suite name outside the allowed set, compared exactly, with its row count."""
    (column, allowed), = S.SCORE_SPEC.domains
    bad = scores.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))
    return bad.groupBy(F.col(column).alias("benchmark_name")).agg(
        F.count(F.lit(1)).alias("violations"))


def check_dates(raw: dict[str, DataFrame]) -> DataFrame:
    """Non-null date texts that are not real YYYY-MM-DD dates, per table and column."""
    frames = []
    for spec in S.SPECS.values():
        c = spec.date_column
        named = {c: F.col(c).isNotNull() & ~is_iso_date(c)}
        frames.append(_counts(raw[spec.name], spec.name, named, "column_name"))
    return _union(frames)


def _key_groups(spec: S.TableSpec, df: DataFrame) -> DataFrame:
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.key])
    return df.where(complete).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("copies"))


def check_unique(raw: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, with null-keyed rows ignored."""
    frames = []
    for spec in S.SPECS.values():
        groups = _key_groups(spec, raw[spec.name]).where(F.col("copies") > 1)
        frames.append(groups.select(F.lit(spec.name).alias("table_name"),
                                    key_text(spec.key).alias("key_value"), "copies"))
    return _union(frames)


def orphan_rows(fact: DataFrame, models: DataFrame) -> DataFrame:
    """Rows whose non-null model_id matches no catalogue model_id exactly."""
    known = models.where(F.col("model_id").isNotNull()).select("model_id").distinct()
    return join_lookup(fact.where(F.col("model_id").isNotNull()), known, "model_id", "left_anti")


def check_foreign_key(raw: dict[str, DataFrame]) -> DataFrame:
    """Orphan score and price rows per fact table, zero counts included."""
    frames = []
    for spec in (S.SCORE_SPEC, S.PRICE_SPEC):
        n = orphan_rows(raw[spec.name], raw[S.MODELS]).agg(F.count(F.lit(1)).alias("orphans"))
        frames.append(n.select(F.lit(spec.name).alias("table_name"),
                               F.lit("model_id").alias("column_name"), "orphans"))
    return _union(frames)


def raise_on_foreign_keys(counts: DataFrame) -> None:
    """Fail naming table, column and count when any orphan exists."""
    bad = counts.where(F.col("orphans") > 0).collect()
    if bad:
        parts = [f"{r['table_name']}.{r['column_name']}: {r['orphans']} orphan rows" for r in bad]
        raise LoadRuleViolation("; ".join(parts))


def checked(counts: DataFrame, fail: bool, value: str = "violations") -> DataFrame:
    """`counts` as they are, or with `fail` an error naming the first with a count above zero."""
    if fail:
        raise_on_violations(counts, value)
    return counts


def raise_on_violations(counts: DataFrame, value: str = "violations") -> None:
    """Fail naming what was counted above zero, MOST_NAMED of them at most."""
    cols = [c for c in counts.columns if c != value]
    bad = counts.where(F.col(value) > 0).limit(MOST_NAMED).collect()
    if bad:
        parts = [" ".join(str(r[c]) for c in cols) + f": {r[value]}" for r in bad]
        raise LoadRuleViolation("load rule violated: " + "; ".join(parts))


def reload_rules(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for every table and applicable rule of a full reload.

    A row may count under several rules. unique counts the rows beyond the
    first per key value among rows without a null key column.
    """
    frames = []
    for spec in S.SPECS.values():
        df = raw[spec.name]
        named = {
            "not_null": _any_null(spec),
            "date_format": F.col(spec.date_column).isNotNull() & ~is_iso_date(spec.date_column),
        }
        if spec.ranges:
            named["range"] = reduce(lambda a, b: a | b,
                                    [_range_broken(c, lo, hi, ex) for c, lo, hi, ex in spec.ranges])
        for column, allowed in spec.domains:
            named["domain"] = F.col(column).isNotNull() & ~F.col(column).isin(list(allowed))
        frames.append(_counts(df, spec.name, named, "rule"))
        extra = _key_groups(spec, df).agg(
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("violations"))
        frames.append(extra.select(F.lit(spec.name).alias("table_name"),
                                   F.lit("unique").alias("rule"), "violations"))
        if spec.references_models:
            n = orphan_rows(df, raw[S.MODELS]).agg(F.count(F.lit(1)).alias("violations"))
            frames.append(n.select(F.lit(spec.name).alias("table_name"),
                                   F.lit("foreign_key").alias("rule"), "violations"))
    return _union(frames)
