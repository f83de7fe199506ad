"""Readers for the raw landings and the two reference tables.

Landings are read with declared schemas, never inferred ones, so a changed
export fails loudly instead of shifting columns. Only the columns a plan uses
reach the scan: Catalyst prunes the rest and pushes filters into Parquet.
"""

from __future__ import annotations

import hashlib
import inspect
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

import valuelens
from valuelens import schema as S


def table_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, landing_dir: str, name: str,
               declared: T.StructType | None = None) -> DataFrame:
    """One landing or reference table, read with its declared schema."""
    if declared is None:
        declared = {
            S.MODELS: S.MODEL_CATALOG_SCHEMA,
            S.SCORES: S.SCORE_RUNS_SCHEMA,
            S.PRICES: S.PRICE_POINTS_SCHEMA,
            S.SUITE_CATEGORIES: S.SUITE_CATEGORIES_SCHEMA,
            S.TIER_BOUNDS: S.TIER_BOUNDS_SCHEMA,
        }[name]
    return spark.read.schema(declared).parquet(table_path(landing_dir, name))


def read_landings(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The three raw landings, by table name."""
    return {name: read_table(spark, landing_dir, name) for name in S.RAW_TABLES}


def rules_digest() -> str:
    """Digest of the code that decides what is clean, so new rules trigger a rebuild."""
    from valuelens.functions import columns
    from valuelens.operators import cleaning
    text = "".join(inspect.getsource(m) for m in (S, columns, cleaning))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def _file_stamps(spark: SparkSession, paths: list[str]) -> list[list]:
    """(path, length, modification time) of every file under the given paths.

    The store's own listing is read, so no Spark job starts. A replaced file with
    the same name still changes the fingerprint. Names that Spark's readers skip
    are left out. Fails when a path does not exist.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    stamps = []
    for name in paths:
        path = jvm.org.apache.hadoop.fs.Path(name)
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                stamps.append([file.getPath().toString(), file.getLen(), file.getModificationTime()])
    return sorted(stamps)


def landing_fingerprint(spark: SparkSession, landing_dir: str) -> str:
    """Identity of the landed files and the cleaning rules.

    It changes when files are added or replaced, or when the rules change.
    """
    files = _file_stamps(spark, [table_path(landing_dir, name) for name in S.RAW_TABLES])
    blob = json.dumps({"version": valuelens.__version__, "rules": rules_digest(),
                       "files": files}, sort_keys=True)
    return hashlib.sha1(blob.encode("utf-8")).hexdigest()


# Null marker for CSV reads. The parser hands it back for an unquoted empty
# field, while a quoted empty field stays the empty string; the marker itself
# cannot occur in exported text.
NULL_MARK = "\u0000"


def csv_scan(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a headered CSV export with a declared schema.

    The header must name the declared columns in order; a missing path or a
    different header is an error, never an empty or shifted result. An empty
    unquoted field is null and a quoted empty field is the empty string.
    """
    return (spark.read
            .schema(declared)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(path))
