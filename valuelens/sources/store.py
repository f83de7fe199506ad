"""Versioned Parquet tables in the cluster's shared folder.

Plain Parquet has no multi-table commit, so every write goes to a fresh
folder and becomes visible only when a one-line record naming it is appended
to the store's commit log. A reader always sees whole tables: the ones named
by the latest commit that includes them. A failed or stopped run leaves
unreferenced folders behind and never a half-replaced table. Old versions are
kept; the library never deletes them.

The store lives under the folder named by the session's `spark.checkpoint.dir`
unless a root is given, so every executor and later job sees the same files.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import valuelens

_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
])


# Session setting that moves every store to another root, e.g. one per test run.
STORE_ROOT_CONF = "valuelens.store.root"


class StoreEmptyError(RuntimeError):
    """Raised when a job needs stored tables and none have been stored."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id of one write."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def source_tag(path: str) -> str:
    """Short stable name for a source folder, used to keep stores apart."""
    norm = os.path.normpath(path) if "://" not in path else path.rstrip("/")
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:16]


class TableStore:
    """Named tables under one root, replaced atomically through a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, purpose: str,
                   root: str | None = None) -> TableStore:
        """The store that holds `purpose` outputs derived from one source folder."""
        base = (root or spark.conf.get(STORE_ROOT_CONF, None)
                or f"{shared_folder(spark)}/valuelens-{valuelens.__version__}")
        return cls(spark, f"{base}/{source_tag(source)}/{purpose}")

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, name: str, run_id: str) -> str:
        return f"{self.root}/tables/{name}/{run_id}"

    def stage(self, name: str, df: DataFrame, run_id: str, fmt: str = "parquet",
              partition_by: str | None = None, **options) -> str:
        """Write a new version of a table; it stays invisible until committed."""
        path = self.table_path(name, run_id)
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "parquet":  # takes about two thirds of the default's space
            writer = writer.option("compression", "zstd")
        for k, v in options.items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.save(path)
        return path

    def commit(self, run_id: str, tables: dict[str, str], fingerprint: str = "") -> None:
        """Make the staged tables current, all together.

        Each record is a file of its own in the log, which gets its name once it is
        written, so readers see whole records and writers never meet.
        """
        record = {"run_id": run_id, "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
                  "fingerprint": fingerprint, "tables": dict(tables)}
        named = self.spark._jvm.org.apache.hadoop.fs.Path
        path, hidden = named(f"{self._log}/{run_id}/commit.json"), named(f"{self._log}/{run_id}/_commit.json")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.exists(path):
            raise FileExistsError(f"run {run_id} has been committed under {self.root}")
        out = files.create(hidden, False)
        try:
            out.write(json.dumps(record).encode("utf-8"))
        finally:
            out.close()
        if not files.rename(hidden, path):
            raise OSError(f"could not commit run {run_id} under {self.root}")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self._log}/*")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def current(self) -> dict[str, tuple[str, str, str]]:
        """Per table: (path, run_id, fingerprint) of its latest commit."""
        commits = self._commits()
        if commits is None:
            return {}
        latest = (commits
                  .select("run_id", "committed_at", "fingerprint", F.explode("tables").alias("name", "path"))
                  .groupBy("name")
                  .agg(F.max_by(F.struct("path", "run_id", "fingerprint"),
                                F.struct("committed_at", "run_id")).alias("c"))
                  .collect())
        return {r["name"]: (r["c"]["path"], r["c"]["run_id"], r["c"]["fingerprint"])
                for r in latest}

    def has(self, *names: str) -> bool:
        cur = self.current()
        return all(n in cur for n in names)

    def path(self, name: str) -> str:
        cur = self.current()
        if name not in cur:
            raise StoreEmptyError(f"no table {name!r} has been stored under {self.root}")
        return cur[name][0]

    def read_all(self, names) -> dict[str, DataFrame]:
        """Several Parquet tables from one look at the commit log, so they belong together."""
        cur = self.current()
        missing = [n for n in names if n not in cur]
        if missing:
            raise StoreEmptyError(f"no table {missing[0]!r} has been stored under {self.root}")
        return {n: self.spark.read.parquet(cur[n][0]) for n in names}

    def read(self, name: str, fmt: str = "parquet", schema: T.StructType | None = None,
             **options) -> DataFrame:
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load(self.path(name))
