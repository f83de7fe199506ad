"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, folder) and returns the documents for the next
one. `run` writes each stage's result as Parquet to the shared folder that the
session names in spark.checkpoint.dir, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuelens.llm import decontamination, jaccard_join, mixing, quality, sharding, tables

#: Column that carries the order of the mix to the shards.
MIX_SLOT = "mix_slot"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.one_of_each(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote items of the folder's benchmark table."""
    return decontamination.without_quotes(docs, tables.read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sort all documents so that every stretch has the sources' target weights, and keep their slots."""
    return mixing.mixed(docs, slot=MIX_SLOT)


def cut_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard, and keep the order that the mix gave them inside it.

    Documents that have not been mixed before are mixed here.
    """
    return sharding.sharded(docs, slot=MIX_SLOT if MIX_SLOT in docs.columns else None)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = tables.read(spark, folder, "documents")
    for _, stage in STAGES:
        path = tables.scratch(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
