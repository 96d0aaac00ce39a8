"""From raw documents to evenly sharded training documents, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import decontamination, near_duplicates, resharding, source_mix, toxicity
from stockwise.llm.queries import SHARDS, table
from stockwise.llm.storage import saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_severity(docs, table(spark, sf_dir, "labels"))
    return docs.where(~toxicity.rejected(F.col("text"), model))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.first_of_each_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word window of a benchmark item."""
    return decontamination.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    mixed = source_mix.mix_sources(docs, F.array("source")).documents
    passes = F.explode(F.sequence(F.lit(1), F.col("mix_passes")))
    return mixed.where("mix_passes > 0").withColumn("mix_pass", passes).select(*docs.columns)


def in_even_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents to even shards, with shard and slot; so far, they lie in shards by their source."""
    return resharding.rewritten(docs, F.pmod(F.xxhash64("source"), F.lit(SHARDS)),
                                resharding.document_bytes(F.col("text")), SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed_to_weights),
    ("sharding", in_even_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
