"""The corpus operators applied to whole tables; each query takes the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import (
    decontamination, license_scan, near_duplicates, page_text, quality_rules, repeated_passages, resharding,
    source_mix, token_alignment, token_records, toxicity, url_filter,
)
from stockwise.llm.storage import saved
from stockwise.llm.url_filter import Rule

SHARDS = 24
END_ID = 1

#: English pages of one publisher are blocked but for its main site, as are two languages below one top-level domain.
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

URL_VERDICTS_SQL = """
with parts as (
    select page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages),
rules(verdict, host, path) as (values
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
fitting as (
    select p.page_id, arg_max(r.host || r.path, length(r.host || r.path)) as rule,
           arg_max(r.verdict, length(r.host || r.path)) as verdict
    from parts p join rules r on ends_with('.' || p.host, '.' || r.host) and starts_with(p.path, r.path)
    group by p.page_id)
select page_id, p.host, p.path, f.rule, coalesce(f.verdict, 'allow') as verdict
from parts p left join fitting f using (page_id)
"""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def severity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity and toxicity verdict of every document."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_severity(documents, table(spark, folder, "labels"))
    scored = documents.select("doc_id", toxicity.severity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "s.*", (F.col("s.toxic_probability") >= 0.5).alias("toxic"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    documents = table(spark, folder, "documents")
    mix = source_mix.mix_sources(documents, F.array("source"))
    of_source = mix.sources.withColumnRenamed("source", "of_source")
    return (mix.documents.join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "source", F.col("mix_size").alias("size"), "source_size", "target",
                    (F.col("mix_size") * F.col("mix_passes")).alias("taken")))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, notices and labels of every document."""
    documents = table(spark, folder, "documents")
    found = documents.select("doc_id", license_scan.scan_licenses(documents, F.col("text")).alias("s"))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    starts = F.col("s.starts")
    return found.select(
        "doc_id", "s.n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("s.start_labels").alias("base_labels"),
        labels(F.concat("s.start_labels", "s.block_labels")).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce(F.array_max("s.block_scores"), F.lit(0.0)))
        .alias("score"), "s.blocks")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    documents = table(spark, folder, "documents")
    forest = quality_rules.fit_quality(documents, table(spark, folder, "labels"))
    judged = documents.select("doc_id", quality_rules.quality(F.col("text"), forest).alias("q"))
    return judged.select("doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
                         "q.base_failed", "q.good_probability", "q.kept")


def token_record_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read them back, and list them with their places."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = token_records.write_records(table(spark, folder, "documents"), tokenizer, END_ID)
    index = token_records.with_global_start(token_records.offset_index(spark, path))
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file_no", "offset", "length")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a ten-word window of a benchmark item, and those items."""
    documents, items = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = decontamination.contamination(documents, decontamination.phrase_matches(documents, items))
    found = found.withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"})
    counted = documents.select("doc_id", decontamination.text_key(F.col("text")),
                               F.size(decontamination.words_of(F.col("text"))).cast("long").alias("n_words"))
    same = (F.col("text_key") == F.col("hit_key")) & F.col("doc_id").eqNullSafe(F.col("hit_id"))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def passages_across_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of fifty words or more that stand in several places of the corpus."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to even shards and list them as read back; so far, they lie in shards by their source."""
    size = resharding.document_bytes(F.col("text"))
    sharded = resharding.rewritten(table(spark, folder, "documents"), F.pmod(F.xxhash64("source"), F.lit(SHARDS)),
                                   size, SHARDS)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return sharded.select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return (page_text.main_texts(table(spark, folder, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document, and how common its links are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    found = token_alignment.alignments(table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                                       os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = saved(found.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    counts = saved(token_alignment.pair_counts(aligned), "linked-pairs")
    return token_alignment.with_link_scores(aligned, counts).drop("pairs", "times")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's address, with the rule that decided."""
    verdict = url_filter.verdicts(spark, F.col("url"), URL_RULES)
    return table(spark, folder, "pages").select("page_id", verdict.alias("v")).select("page_id", "v.*")
