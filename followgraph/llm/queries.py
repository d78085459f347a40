"""The text operators applied to whole tables, each as ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm import (
    bpe, decontamination, exact_dedup, language_id, license_scan, near_dedup, quality,
    substring_dedup, toxicity, url_filter, vector_search,
)
from followgraph.sources.tables import read_table

# Hosts and paths whose pages are let through or blocked.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
# Labels of up to this many documents are sent to every task; more are joined by a shuffle.
BROADCAST_LABELS = 2_000_000


def held_out() -> Column:
    """A fifth of all documents, chosen by their id, that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"), license_scan.known_templates(spark))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = language_id.learn(documents.where(~held_out()))
    found = language_id.language_of(spark, F.col("text"), model)
    return documents.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def passage_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents")).drop("chunks")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from heuristics over all of them."""
    documents = read_table(spark, tables_dir, "documents")
    return quality.score_quality(documents, quality.learn(documents))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontamination.contained_items(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    model = toxicity.learn(documents.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.with_toxicity(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL of every page is let through or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    tokens = bpe.tokenized(read_table(spark, tables_dir, "documents"), bpe.read_definition(vocabulary_file))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                         F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_neighbours(vector_search.build_index(embeddings), embeddings.where("vec_id % 100 = 0"))
