"""Prepare the documents table for training: filter it, remove duplicates and leaks, tokenize it.

Each stage takes all documents that the one before kept. ``run`` writes every stage's result
under the session's shared work folder, so a lost executor never costs more than one stage.
A row is known by its id and text; NULL ids and texts are allowed, rows that repeat both are
one document, and further columns are carried along unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm import bpe, decontamination, exact_dedup, language_id, near_dedup
from followgraph.session import saved
from followgraph.sources.tables import read_table


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column, under a name that is still free, that is equal for equal ids and texts only."""
    key = "document_key"
    while key in (name.lower() for name in docs.columns):
        key += "_"
    return docs.withColumn(key, F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text"))), key


def _keep(keyed: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """One row for each of the kept keys."""
    return keyed.join(kept.select(key), key, "left_semi").dropDuplicates([key]).drop(key)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents whose language can't be determined: those without a letter."""
    model = language_id.learn(docs)
    if not model.languages:  # nothing to learn from, so only the letters count
        return docs.where(F.coalesce("text", F.lit("")).rlike(r"\p{L}"))
    name = "found_language"
    while name in (column.lower() for column in docs.columns):
        name += "_"
    found = docs.withColumn(name, language_id.language_of(spark, F.col("text"), model))
    return found.where(F.col(f"{name}.lang_pred") != language_id.UNKNOWN).drop(name)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are equal but for white space, keep the longest, then that of the smallest id."""
    keyed, key = _with_key(docs)
    return _keep(keyed, exact_dedup.exact_copies(keyed, id_column=key).where("kept"), key)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id of every group of near duplicates."""
    keyed, key = _with_key(docs)
    groups = near_dedup.near_duplicates(keyed, id_column=key)
    return _keep(keyed, groups.where(F.col(key) == F.col("component_id")), key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark table."""
    keyed, key = _with_key(docs)
    leaks = decontamination.contained_items(keyed, read_table(spark, tables_dir, "benchmark"), id_column=key)
    return keyed.join(leaks.select(key), key, "left_anti").drop(key)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the tokens' text decoded from them."""
    return bpe.tokenized(docs, bpe.read_definition())


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the tokens of the documents that remain."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
