"""Passages that documents share, found by comparing suffixes in groups of equal prefix.

A passage repeats when two suffixes (texts from some word on) agree in their first 50 words.
Comparing all suffixes would move the corpus many times over, so the prefix that splits them
into groups grows in three steps, and a suffix goes on only while another document shares it:

1. Of each window of 50 words, the run of 8 words with the smallest hash is its anchor.
   Windows in a row that have the same anchor stand for one another. Equal windows have
   equal anchors, so windows whose anchor occurs in one document only are done.
2. Stretches of windows with a shared anchor are compared as a whole.
3. Where an anchor has different stretches, their windows are compared one by one.

Every comparison is an aggregation to the smallest id, so a passage that a third of all
documents share never gathers in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.llm.text import hashes, list_parts, words
from followgraph.session import saved

WINDOW = 50
ANCHOR = 8
RUN = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("first", T.IntegerType()),
                    T.StructField("windows", T.IntegerType())])
CUT = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("windows", T.IntegerType())])


def anchored_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, anchor, first window, number of windows) of all runs of windows with one anchor."""
    if len(values) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    grams = values[:len(values) - ANCHOR + 1].copy()
    for step in range(1, ANCHOR):
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= values[step:step + len(grams)]
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The leftmost smallest of ever more neighbours, until all of a window's runs are covered.
    smallest, width, wanted = np.arange(len(grams)), 1, WINDOW - ANCHOR + 1
    while width < wanted:
        ahead = min(width, wanted - width)
        left, right = smallest[:-ahead], smallest[ahead:]
        smallest = np.where(grams[right] < grams[left], right, left)
        width += ahead
    sizes = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    document = np.repeat(np.arange(len(sizes)), sizes)
    window = np.arange(len(document)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    anchor = smallest[offsets[document] + window]
    begins = np.nonzero(np.diff(anchor, prepend=-1))[0]
    return document[begins], grams[anchor[begins]].view(np.int64), window[begins], np.diff(begins, append=len(anchor))


@F.arrow_udf(T.ArrayType(RUN))
def _runs(lists: pa.Array) -> pa.Array:
    sizes, columns = [np.zeros(1, np.int64)], []
    for values, offsets in list_parts(lists):
        document, *found = anchored_runs(values, offsets)
        sizes.append(np.bincount(document, minlength=len(offsets) - 1))
        columns.append(found)
    anchor, first, windows = (np.concatenate(column) for column in zip(*columns)) if columns else [np.zeros(0, int)] * 3
    flat = pa.StructArray.from_arrays(
        [pa.array(anchor), pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))], fields=list(
            pa.struct([("anchor", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())])))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), flat)


@F.arrow_udf(T.ArrayType(CUT))
def _kept_stretches(n_words: pa.Array, cuts: pa.Array) -> pa.Array:
    """(first word, number of words) of what no repeated window covers."""
    out = []
    for n, found in zip(n_words.to_pylist(), cuts):
        at, kept = 0, []
        for first, last in sorted((c["first"], c["first"] + c["windows"] - 1 + WINDOW) for c in found.as_py() or ()):
            if first > at:
                kept.append({"first": at, "windows": first - at})
            at = max(at, last)
        if at < n:
            kept.append({"first": at, "windows": n - at})
        out.append(kept)
    return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("windows", pa.int32())])))


def repeated_windows(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, mark, first, windows): windows of 50 words from word ``first`` on that a smaller id also has.

    ``mark`` is the hash of the text, which tells rows that repeat an id apart.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("mark"),
                             F.col(text_column).alias("text")).where("id IS NOT NULL")
    runs = saved(texts.select("id", "mark", F.explode(_runs(hashes(words(F.col("text"))))).alias("run"))
                 .select("id", "mark", "run.*"), "window-runs")
    shared = runs.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    spots = (runs.join(shared, "anchor", "left_semi")
             .groupBy("id", "mark").agg(F.collect_set(F.struct("anchor", "first", "windows")).alias("spots")))
    stretch = F.array_join(F.slice("tokens", F.col("spot.first") + 1, F.col("spot.windows") + WINDOW - 1), " ")
    stretches = saved(texts.join(spots, ["id", "mark"]).select("id", "mark", words(F.col("text")).alias("tokens"), "spots")
                      .select("id", "mark", "tokens", F.explode("spots").alias("spot"))
                      .select("id", "mark", "spot.*", stretch.alias("stretch"))
                      .withColumn("digest", F.unhex(F.md5("stretch"))), "shared-stretches")

    owners = saved(stretches.groupBy("anchor", "digest").agg(F.min("id").alias("owner")), "stretch-owners")
    copies = stretches.join(owners, ["anchor", "digest"]).where("id > owner").select("id", "mark", "first", "windows")

    different = owners.groupBy("anchor").count().where("count > 1")
    own = (stretches.join(owners.join(different, "anchor", "left_semi").withColumnRenamed("owner", "id"),
                          ["anchor", "digest", "id"])
           .select("id", "mark", "first", "windows", F.split("stretch", " ").alias("tokens")))
    each = saved(own.select("id", "mark", "first", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("tokens") - WINDOW + 1),
        lambda i: F.unhex(F.md5(F.array_join(F.slice("tokens", i, WINDOW), " ")))))), "shared-windows")
    lowest = each.groupBy("col").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    parts = each.join(lowest, "col").where("id > low").select(
        "id", "mark", (F.col("first") + F.col("pos")).alias("first"), F.lit(1).alias("windows"))
    return copies.union(parts)


def drop_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, n_words, n_removed and kept_text.

    Words are runs of anything but ASCII white space. A word goes if some window of 50
    consecutive words that covers it also starts anywhere in a document of a smaller id;
    windows are judged on the texts as given. Kept words are joined by one space. NULL and
    empty texts have no words. Documents without an id keep all their words and take none
    from others. Rows that repeat an id are separate documents, none of which is earlier than
    the other. Other columns are ignored.
    """
    cuts = repeated_windows(documents, id_column, text_column).groupBy("id", "mark").agg(
        F.collect_set(F.struct("first", "windows")).alias("cuts"))
    tokens = documents.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"))
    joined = (tokens.join(cuts, (F.col("key") == F.col("id")) & (F.xxhash64("text") == F.col("mark")), "left")
              .select("key", words(F.col("text")).alias("tokens"), "cuts")
              .withColumn("kept", F.when(F.col("cuts").isNotNull(), _kept_stretches(F.size("tokens"), F.col("cuts")))))
    left = F.when(F.col("kept").isNull(), F.col("tokens")).otherwise(F.flatten(F.transform(
        "kept", lambda part: F.slice("tokens", part["first"] + 1, part["windows"]))))
    return (joined.select("key", F.size("tokens").cast("bigint").alias("n_words"), left.alias("left"))
            .select(F.col("key").alias(id_column), "n_words",
                    (F.col("n_words") - F.size("left")).alias("n_removed"), F.array_join("left", " ").alias("kept_text")))
