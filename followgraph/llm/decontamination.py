"""Benchmark items inside documents, found by MinHash containment search.

Items are grouped by size (powers of two, in five-word shingles). For the group of size
u, a document is seen through windows of 2u shingles that start every u shingles: a short
item that would vanish in the MinHash of a long text makes up a good part of one such
window, so the two share a minimum in at least one of 48 slots (if the item is contained
to 0.8, all but about 1 in 20,000 times). Shared minima give candidates; each is then
verified by the exact share of the item's shingles that the whole document contains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.llm.text import hashes, list_parts, run_hashes, terms

SHINGLE_WORDS = 5
SLOTS = 48
# Items searched in one pass over the documents; their signatures go to every task.
ITEMS_PER_PASS = 50_000
_RANDOM = np.random.default_rng(5)
FACTORS = _RANDOM.integers(0, 1 << 63, SLOTS, np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _RANDOM.integers(0, 1 << 63, SLOTS, np.uint64)


def _shingles(tokens: str) -> Column:
    """The distinct five-word shingles of a column of words."""
    word = F.col(tokens)
    starts = F.sequence(F.lit(0), F.size(word) - SHINGLE_WORDS)
    runs = F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(word, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(F.size(word) >= SHINGLE_WORDS, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def item_signatures(items: list[tuple[int, np.ndarray]]) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """For each size u and slot, the items' minima in order, with the items' numbers."""
    groups: dict[int, list[tuple[int, np.ndarray]]] = {}
    for number, shingles in items:
        groups.setdefault(1 << int(len(shingles) - 1).bit_length(), []).append((number, shingles))
    signatures = {}
    for size, members in sorted(groups.items()):
        numbers = np.array([number for number, _ in members], np.int32)
        minima = np.array([(s[:, None] * FACTORS + SHIFTS).min(axis=0) for _, s in members])
        orders = np.argsort(minima, axis=0, kind="stable")
        signatures[size] = [(minima[orders[:, k], k], numbers[orders[:, k]]) for k in range(SLOTS)]
    return signatures


def _windows(bounds: np.ndarray, size: int, below: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How to merge blocks of ``below`` into blocks of ``size``.

    Returns the first lower block of each block, its document, and the next block of the
    same document (or itself, for the last).
    """
    counts = -(-np.diff(bounds) // size)
    lower = np.concatenate(([0], np.cumsum(-(-np.diff(bounds) // below))))
    owner = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    following = np.arange(len(owner)) + (within + 1 < counts[owner])
    return lower[owner] + within * (size // below), owner, following


def search(values: np.ndarray, bounds: np.ndarray, signatures: dict) -> np.ndarray:
    """Pairs (document, item) that share a minimum, each once and in order."""
    plans, below = [], 1
    for size in signatures:
        plans.append((size, *_windows(bounds, size, below)))
        below = size
    found = [np.zeros((0, 2), np.int64)]
    for slot in range(SLOTS if len(values) else 0):
        minima = values * FACTORS[slot] + SHIFTS[slot]
        for size, starts, owner, following in plans:
            minima = np.minimum.reduceat(minima, starts)
            window = np.minimum(minima, minima[following])
            keys, numbers = signatures[size][slot]
            first = np.searchsorted(keys, window)
            hit = np.nonzero(keys[np.minimum(first, len(keys) - 1)] == window)[0]
            if len(hit):
                many = np.searchsorted(keys, window[hit], "right") - first[hit]
                at = np.repeat(first[hit], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                found.append(np.stack([np.repeat(owner[hit], many), numbers[at]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def contained_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per benchmark item and document that contains it: both ids and containment.

    Containment is the share of the item's distinct five-word shingles that the document
    has, case and punctuation aside; pairs of at least ``threshold`` are returned. Items of
    fewer than five words have no shingle and are found nowhere, as are NULL texts. Rows
    that repeat an id are compared each. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = benchmark.select(F.col(item_column).alias("item"), terms(F.col(item_text_column)).alias("item_words"))
    items = (texts.select("item", _shingles("item_words").alias("item_shingles"), hashes("item_words").alias("marks"))
             .where(F.size("item_shingles") > 0)
             .groupBy("item_shingles").agg(F.collect_set("item").alias("same"), F.first("marks").alias("marks")))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    cut = documents.select(F.col(id_column).alias("id"), terms(F.col(text_column)).alias("tokens"))
    found = None
    for turn in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_shingles"), F.lit(passes)) == turn)
        rows = part.select("marks", F.xxhash64("item_shingles").alias("key")).collect()
        marks = [np.unique(run_hashes(np.array(row.marks, np.int64).view(np.uint64), np.array([0, len(row.marks)]),
                                      SHINGLE_WORDS)[0]) for row in rows]
        signatures = spark.sparkContext.broadcast(
            (item_signatures(list(enumerate(marks))), np.array([row.key for row in rows], np.int64)))

        @F.arrow_udf(T.ArrayType(T.LongType()))
        def candidates(lists: pa.Array) -> pa.Array:
            known, keys = signatures.value
            sizes, chosen = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
            for values, offsets in list_parts(lists):
                pairs = search(*run_hashes(values, offsets, SHINGLE_WORDS), known)
                sizes.append(np.bincount(pairs[:, 0], minlength=len(offsets) - 1))
                chosen.append(keys[pairs[:, 1]])
            return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                            pa.array(np.concatenate(chosen)))

        pairs = (cut.withColumn("items", candidates(hashes("tokens"))).where(F.size("items") > 0)
                 .select("id", _shingles("tokens").alias("shingles"), "items")
                 .select("id", "shingles", F.explode("items").alias("key"))
                 .join(part.select(F.xxhash64("item_shingles").alias("key"), "item_shingles", "same"), "key")
                 .withColumn("containment", F.size(F.array_intersect("item_shingles", "shingles"))
                             / F.size("item_shingles"))
                 .where(F.col("containment") >= threshold)
                 .select(F.col("id").alias(id_column), F.explode("same").alias(item_column), "containment"))
        found = pairs if found is None else found.union(pairs)
    return found
