"""The trie of conversation prefixes: what conversations share from their first turn on.

Each distinct sequence of first turns is a node. Subtree totals are found by time-forward
processing: every shard holds some of the conversations, visits their nodes sorted by depth,
deepest first, and a node sends its totals to its parent through a priority queue that spills
to disk. Nodes that lie in several shards then get the sum of what the shards found.

A node is known by two 64-bit numbers: the exclusive-or of a hash of each turn and its place.
They can be had for all prefixes of a conversation of any length without holding it in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.llm.running import with_running
from followgraph.llm.spill_queue import SpillQueue
from followgraph.llm.text import words
from followgraph.session import saved, shuffle_partitions

BAND = 1024         # levels of one conversation that a shard takes at most
OUT_ROWS = 10_000
NODE = ["a", "b"]
PARENT = ["parent_a", "parent_b"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text): the turns of every conversation, numbered from 1.

    Turns are ordered by ``turn``, NULL first, then by role and text. A NULL role or text is
    empty, repeated rows are turns of their own, rows without a conv_id are left out.
    """
    rows = conversations.select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text")).where("conv_id IS NOT NULL")
    numbered = with_running(rows, "conv_id", ["turn", "role", "text"], sums={"depth": F.lit(1).cast("bigint")})
    return numbered.select("conv_id", "depth", "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame, band_levels: int = BAND) -> DataFrame:
    """One row per node of the trie.

    ``turns`` has conv_id, depth (from 1 without gaps), role and text; ``conversations`` has the
    distinct conv_id of all conversations, also of those without a turn. Without conversations
    there are no nodes. Other columns are ignored. Of longer conversations than ``band_levels``
    turns, different shards take different levels.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (words of last texts that members
    after the first needn't repeat, summed over the subtree), ends_sha256 (digest of the ids of
    members that end here).
    """
    paths = _paths(turns, conversations)
    same = saved(paths.groupBy("depth", *NODE, *PARENT, "words")
                 .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "trie-nodes")
    above = same.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                        F.col("conv_id").alias("parent_conv_id"))
    children = (same.groupBy(*PARENT).agg(F.count("*").alias("n_children"))
                .withColumnsRenamed(dict(zip(PARENT, NODE))))
    nodes = saved(same.join(above, PARENT, "left").join(children, NODE, "left"), "trie-families")

    totals = _subtree_totals(paths, nodes, band_levels)
    empty = F.sha2(F.lit(""), 256)
    return (nodes.join(totals, NODE).join(_end_digests(paths), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", empty).alias("ends_sha256")))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes that each conversation passes, from the root (depth 0) to its end."""
    digest = F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)
    rows = (turns.select("conv_id", F.col("depth").cast("bigint"), digest.alias("digest"),
                         F.size(words(F.col("text"))).cast("bigint").alias("words"))
            .select("conv_id", "depth", "words", *[F.xxhash64(F.lit(seed), "depth", "digest").alias(f"own_{name}")
                                                   for seed, name in enumerate(NODE)]))
    passed = with_running(rows, "conv_id", ["depth"], xors={name: F.col(f"own_{name}") for name in NODE})
    parents = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(f"parent_{name}") for name in NODE]
    none = F.lit(None).cast("bigint")
    roots = conversations.select(
        F.col("conv_id").cast("bigint"), *[F.lit(0).cast("bigint").alias(name) for name in ["depth", "words", *NODE]],
        *[none.alias(name) for name in PARENT])
    return saved(passed.select("conv_id", "depth", "words", *NODE, *parents).unionByName(roots), "trie-paths")


def _subtree_totals(paths: DataFrame, nodes: DataFrame, band_levels: int) -> DataFrame:
    """(a, b, n_leaves, saved_tokens) of every node's subtree.

    Each node's own figures lie with its smallest member; other members pass it with zeros.
    """
    own = nodes.select("conv_id", "depth", F.col("n_children").isNull().cast("bigint").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    figures = ["leaves", "saved"]
    passed = saved(paths.join(own, ["conv_id", "depth"], "left").fillna(0, figures), "trie-figures")
    band = F.expr(f"greatest(depth - 1, 0) div {band_levels}")

    # Conversations longer than a band: what lies below it counts at the band's last turn.
    lower = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    below = (passed.where(F.col("depth") > band_levels).groupBy("conv_id", band.alias("band"))
             .agg(*[F.sum(name).alias(name) for name in figures])
             .select("conv_id", (F.col("band") * band_levels).alias("depth"),
                     *[F.sum(name).over(lower).alias(f"below_{name}") for name in figures]))
    shards = shuffle_partitions(paths.sparkSession)

    def with_below(name: str) -> Column:
        return (F.col(name) + F.coalesce(f"below_{name}", F.lit(0))).alias(name)

    rows = passed.join(below, ["conv_id", "depth"], "left").select(
        F.pmod(F.xxhash64("conv_id", band), F.lit(shards)).alias("shard"), "depth", *NODE, *PARENT,
        *map(with_below, figures))
    found = (rows.repartition(shards, "shard").sortWithinPartitions(F.desc("depth"), *NODE).drop("shard")
             .mapInArrow(_send_up(band_levels), "a bigint, b bigint, leaves bigint, saved bigint"))
    return found.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == OUT_ROWS:
            yield pa.record_batch([*map(list, zip(*part))], schema)
            part = []
    if part:
        yield pa.record_batch([*map(list, zip(*part))], schema)


def _send_up(band_levels: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Subtree totals within a shard, whose rows come deepest first."""
    def totals(batches: Iterator[pa.RecordBatch], queue: SpillQueue) -> Iterator[tuple]:
        for (depth, a, b, *parent), rows in groupby(_rows(batches), key=lambda row: row[:5]):
            leaves = saved_tokens = 0
            for row in rows:
                leaves, saved_tokens = leaves + row[5], saved_tokens + row[6]
            for message in queue.pop_before((-depth, a, b + 1)):
                leaves, saved_tokens = leaves + message[3], saved_tokens + message[4]
            yield a, b, leaves, saved_tokens
            # The first level of a lower band has its parents in another shard, which know of it.
            if depth == 1 or depth > 1 and (depth - 1) % band_levels:
                queue.push((1 - depth, *parent, leaves, saved_tokens))

    schema = pa.schema([(name, pa.int64()) for name in ("a", "b", "leaves", "saved")])
    return lambda batches: _batches(totals(batches, SpillQueue()), schema)


def _end_digests(paths: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) of nodes where conversations end.

    Ids are joined in chunks of neighbouring ids, and a task reads the chunks of a node one by one.
    """
    lengths = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    chunks = (paths.join(lengths, ["conv_id", "depth"])
              .groupBy(*NODE, F.shiftright("conv_id", 12).alias("chunk"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").select(*NODE, "ids")
            .mapInArrow(_digest_ids, "a bigint, b bigint, ends_sha256 string"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple]:
        for node, rows in groupby(_rows(batches), key=lambda row: row[:2]):
            digest, comma = hashlib.sha256(), ""
            for row in rows:
                digest.update((comma + row[2]).encode())
                comma = ","
            yield *node, digest.hexdigest()

    yield from _batches(digests(), pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
