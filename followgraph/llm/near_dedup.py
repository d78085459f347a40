"""Near duplicates by SimHash: fingerprints within two bits of each other are linked.

Two 64-bit fingerprints that differ in at most two bits agree in at least two of four
16-bit bands, so they share one of six 32-bit keys. Fingerprints that share a key are
compared 64 at a time: bit ``i`` of all of them lies in one machine word (a bit plane),
and two carry-save counters update the distances of all 64 with a few word operations.
A block is abandoned once all its distances exceed two.

A key shared by more than 64 fingerprints (large families of almost equal texts) takes
an exact way whose cost stays in proportion to their number: two fingerprints are within
two bits of each other exactly when some value is within one bit of both, so each is
linked through the 65 values within one bit of it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.llm.text import list_parts, words
from followgraph.operators.components import connected_components
from followgraph.session import saved

LANES = 64
BAND = 0xFFFF
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.arrow_udf(T.LongType())
def _majority_bits(shingles: pa.Array) -> pa.Array:
    """Bit i of the result is 1 if it is 1 in over half of a document's hashes."""
    out = []
    for values, offsets in list_parts(shingles):
        sizes = np.diff(offsets)
        full = sizes > 0
        prints = np.zeros(len(sizes), np.uint64)
        if full.any():
            starts = offsets[:-1][full]
            for bit in range(64):
                ones = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), starts)
                prints[full] |= (2 * ones > sizes[full]).astype(np.uint64) << np.uint64(bit)
        out.append(prints.view(np.int64))
    return pa.array(np.concatenate(out) if out else np.zeros(0, np.int64))


def _shingle_hashes(tokens: Column, length: int) -> Column:
    """XXH64 (seed 42) of every run of ``length`` words, or of the whole text if it has fewer."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - length),
        lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(tokens, i + k) for k in range(length)])))
    return (F.when(F.size(tokens) >= length, runs)
            .when(F.size(tokens) > 0, F.array(F.xxhash64(F.array_join(tokens, " "))))
            .otherwise(F.array().cast("array<bigint>")))


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every document; 0 for a text without words or NULL."""
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER, LOWER)
    return (documents.select(F.col(id_column).alias("id"), words(text).alias("tokens"))
            .select("id", _majority_bits(_shingle_hashes(F.col("tokens"), shingle_words))
                    .alias("fingerprint")))


def near_lanes(block: np.ndarray) -> np.ndarray:
    """Which fingerprints of each block are within two bits of each other.

    ``block`` has a row per block and 64 lanes; the result has, for each lane, a word
    whose bit k is 1 if lane k is near it.
    """
    one = np.uint64(1)
    planes = np.empty((64, len(block)), np.uint64)
    for bit in range(64):
        lane_bits = ((block >> np.uint64(bit)) & one).astype(np.uint8)
        planes[bit] = np.packbits(lane_bits, axis=1, bitorder="little").view("<u8")[:, 0]
    near = np.zeros(block.shape, np.uint64)
    for lane in range(block.shape[1]):
        active = np.arange(len(block))
        low = np.zeros(len(block), np.uint64)  # the counters' low and high bits, per lane
        high = low.copy()
        far = low.copy()
        for bit in range(64):
            plane = planes[bit][active]
            differs = plane ^ (np.uint64(0) - ((plane >> np.uint64(lane)) & one))
            carry = low & differs
            low ^= differs
            high |= carry
            far |= high & low
            if bit % 8 == 7:
                # The lane itself never differs, so it alone doesn't keep a block going.
                going = (~far & ~(one << np.uint64(lane))) != 0
                if not going.all():
                    near[active[~going], lane] = one << np.uint64(lane)
                    active, low, high, far = active[going], low[going], high[going], far[going]
                    if not len(active):
                        break
        near[active, lane] = ~far
    return near


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()),
                                       T.StructField("b", T.LongType())])))
def _links_in_blocks(members: pa.Array) -> pa.Array:
    """Links that connect what is near within each list of at most 64 fingerprints."""
    offsets = members.offsets.to_numpy()
    values = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = np.diff(offsets)
    a, b, counts = [], [], np.zeros(len(sizes), np.int64)
    order = np.argsort(sizes, kind="stable")
    for part in np.array_split(order, max(1, len(order) // 4096)):
        if not len(part):
            continue
        lanes = np.arange(int(sizes[part].max()))
        # Short blocks are filled up with copies of their last member.
        block = values[offsets[part][:, None] + np.minimum(lanes, sizes[part][:, None] - 1)]
        padded = np.pad(block, ((0, 0), (0, LANES - block.shape[1])), mode="edge")
        reach = near_lanes(padded)
        for k in range(LANES):  # everything that reaches lane k also reaches what k reaches
            through = (reach >> np.uint64(k)) & np.uint64(1) != 0
            reach |= np.where(through, reach[:, k:k + 1], np.uint64(0))
        lowest = reach & (np.uint64(0) - reach)
        root = np.log2(lowest.astype(np.float64)).astype(np.int64)
        linked = (root[:, :len(lanes)] != lanes) & (lanes < sizes[part][:, None])
        rows, at = np.nonzero(linked)
        counts[part] = linked.sum(axis=1)
        a.append((part[rows], block[rows, at]))
        b.append(block[rows, root[rows, at]])
    if not a:
        return pa.array([], members.type)
    row = np.concatenate([x[0] for x in a])
    back = np.argsort(row, kind="stable")
    pairs = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([x[1] for x in a])[back].view(np.int64)),
         pa.array(np.concatenate(b)[back].view(np.int64))], ["a", "b"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pairs)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within two bits of each other."""
    value = F.col("fingerprint")
    keys = [F.struct(F.lit(n).alias("bands"),
                     value.bitwiseAND(F.lit(_signed(BAND << 16 * i | BAND << 16 * j))).alias("bits"))
            for n, (i, j) in enumerate(combinations(range(4), 2))]
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(keyed.join(sizes, "key"), "fingerprint-keys")

    blocks = (shared.where(F.col("members") <= LANES)
              .groupBy("key").agg(F.collect_list("fingerprint").alias("block")))
    compared = (blocks.select(F.explode(_links_in_blocks("block")).alias("link"))
                .select("link.a", "link.b"))

    crowded = shared.where(F.col("members") > LANES).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << bit)) for bit in range(64)])
    around = crowded.select(
        "fingerprint", F.explode(F.transform(flips, lambda flip: value.bitwiseXOR(flip))).alias("middle"))
    lowest = around.groupBy("middle").agg(F.min("fingerprint").alias("b"),
                                          F.count("*").alias("members")).where("members > 1")
    through = around.join(lowest, "middle").select(F.col("fingerprint").alias("a"), "b")
    return compared.union(through).where("a != b").distinct()


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """One row per document with its fingerprint and its group of near duplicates.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Texts
    without words (and NULL) have the fingerprint 0 and are linked like any other.
    Groups are transitive. Rows that repeat an id are fingerprinted each; a NULL id
    belongs to its group but names it only if the group has no other. The id may be of
    any type that can be ordered. Other columns are ignored.

    Columns: the id, fingerprint (16 hexadecimal digits), component_id (the smallest id of
    the group), group_fingerprint (never NULL, the same for a whole group only).
    """
    rows = saved(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(prints), "a", "b")
    labelled = (prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .select("fingerprint", "first_id",
                        F.coalesce("component", "fingerprint").alias("component")))
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(first, "component").select("fingerprint", "component", "component_id")

    def digits(column: str) -> Column:
        return F.lower(F.lpad(F.hex(column), 16, "0"))

    return (rows.join(named, "fingerprint")
            .select(F.col("id").alias(id_column), digits("fingerprint").alias("fingerprint"),
                    "component_id", digits("component").alias("group_fingerprint")))
