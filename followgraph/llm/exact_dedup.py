"""Exact duplicates among documents, found by comparing lists of chunk identifiers.

Each text, without its white space, is cut into chunks where its own content says
so, and every distinct chunk is moved once to a dictionary that gives it a verified
identifier. Documents are equal when their ordered identifier lists are equal, so
after the dictionary only those short lists move, never the long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.session import saved

SPACES = " \t\n\x0b\f\r"
# A chunk ends after the first of these letter pairs beyond 256 characters, so an
# insertion moves only the cuts near it; text without such a pair is cut at 4,096.
CHUNK = r"(?s).{256,4094}?[aeiou][bfgpvwz]|.{1,4096}"


def exact_copies(documents: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document: its group of equal texts and whether it is the one that stays.

    Texts are equal when they are identical after deleting ASCII white space. The
    longest original (in code points) stays, then the smallest id. NULL counts as an
    empty text, and all empty texts are equal. Rows that repeat an id with an equal
    text count in ``group_size`` and share the verdict. Other columns are ignored.

    Columns: the id, keep_id, group_size, kept, text_sha256 (of the text without white
    space), chunks (the ordered identifiers).
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    cut = (documents
           .select(F.col(id_column).alias("id"), F.length(text).alias("n_chars"),
                   F.translate(text, SPACES, "").alias("packed"))
           .select("id", "n_chars", "packed",
                   F.regexp_extract_all("packed", F.lit(CHUNK), F.lit(0)).alias("pieces")))

    dictionary = (cut.select(F.explode("pieces").alias("piece"))
                  .groupBy(F.xxhash64("piece").alias("mark"), "piece").agg(F.count("*").alias("uses")))
    # Different chunks under one 64-bit mark: about n * n / 2**65 of n chunks, in practice none.
    shared = [row.mark for row in
              dictionary.groupBy("mark").count().where("count > 1").select("mark").collect()]

    def identifier(piece):
        mark = F.xxhash64(piece)
        short = F.hex(mark)
        return F.when(mark.isin(shared), F.sha2(piece, 256)).otherwise(short) if shared else short

    lists = saved(cut.select(
        "id", "n_chars", F.sha2("packed", 256).alias("text_sha256"),
        F.transform("pieces", identifier).alias("chunks")), "chunk-lists")
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("id"))).alias("best")
    groups = lists.groupBy("chunks").agg(F.count("*").alias("group_size"), best)
    return (lists.join(groups, "chunks")
            .select(F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), "group_size",
                    F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), "text_sha256", "chunks"))
