"""Group spelling variants: words one letter apart, found through PartEnum signatures.

The letters of a word, counted, are a binary vector ("a second e" is one of its places). One
inserted, deleted or replaced letter changes at most two places. The alphabet is partitioned into
groups of letters that are about equally frequent, and signatures enumerate what is left of a word
without two of the groups: near words agree on at least one of them. As a single change also leaves
one half of the word as it was, signatures hold that half and the letters of the other one. Words
with equal signatures are joined and their edit distance is checked.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.session import saved

GROUPS = 4
NOT_LATIN = r"[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def latin_words(text: Column) -> Column:
    """Runs of Latin letters, with A-Z in lower case; none for NULL."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_LATIN), "")


def spelling_variants(words: DataFrame, word_column: str = "word", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """One row per distinct word with the more usual spelling that it is probably a variant of.

    ``words`` has a row per occurrence; NULL, shorter and rarer words are left out, other columns
    are ignored. Two words are near if one inserted, deleted or replaced character makes them equal.

    Columns: word, n (occurrences), form (of the near words that occur at least ``ratio`` times as
    often, the most frequent; of equal ones the first in code-point order; else NULL), form_n, root
    (where following the forms ends, the word itself without one), n_near (number of near words).
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead back to the word")
    counted = saved(words.select(F.col(word_column).alias("word")).where(F.char_length("word") >= min_length)
                    .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    near = (near_words(counted).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best")))
    formed = saved(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= F.col("n") * ratio, F.struct(
            F.col("best.other").alias("word"), (-F.col("best.col1")).alias("n"))).alias("form")), "word-forms")
    return formed.join(_roots(formed), "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.n").alias("form_n"))


def _letter_groups(counted: DataFrame) -> list[str]:
    """The alphabet in groups of about equal frequency. It has a row per character, whatever the corpus."""
    letters = (counted.select(F.explode(F.split("word", "")).alias("letter"))
               .groupBy("letter").count().orderBy(F.desc("count"), "letter").collect())
    groups, sizes = [""] * GROUPS, [0] * GROUPS
    for letter, count in letters:
        least = sizes.index(min(sizes))
        groups[least] += letter
        sizes[least] += count
    return groups


def _signatures(short_length: Column, dropped: list[str]) -> Column:
    """Hashes of a word for partners with which the shorter one has ``short_length`` characters."""
    half = F.floor(short_length / 2).cast("int")
    rest = F.char_length("word") - half
    sides = [(F.left("word", half), F.right("word", rest)),
             (F.right("word", short_length - half), F.left("word", F.char_length("word") - short_length + half))]
    return F.array(*[
        F.xxhash64(F.lit(side), F.lit(number), short_length, kept,
                   F.array_join(F.array_sort(F.split(F.translate(changed, letters, ""), "")), ""))
        for side, (kept, changed) in enumerate(sides) for number, letters in enumerate(dropped)])


def near_words(counted: DataFrame) -> DataFrame:
    """(word, other, other_n): every ordered pair of near words once, from distinct (word, n)."""
    groups = _letter_groups(counted)
    length = F.char_length("word")

    def signed(short_length: Column, dropped: list[str]) -> DataFrame:
        return counted.select("word", "n", F.explode(_signatures(short_length, dropped)).alias("signature"))

    def near(left: DataFrame, right: DataFrame, which: Column) -> DataFrame:
        other = right.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
        return (left.join(other, "signature").where(which & (F.levenshtein("word", "other", 1) == 1))
                .select("word", "n", "other", "other_n"))

    # A replaced letter changes two places of the vector, an inserted one changes one.
    pairs = signed(length, [x + y for x, y in combinations(groups, 2)])
    replaced = near(pairs, pairs, F.col("word") < F.col("other"))
    inserted = near(signed(length, groups), signed(length - 1, groups), F.lit(True))
    found = replaced.union(inserted).distinct()
    return found.select("word", "other", "other_n").union(found.select("other", "word", "n"))


def _roots(formed: DataFrame) -> DataFrame:
    """(word, root) of words with a form. Each round doubles how far ahead a word looks."""
    ahead = saved(formed.where("form IS NOT NULL").select("word", F.col("form.word").alias("root")), "word-roots")
    while True:
        following = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = saved(ahead.join(following, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.drop("moved")
