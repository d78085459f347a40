"""Licence statements in documents, found by comparing passages with licence templates.

A passage is a run of consecutive sentences or lines. Passages and templates are reduced to
lower-cased words and compared by the Dice coefficient of their sets of word pairs. Two sets
are only alike enough if their sizes are and if they share enough pairs, which leaves little
to compare:

1. A document that states a licence has one of any third of the template's pairs. Each
   template is looked for by its pairs of longest words; few documents have any of them.
2. In the documents left, the words of every sentence and those it shares with a template
   are counted. These counts, and the bounds on a passage's size, pick the passages.
3. Only passages picked are put together and compared pair by pair.
"""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.llm.text import terms
from followgraph.session import saved

SENTENCE_END = r"(?<=\n)|(?<=[.!?][ \t\r])"


def _pairs(text: Column) -> Column:
    """Hashes of the text's neighbouring words, repeats included."""
    def of_words(word: Column) -> Column:
        found = F.transform(F.sequence(F.lit(0), F.size(word) - 2),
                            lambda i: F.xxhash64(F.get(word, i), F.get(word, i + 1)))
        return F.when(F.size(word) > 1, found).otherwise(F.array().cast("array<bigint>"))
    # The words are an argument here, or Spark might split the text again for every pair.
    return F.flatten(F.transform(F.array(terms(text)), of_words))


def known_templates(spark: SparkSession) -> DataFrame:
    """(license, template) of common licence notices and short licence texts."""
    notices = json.loads(files(__package__).joinpath("licenses.json").read_text(encoding="utf-8"))
    return spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts],
                                 "license string, template string")


def _prepared(templates: DataFrame, least_shared: float) -> DataFrame:
    """Templates with their distinct pairs, and rare, the pairs to look for in documents."""
    table = saved(templates.where("license IS NOT NULL").select(
        "license", F.xxhash64("template").alias("template"), terms(F.col("template")).alias("words"),
        F.array_distinct(_pairs(F.col("template"))).alias("known")).distinct().coalesce(1), "license-templates")
    sized = table.withColumns({"n_words": F.size("words"), "size": F.size("known")}).where("size > 0")
    letters = (sized.select("template", "size", "words", F.posexplode("words").alias("at", "word"))
               .select("template", "size", "word", F.get("words", F.col("at") + 1).alias("next")).where("next IS NOT NULL")
               .select("template", "size", F.xxhash64("word", "next").alias("pair"),
                       (F.length("word") + F.length("next")).alias("letters")).distinct())
    # Were all of these missing, too few of the template's pairs would be left.
    longest = Window.partitionBy("template").orderBy(F.desc("letters"), "pair")
    rare = (letters.withColumn("rank", F.row_number().over(longest))
            .where(F.col("rank") <= F.floor(F.col("size") * (1 - least_shared)) + 1)
            .groupBy("template").agg(F.collect_list("pair").alias("rare")))
    return saved(sized.drop("words").join(rare, "template"), "license-templates")


def _passages(texts: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """(key, template, first, last): runs of sentences of the texts that may be like a template.

    Of runs that begin within half a template's length, and so overlap, the one that the
    counts of words make most like the template is returned.
    """
    by_pair = known.select("template", "n_words", "size", F.explode("known").alias("pair")).distinct()
    in_order = Window.partitionBy("key").orderBy("at")
    word, paired = F.col("words"), lambda pair, gap: F.struct(pair.alias("pair"), F.lit(gap).alias("gap"))
    sentences = (texts.select("key", F.posexplode(F.split("text", SENTENCE_END)).alias("at", "sentence"))
                 .select("key", "at", "sentence", terms(F.col("sentence")).alias("words")).where(F.size("words") > 0)
                 .withColumns({"ahead": F.lag(F.element_at(word, -1)).over(in_order), "behind": F.lead(word[0]).over(in_order),
                               "upto": F.sum(F.size(word)).over(in_order)}))
    # The pair across a gap belongs to the sentence after it; the one before it only takes note.
    pairs = F.concat(F.transform(_pairs(F.col("sentence")), lambda pair: paired(pair, 0)),
                     F.array(paired(F.xxhash64("ahead", word[0]), 1), paired(F.xxhash64(F.element_at(word, -1), "behind"), 2)))
    same = ["key", "template", "n_words", "size"]
    shared = (sentences.select("key", "at", F.size(word).alias("words"), "upto", F.explode_outer(pairs).alias("of"))
              .select("key", "at", "words", "upto", "of.*").join(F.broadcast(by_pair), "pair")
              .groupBy(*same, "at", "words", "upto")
              .agg(F.count_if(F.col("gap") < 2).alias("n"), F.count_if(F.col("gap") == 1).alias("n_gap")))
    whole = Window.partitionBy(*same)
    points = saved(shared.withColumns({"n_upto": F.sum("n").over(whole.orderBy("at")), "n_all": F.sum("n").over(whole)})
                   .where(F.col("n_all") >= F.col("size") * threshold / (2 - threshold))
                   # An end with a smaller part of its pairs in the template only makes a run less alike.
                   .where(F.col("n") + 1 >= F.col("words") * threshold / 2), "license-sentences")

    most = F.col("n_words") * (2 - threshold) / threshold
    starts = (points.withColumn("before", F.col("upto") - F.col("words"))
              .select(*same, F.col("at").alias("first"), "before", (F.col("n_upto") - F.col("n") + F.col("n_gap")).alias("n_before"),
                      F.explode(F.array(F.floor(F.col("before") / most), F.floor(F.col("before") / most) + 1)).alias("stretch")))
    ends = points.select("key", "template", F.col("at").alias("last"), "upto", "n_upto",
                         F.floor(F.col("upto") / most).alias("stretch"))
    length, common = F.col("upto") - F.col("before"), F.col("n_upto") - F.col("n_before")
    alike = F.least(common, F.col("n_words") - 1) / (length + F.col("n_words") - 2)
    return (starts.join(ends, ["key", "template", "stretch"])
            .where((F.col("last") >= F.col("first")) & (length <= most)
                   & (common >= F.col("size") * threshold / (2 - threshold)))
            .groupBy("key", "template", F.floor(2 * F.col("before") / F.col("n_words")).alias("part"))
            .agg(F.max_by(F.struct("first", "last"), F.struct(alike, -F.col("first"))).alias("run"))
            .select("key", "template", "run.*"))


def scan_licenses(documents: DataFrame, templates: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document: its id and licenses, the list of those it states.

    A passage of whole sentences or lines states a license if its Dice coefficient with a
    template is at least ``threshold``. It has at most ``(2 - threshold) / threshold`` times
    the template's words, so a repeated notice is not taken for one long passage. Where
    passages like templates of different licenses overlap, the most alike counts (ties: the
    last name). Each entry of ``licenses`` has the license, its best score and the passage that
    has it (ties: the last in alphabetical order). The list is in order of name, and empty if
    there is none, as for NULL or an empty text. Templates of fewer than two words match nothing.
    Rows that repeat an id get what any of them states. Other columns are ignored.

    The templates' rare pairs are gathered on the driver: some thousand numbers for the
    common licenses, a third of all word pairs of the templates at most.
    """
    known = _prepared(templates, threshold / (2 - threshold))
    rare = sorted({pair for row in known.select("rare").collect() for pair in row.rare})
    ids = documents.select(id_column)
    none = F.array().cast("array<struct<license:string,score:double,passage:string>>")
    if not rare:
        return ids.withColumn("licenses", none)

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    looked_for = F.expr(f"array({', '.join(f'{pair}L' if pair > -1 << 63 else 'bigint(-9223372036854775808)' for pair in rare)})")
    stating = saved(texts.where(F.arrays_overlap(_pairs(F.col("text")), looked_for))
                    .withColumn("key", F.md5(F.to_json(F.struct("id", "text")))).dropDuplicates(["key"]), "licensed-texts")
    runs = _passages(stating, known, threshold).groupBy("key").agg(
        F.collect_list(F.struct("template", "first", "last")).alias("runs"))

    def put_together(sentences: Column) -> Column:
        return F.transform("runs", lambda run: run.withField("passage", F.btrim(F.array_join(
            F.slice(sentences, run["first"] + 1, run["last"] - run["first"] + 1), ""), F.lit(" \t\r\n"))))

    # As above, an argument makes sure that a text is split once and not for every run.
    passages = stating.join(runs, "key").select("key", "id", F.explode_outer(F.flatten(F.transform(
        F.array(F.split("text", SENTENCE_END)), put_together))).alias("run")).select("key", "id", "run.*")
    pairs = F.array_distinct(_pairs(F.col("passage")))
    scored = (passages.withColumn("pairs", pairs).join(F.broadcast(known.drop("rare", "n_words")), "template")
              .withColumn("score", 2 * F.size(F.array_intersect("pairs", "known")) / (F.size("pairs") + F.col("size")))
              .where(F.col("score") >= threshold))

    def beaten(entry: Column) -> Column:
        return F.exists("entries", lambda other: (
            (other["license"] != entry["license"]) & (other["first"] <= entry["last"]) & (other["last"] >= entry["first"])
            & ((other["score"] > entry["score"]) | ((other["score"] == entry["score"]) & (other["license"] > entry["license"])))))

    found = (scored.groupBy("key", "id").agg(
        F.collect_list(F.struct("license", "score", "passage", "first", "last")).alias("entries"))
        .select("id", F.explode(F.filter("entries", lambda entry: ~beaten(entry))).alias("entry"))
        .groupBy("id", "entry.license").agg(F.max(F.struct("entry.score", "entry.passage")).alias("best"))
        .groupBy("id").agg(F.array_sort(F.collect_list(
            F.struct("license", "best.score", "best.passage"))).alias("licenses")))
    return (ids.join(found, ids[id_column].eqNullSafe(found["id"]), "left")
            .select(id_column, F.coalesce("licenses", none).alias("licenses")))
