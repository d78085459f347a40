"""Toxicity by class-conditional models of words and word pairs.

One model is learned from toxic texts and one from ordinary texts. As in Kneser-Ney
smoothing, an expression counts by the number of different texts it occurs in, and what a
class doesn't explain by itself backs off: pairs to single words, and words to an estimate
that both classes share. The two classes are compared with each other by a likelihood-ratio
test, whatever their shares of all texts. The surer it is that they differ, the more of the
difference counts; below `EVIDENCE` an expression weighs the same in both and cancels out.
The evidence needed is the same for any number of texts, so a larger corpus tells more
expressions apart, and the model is a table that can grow with it.

A text's score is the difference of the two log-likelihoods per word, put on a scale from
0 to 1 by a logistic curve fitted to all training texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from followgraph.llm.text import hashes, list_parts, run_hashes, terms
from followgraph.session import saved

EVIDENCE = 9.0  # likelihood-ratio statistic that chance reaches in 3 of 1000 expressions
BROADCAST_EXPRESSIONS = 2_000_000  # a model of more expressions is joined by a shuffle


@dataclass
class ToxicityModel:
    """Weights of expressions by hash, and the logistic curve.

    A text's log-likelihood ratio is the sum of the weights of all its words and pairs: a
    pair's weight is what it adds to that of its second word. ``keys``, in order, and
    ``weights`` repeat the table for tasks to look up; they are None if it is too large.
    """

    expressions: DataFrame
    keys: np.ndarray | None
    weights: np.ndarray | None
    slope: float = 0.0
    offset: float = 0.0


def _weight(toxic: Column, ordinary: Column, share: Column) -> Column:
    """Log-likelihood ratio of an expression by its texts of both classes; 0 without evidence.

    ``share`` is the part of its texts that would be toxic if the classes didn't differ. One
    text divided in this way is added to the counts.
    """
    n = toxic + ordinary
    evidence = 2 * (F.when(toxic > 0, toxic * F.log(toxic / (n * share))).otherwise(0.0)
                    + F.when(ordinary > 0, ordinary * F.log(ordinary / (n * (1 - share)))).otherwise(0.0))
    ratio = F.log((toxic + share) / share) - F.log((ordinary + 1 - share) / (1 - share))
    return F.when(evidence > EVIDENCE, ratio * (1 - EVIDENCE / evidence)).otherwise(0.0)


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("before", T.LongType()), T.StructField("word", T.LongType())])))
def _distinct_pairs(lists: pa.Array) -> pa.Array:
    before, after, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
    for values, offsets in list_parts(lists):
        pairs, bounds = run_hashes(values, offsets, 2)
        for start, first, last in zip(offsets, bounds, bounds[1:]):
            at = start + np.unique(pairs[first:last], return_index=True)[1]
            before.append(values[at].view(np.int64))
            after.append(values[at + 1].view(np.int64))
            counts.append(len(at))
    sides = [pa.array(np.concatenate(side)) for side in (before, after)]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()),
                                    pa.StructArray.from_arrays(sides, ["before", "word"]))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _expressions(lists: pa.Array) -> pa.Array:
    """Hashes of all words and pairs of every text."""
    found, counts = [np.zeros(0, np.uint64)], [0]
    for values, offsets in list_parts(lists):
        pairs, bounds = run_hashes(values, offsets, 2)
        for i in range(len(offsets) - 1):
            found += [values[offsets[i]:offsets[i + 1]], pairs[bounds[i]:bounds[i + 1]]]
            counts.append(len(found[-2]) + len(found[-1]))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()),
                                    pa.array(np.concatenate(found).view(np.int64)))


def learn(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
          broadcast_expressions: int = BROADCAST_EXPRESSIONS) -> ToxicityModel:
    """Learn from every text labelled 1 (toxic) or 0; other labels and NULL texts are left out.

    Equal texts count once, as toxic if any of them is. Without texts of both classes,
    every score is the share of toxic texts.
    """
    texts = saved(labelled.where(F.col(label_column).isin(0, 1) & F.col(text_column).isNotNull())
                  .select(F.col(label_column).cast("int").alias("toxic"), hashes(terms(F.col(text_column))).alias("tokens"))
                  .groupBy(F.xxhash64("tokens").alias("mark"))
                  .agg(F.max("toxic").alias("toxic"), F.first("tokens").alias("tokens")), "toxicity-texts")
    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    n_words = F.size(F.array_distinct("tokens"))
    uses, toxic_uses = [int(value or 0) for value in texts.agg(F.sum(n_words), F.sum(toxic * n_words)).first()]
    share = (toxic_uses + 1) / (uses + 2)

    def counted(rows: DataFrame, *keys: str) -> DataFrame:
        """Ordinary and toxic texts of all expressions; those of a single text say nothing of others."""
        return (rows.groupBy(*keys).agg(F.sum(1 - toxic).alias("ordinary"), F.sum(toxic).alias("toxic"))
                .where(ordinary + toxic > 1))

    words = saved(counted(texts.select("toxic", F.explode(F.array_distinct("tokens")).alias("word")), "word")
                  .withColumn("weight", _weight(toxic, ordinary, F.lit(share))), "toxicity-words")
    # A pair is compared with what its first word leads to expect.
    expected = words.select(F.col("word").alias("before"),
                            ((toxic + share) / (toxic + ordinary + 1)).alias("expected"))
    pairs = (counted(texts.select("toxic", F.explode(_distinct_pairs("tokens")).alias("pair")).select("toxic", "pair.*"),
                     "before", "word")
             .join(expected, "before").withColumn("own", _weight(toxic, ordinary, F.col("expected")))
             .where("own != 0").select("before", "word", "own").join(words.select("word", "weight"), "word"))
    as_pair = F.element_at(_expressions(F.array("before", "word")), 3)
    expressions = saved(words.where("weight != 0").select(F.col("word").alias("expression"), "weight")
                        .unionByName(pairs.select(as_pair.alias("expression"), (F.col("own") - F.col("weight")).alias("weight"))),
                        "toxicity-expressions")
    model = ToxicityModel(expressions, None, None)
    if expressions.count() <= broadcast_expressions:
        found = expressions.toArrow()
        keys = found["expression"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        model.keys, model.weights = keys[order], found["weight"].to_numpy()[order]

    scored = _with_difference(texts, F.col("tokens"), model, "x").select("toxic", F.round("x", 4).alias("x"))
    curve = scored.groupBy("x").agg(F.count("*").alias("n"), F.sum(toxic).alias("toxic")).toArrow()
    model.slope, model.offset = fit_curve(*(curve[name].to_numpy() for name in ("x", "n", "toxic")))
    return model


def fit_curve(x: np.ndarray, n: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``positive`` of ``n`` cases at each x."""
    total, hits = n.sum(), positive.sum()
    offset = math.log((hits + 0.5) / (total - hits + 0.5))
    if not 0 < hits < total:
        return 0.0, offset if total else -math.inf
    mean = (x * n).sum() / total
    spread = math.sqrt(((x - mean) ** 2 * n).sum() / total) or 1.0
    z = np.stack([(x - mean) / spread, np.ones(len(x))])
    weights = np.array([0.0, offset])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ z, -30, 30)))
        # A weak pull towards 0 keeps the slope finite where the classes are apart.
        gradient = z @ (n * p - positive) + 0.1 * weights
        weights = weights - np.linalg.solve((z * (n * p * (1 - p))) @ z.T + 0.1 * np.eye(2), gradient)
    return float(weights[0] / spread), float(weights[1] - weights[0] * mean / spread)


def _difference(spark: SparkSession, tokens: Column, model: ToxicityModel) -> Column:
    """Toxic less ordinary log-likelihood per word of every text; 0 without words."""
    shared = spark.sparkContext.broadcast((model.keys, model.weights))

    @F.arrow_udf(T.DoubleType())
    def difference(lists: pa.Array) -> pa.Array:
        keys, weights = shared.value
        found = [np.zeros(0)]
        for values, offsets in list_parts(lists):
            sums = np.zeros(len(offsets) - 1)
            for expressions, bounds in ((values, offsets), run_hashes(values, offsets, 2)):
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, expressions), len(keys) - 1)
                    total = np.concatenate(([0.0], np.cumsum(np.where(keys[at] == expressions, weights[at], 0.0))))
                    sums += total[bounds[1:]] - total[bounds[:-1]]
            found.append(sums / np.maximum(np.diff(offsets), 1))
        return pa.array(np.concatenate(found))

    return difference(tokens)


def _with_difference(texts: DataFrame, tokens: Column, model: ToxicityModel, name: str) -> DataFrame:
    """Add the texts' log-likelihood difference per word, by a join if the model is too large to send."""
    if model.keys is not None:
        return texts.withColumn(name, _difference(texts.sparkSession, tokens, model))
    # Row numbers are only the same in every use once they are written.
    rows = saved(texts.select(F.struct(*texts.columns).alias("row"), tokens.alias("tokens"),
                              F.monotonically_increasing_id().alias("number")), "toxicity-rows")
    sums = (rows.select("number", F.explode(_expressions("tokens")).alias("expression"))
            .join(model.expressions, "expression").groupBy("number").agg(F.sum("weight").alias("sum")))
    return (rows.join(sums, "number", "left")
            .select("row.*", (F.coalesce("sum", F.lit(0.0)) / F.greatest(F.size("tokens"), F.lit(1))).alias(name)))


def _on_curve(difference: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-(difference * model.slope + F.lit(model.offset))))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of every text; NULL counts as a text without words.

    For models that tasks can look up; `with_toxicity` takes any.
    """
    if model.keys is None:
        raise ValueError("the model is too large to send to every task; use with_toxicity")
    return _on_curve(_difference(spark, hashes(terms(text)), model), model)


def with_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text",
                  score_column: str = "score") -> DataFrame:
    """Add the score from 0 to 1 of every text; NULL counts as a text without words."""
    found = _with_difference(documents, hashes(terms(F.col(text_column))), model, score_column)
    return found.withColumn(score_column, _on_curve(F.col(score_column), model))
