"""Text quality learned without labels, from heuristics that partly contradict each other.

Seven heuristic labellers each vote good, bad or nothing on a text. Expectation
maximisation over the counts of all vote patterns estimates how often each labeller is
right, and from that how likely a text with given votes is good. Those likelihoods train a
logistic scorer on hashed words and word endings, which then scores every text, also where
the heuristics are silent.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = 1 << 16
CAPITAL, SYMBOL = 1, 2
PUNCTUATION = ".,;:'\"!?()-"


@dataclass
class QualityModel:
    """The logistic scorer: a weight for every hashed word or word ending, and the offset."""

    weights: np.ndarray
    offset: float

    def score(self, text: str) -> float:
        total = self.offset + self.weights[features(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


@lru_cache(1)
def _kinds() -> np.ndarray:
    """By code point: capital letters, symbols (no letter, number, space or punctuation), or 0."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(len(kinds)):
        character = chr(code)
        category = unicodedata.category(character)
        if category == "Lu":
            kinds[code] = CAPITAL
        elif category[0] not in "LN" and not character.isspace() and character not in PUNCTUATION:
            kinds[code] = SYMBOL
    return kinds


def votes(text: str) -> list[int]:
    """The votes of all labellers: 1 good, 0 bad, -1 no opinion."""
    kinds = _kinds()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    size, n_words, n_lines = max(len(text), 1), max(len(words), 1), max(len(lines), 1)
    symbols = np.count_nonzero(kinds == SYMBOL) / size
    capitals = np.count_nonzero(kinds == CAPITAL) / size
    short = sum([len(word) < 4 and word.isalpha() for word in words]) / n_words
    ends = sum([line[-1] in ".!?" for line in lines]) / n_lines
    cries = text.count("!") / n_words
    variety = len(set(lines)) / n_lines
    length = len(text) / n_words
    opinions = [(symbols < 0.002, symbols > 0.02), (capitals < 0.06, capitals > 0.25), (short > 0.2, short < 0.05),
                (ends > 0.7, ends < 0.3), (cries < 0.01, cries > 0.1), (variety == 1 and n_lines > 2, variety < 0.8),
                (4 <= length <= 9, not 3 <= length <= 13)]
    return [0 if bad else 1 if good else -1 for good, bad in opinions]


def features(text: str) -> list[int]:
    """The distinct hashes of a text's words and of their last two letters."""
    words = set(text.split())
    endings = {"... " + word[-2:] for word in words}
    return list({crc32(token.encode()) % FEATURES for token in words | endings})


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _votes(texts: pa.Array) -> pa.Array:
    return pa.array([votes(text.as_py()) for text in texts], pa.list_(pa.int32()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(text.as_py()) for text in texts], pa.list_(pa.int32()))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation: accuracies by class and labeller, and each pattern's chance of being good."""
    opinion = patterns >= 0
    # Starts from the majority of votes, which also settles which of the classes is the good one.
    good = np.where(opinion.any(axis=1), (patterns == 1).sum(axis=1) / np.maximum(opinion.sum(axis=1), 1), 0.5)
    accuracy = np.empty((2, patterns.shape[1]))
    for _ in range(rounds):
        logs = []
        for label, share in enumerate((1 - good, good)):
            weight = (share * counts)[:, None]
            right = (weight * (patterns == label)).sum(axis=0) + 1.6
            accuracy[label] = right / ((weight * opinion).sum(axis=0) + 2)
            chance = np.where(patterns == label, accuracy[label], 1 - accuracy[label])
            logs.append(np.log(np.where(opinion, chance, 1)).sum(axis=1) + np.log(weight.sum() + 1))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return accuracy, good


def learn(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          training_texts: int = 5000) -> QualityModel | None:
    """Estimate the labellers over all texts and train the scorer on about ``training_texts`` of them.

    The training texts are chosen by a hash of the id. NULL texts are left out; without
    any text there is no model.
    """
    texts = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .where("text IS NOT NULL"))
    patterns = texts.select(_votes("text").alias("votes")).groupBy("votes").count().collect()  # at most 3 ** 7 rows
    if not patterns:
        return None
    counts = np.array([row["count"] for row in patterns])
    _, good = estimate(np.array([row.votes for row in patterns]), counts)
    likely = documents.sparkSession.createDataFrame(
        [(row.votes, float(chance)) for row, chance in zip(patterns, good)], "votes array<int>, good double")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    sample = (texts.where(place < training_texts / int(counts.sum()))
              .select(_votes("text").alias("votes"), _features("text").cast("array<string>").alias("tokens"))
              .join(F.broadcast(likely), "votes"))
    # Feature i of a vector is the hash i.
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(FEATURES)], "tokens", "features")
    weighted = vectors.transform(sample).select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("case")).select("features", "case.*")
    weighted = weighted.persist()
    try:
        fitted = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30).fit(weighted)
    finally:
        weighted.unpersist()
    return QualityModel(fitted.coefficients.toArray(), fitted.intercept)


def _scores(df: DataFrame, text: Column, model: QualityModel) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return score(text)


def score_quality(documents: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: the id, quality from 0 to 1 and the labellers' votes.

    NULL counts as an empty text. Without a model, quality is 0.5. Repeated rows are scored
    each; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    quality = F.lit(0.5) if model is None else _scores(documents, text, model)
    return documents.select(F.col(id_column), quality.alias("quality"), _votes(text).alias("votes"))
