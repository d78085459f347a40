"""Language of a text by its words, backing off to shorter and shorter letter groups.

A word that the training texts had at least twice is scored by its log frequency in each
language. Any other word is scored by the mean log frequency of its groups of four
letters that are known, else of three, two or one.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
GROUPS = (4, 3, 2, 1)
UNKNOWN = "und"
CACHED_WORDS = 100_000


def letter_groups(word: str, length: int) -> list[str]:
    """Runs of ``length`` letters, with a mark at the word's start and end."""
    marked = f"^{word}$" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def found_words(text: str) -> list[str]:
    """The lower-cased runs of letters. Numerals such as "Ⅷ" and "½" are no letters."""
    words = WORD.findall(text.lower())
    if text.isascii():
        return words
    return [part for word in words for part in (
        [word] if word.isalpha() else "".join([c if c.isalpha() else " " for c in word]).split())]


@dataclass
class LanguageModel:
    """Log frequencies of words (kind 0) and of letter groups (kind: their length).

    ``scores`` has a figure per language for every known one, one after another, and ``places``
    says where they begin.
    """

    languages: list[str]
    places: dict[int, dict[str, int]]
    scores: array
    cache: dict[str, Sequence[float] | None] = field(default_factory=dict)

    def word_scores(self, word: str) -> Sequence[float] | None:
        size, scores = len(self.languages), self.scores
        if word in self.places[0]:
            at = self.places[0][word]
            return scores[at:at + size]
        for length in GROUPS:
            places = self.places[length]
            known = [places[group] for group in letter_groups(word, length) if group in places]
            if known:
                return array("f", [sum(column) / len(known) for column in zip(*[scores[at:at + size] for at in known])])
        return None

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` and 0 without a letter."""
        counts = Counter(found_words(text))
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        totals = [0.0] * len(self.languages)
        for word, count in counts.items():
            if word not in self.cache:
                if len(self.cache) >= CACHED_WORDS:
                    self.cache.clear()
                self.cache[word] = self.word_scores(word)
            for i, score in enumerate(self.cache[word] or ()):
                totals[i] += count * score
        best = max(range(len(totals)), key=totals.__getitem__)
        return self.languages[best], 1 / sum(math.exp(total - totals[best]) for total in totals)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words and letter groups in each batch of texts, by language."""
    for batch in batches:
        words: Counter = Counter()
        for text, language in zip(batch["text"].to_pylist(), batch["language"].to_pylist()):
            words.update((language, word) for word in found_words(text))
        counts: Counter = Counter()
        for (language, word), times in words.items():
            counts[language, 0, word] = times
            for length in GROUPS:
                for group in letter_groups(word, length):
                    counts[language, length, group] += times
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0] for key in keys], pa.string()), pa.array([key[1] for key in keys], pa.int32()),
             pa.array([key[2] for key in keys], pa.string()), pa.array(list(counts.values()), pa.int64())],
            ["language", "kind", "gram", "times"])


def learn(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang", texts_per_language: int = 1000) -> LanguageModel:
    """Learn from about ``texts_per_language`` texts of every language, chosen by a hash of the id.

    That bound keeps the model small enough to send to every task. Rows without a text, a
    language or an id teach nothing. Without any row, every text is undetermined.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(language_column).alias("language")).dropna()
    sizes = {row.language: row["count"] for row in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, array("f"))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, texts_per_language / sizes[name])])
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    counted = (rows.where(place < share[F.col("language")]).select("language", "text")
               .mapInArrow(_count, "language string, kind int, gram string, times bigint")
               .groupBy("kind", "gram", "language").agg(F.sum("times").alias("times"))
               .groupBy("kind", "gram").agg(F.map_from_entries(F.collect_list(F.struct("language", "times")))
                                            .alias("by_language"), F.sum("times").alias("total"))
               .where("total > 1").toArrow())
    counts: dict[int, dict[str, list[int]]] = {kind: {} for kind in (0, *GROUPS)}
    for kind, gram, found in zip(*(counted[name].to_pylist() for name in ("kind", "gram", "by_language"))):
        times = dict(found)
        counts[kind][gram] = [times.get(language, 0) for language in languages]
    places: dict[int, dict[str, int]] = {}
    scores, first = [], 0
    for kind, table in counts.items():
        times = np.array(list(table.values()), np.float64).reshape(-1, len(languages))
        scores.append(np.log((times + 0.5) / (times.sum(axis=0) + len(table) / 2)).astype(np.float32))
        places[kind] = {gram: first + row * len(languages) for row, gram in enumerate(table)}
        first += times.size
    return LanguageModel(languages, places, array("f", np.concatenate(scores).tobytes()))


def language_of(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """The struct (lang_pred, score) of every text; ``und`` and 0 for NULL or a text without a letter."""
    shared = spark.sparkContext.broadcast(model)  # each process keeps its cache from task to task

    @F.arrow_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays([pa.array([name for name, _ in found], pa.string()),
                                           pa.array([score for _, score in found], pa.float64())],
                                          ["lang_pred", "score"])

    return predict(text)
