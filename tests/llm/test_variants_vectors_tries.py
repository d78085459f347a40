"""Spelling variants, nearest neighbours and the conversation trie against brute force.

All words, vectors and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from followgraph.llm import prefix_trie, spill_queue, vector_search
from followgraph.llm.running import with_running
from followgraph.llm.spelling import spelling_variants


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_spelling_variants(spark):
    rng = random.Random(3)
    found = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abcdeé") for _ in range(rng.randrange(6, 11)))
        found[word] += rng.choice([1, 2, 30, 400])
        for _ in range(4):
            at = rng.randrange(len(word) + 1)
            found[word[:at] + rng.choice(["", "x", "e"]) + word[at + rng.randrange(2):]] += rng.choice([1, 2, 3, 25])
    found.update({"a" * 5000: 30, "a" * 5001: 2, "listens": 50, "silents": 50, "short": 90,
                  "wanderer": 500, "wanderor": 40, "wandeor": 3})
    rows = [(word, None) for word, n in found.items() for _ in range(n)] + [(None, 1)] * 3
    got = spelling_variants(spark.createDataFrame(rows, "word string, n int"))

    counts = {word: n for word, n in found.items() if n >= 2 and len(word) >= 7}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    assert forms[forms["wandeor"]] == "wanderer"

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    want = {(word, n, len(near[word]), forms.get(word), counts.get(forms.get(word)), root(word))
            for word, n in counts.items()}
    assert {tuple(row) for row in got.select("word", "n", "n_near", "form", "form_n", "root").collect()} == want
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), ratio=1)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    points = centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 16)) * 0.4
    points[1000:2000] = points[0]  # a third are copies of one vector
    rows = [(i, [float(x) for x in point], "a") for i, point in enumerate(points)]
    rows += [(0, rows[0][1], "again"), (5000, None, "b"), (5100, [0.0] * 16, "b"), (5200, [1.0, None], "b"),
             (5300, [math.nan] * 16, "b"), (5400, [math.inf] * 16, "b"), (5500, [], "b"), (None, [1.0] * 16, "b"),
             (6000, [1.0, 2.0], "b"), (6001, [4.0, 6.0], "b")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, ids string")
    index = vector_search.build_index(table, shard_rows=700)
    assert index.count() > 3
    found = defaultdict(list)
    for row in vector_search.nearest_neighbours(index, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.score, row.vec_id))
        assert row["rank"] == len(found[row.query_id])
    assert set(found) == {*range(0, 3000, 100), 6000}
    assert found.pop(6000) == [(5.0, 6001)]

    hits = 0
    for query, neighbours in found.items():
        apart = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        nearest = [i for i in np.lexsort((np.arange(3000), apart)) if i != query][:10]
        assert neighbours == sorted(neighbours) and len(neighbours) == 10
        assert np.allclose([score for score, _ in neighbours], apart[[i for _, i in neighbours]])
        hits += len({i for _, i in neighbours} & set(nearest))
    assert hits >= 0.97 * 10 * len(found)
    assert found[0] == [(0.0, i) for i in range(1000, 1010)]
    nothing = vector_search.build_index(table.limit(0))
    assert vector_search.nearest_neighbours(nothing, table).count() == 0


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * words
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, ids in members.items()}


@pytest.mark.parametrize("band", [3, 1024])
def test_prefix_trie(spark, band):
    rng = random.Random(7)
    rows, conversations = [], {}
    for conv_id in range(120):
        size = rng.choice([1, 2, 5, 9, 30])
        turns = [(rng.choice(["user", None]), rng.choice(["hello there", "Hi", None, ""]) if turn < 4 else "so be it")
                 for turn in range(size)]
        if conv_id % 3 == 0:  # a third of all conversations are copies
            turns = [("user", "the same first words")] * 4
        rows += [(conv_id, None if turn == 0 else turn, *words, 1) for turn, words in enumerate(turns)]
        conversations[conv_id] = [(role or "", text or "") for role, text in turns]
    rows.append((None, 1, "user", "of no conversation", 1))
    conversations[500] = []  # has no turn
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth int")
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id bigint")
    trie = prefix_trie.prefix_trie(prefix_trie.numbered_turns(table), ids, band)
    got = [tuple(row) for row in trie.collect()]
    want = trie_of(conversations)
    assert len(got) == len(want) and set(got) == want
    assert prefix_trie.prefix_trie(prefix_trie.numbered_turns(table.limit(0)), ids.limit(0)).count() == 0


def test_running_values_of_one_large_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 4500, 1).otherwise(F.col("id")).alias("key"), "id")
    got = with_running(rows, "key", ["id"], sums={"total": F.col("id")}, xors={"mixed": F.col("id")}).collect()
    total = mixed = 0
    for row in sorted(got, key=lambda row: row.id):
        total, mixed = (total + row.id, mixed ^ row.id) if row.id < 4500 else (row.id, row.id)
        assert (row.total, row.mixed) == (total, mixed)


def test_spill_queue_keeps_the_order():
    rng = random.Random(1)
    queue = spill_queue.SpillQueue(most_in_memory=50)
    entries = [(rng.randrange(1000), i) for i in range(3000)]
    for entry in entries:
        queue.push(entry)
    assert list(queue.pop_before((400,))) == sorted(entry for entry in entries if entry[0] < 400)
    queue.push((5, 0))
    assert next(queue.pop_before((1001,))) == (5, 0)
    assert list(queue.pop_before((1001,))) == sorted(entry for entry in entries if entry[0] >= 400)
