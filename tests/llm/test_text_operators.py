"""The text operators against brute force and library results, on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from array import array
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from followgraph.llm import (
    bpe, decontamination, exact_dedup, language_id, license_scan, near_dedup, quality, substring_dedup,
    toxicity, url_filter,
)

ODD = [None, "", " \n\t", "...", "one", "é " * 30, "a" * 9000]


def table(spark, texts, first=1):
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(texts, first)],
                                 "doc_id bigint, text string, tokens string, chunks int")


def made_up(seed, n, words=400):
    """Random texts of invented words, some of which share passages with earlier ones."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        own = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, words))]
        if texts and rng.random() < 0.6:
            other = rng.choice(texts).split()
            at, to = rng.randrange(len(other)), rng.randrange(len(own))
            own[to:to] = other[at:at + rng.randrange(30, 200)]
        texts.append(" ".join(own))
    return texts


def test_exact_copies(spark):
    texts = ["a b c", "abc", "a  b  c", "ABC", *ODD, "a" * 9000, "x" * 300 + "a"]
    rows = {r.doc_id: r for r in exact_dedup.exact_copies(table(spark, texts)).collect()}
    packed = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text in enumerate(texts, 1)}
    for i, text in packed.items():
        group = [j for j in packed if packed[j] == text]
        keep = min(group, key=lambda j: (-len(texts[j - 1] or ""), j))
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (keep, len(group), i == keep)
    assert exact_dedup.exact_copies(table(spark, texts).limit(0)).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    found = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in found) > len(found))


def groups(nodes, linked):
    """Smallest member of every node's group, by repeated merging."""
    low = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_near_duplicates(spark):
    texts = ["The Cat sat on the mat", "the cat SAT on the mat", *ODD, *made_up(1, 20)]
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    prints = {i: fingerprint(text) for i, text in enumerate(texts, 1)}
    low = groups(prints, [p for p in combinations(prints, 2) if (prints[p[0]] ^ prints[p[1]]).bit_count() <= 2])
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {
        i: (f"{prints[i]:016x}", low[i]) for i in prints}


def test_links_of_sparse_and_crowded_keys(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    # Over 64 values close to one another share keys; the others are far from everything.
    values = {centre ^ (1 << a) ^ (1 << b) ^ (1 << c) for a, b, c in combinations(range(0, 24, 2), 3)}
    values |= {rng.getrandbits(64) for _ in range(50)} | {0, 1, 3, 1 << 63, (1 << 64) - 1}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = near_dedup.near_links(spark.createDataFrame(signed, "fingerprint bigint")).collect()
    pairs = [(r.a % (1 << 64), r.b % (1 << 64)) for r in found]
    assert groups(values, pairs) == groups(values, [p for p in combinations(values, 2) if (p[0] ^ p[1]).bit_count() <= 2])


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_passages(spark, seed):
    texts = made_up(seed, 30) + ODD + ["x y " * 60, "x y " * 40]
    rows = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(table(spark, texts)).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in enumerate(texts, 1)}
    seen = {}
    for i, found in words.items():
        starts = [tuple(found[p:p + 50]) for p in range(len(found) - 49)]
        gone = {q for p, window in enumerate(starts) if seen.get(window, i) < i for q in range(p, p + 50)}
        for window in starts:
            seen.setdefault(window, i)
        kept = " ".join(word for q, word in enumerate(found) if q not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(found), len(gone), kept)


def test_passages_of_texts_with_one_id(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, first), (2, second), (2, f"{first} {third}"), (3, third), (3, third)]
    found = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.kept_text) for r in found) == [(1, first), (2, second), (2, third), (3, ""), (3, "")]


def test_contained_items(spark):
    texts = made_up(5, 10, 3000) + ODD
    long = texts[3].split()
    items = [" ".join(long[5:5 + n]) for n in (4, 5, 6, 20, 60, 300) if len(long) > n] + [None, "", texts[0][:200].upper()]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(table(spark, texts), benchmark).collect()}

    def runs(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    assert found == {(i, k) for i, text in enumerate(texts, 1) for k, item in enumerate(items)
                     if runs(item) and len(runs(item) & runs(text)) >= 0.8 * len(runs(item))}


def test_url_verdicts(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("bad.org", "/x", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://a.BAD.org/xy?q", "https://bad.org/y", "http://worsebad.org/x", "bad.org/x", None,
            "http://bad.org", "http://bad.org?/x", "ftp://n.net/x#/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert rows == {
        0: ("a.bad.org", "/xy", "bad.org/x", "block"), 1: ("bad.org", "/y", "org/", "allow"),
        2: ("worsebad.org", "/x", "org/", "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("bad.org", "", None, "allow"), 6: ("bad.org", "", None, "allow"), 7: ("n.net", "/x", None, "allow")}


def test_licenses(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "Licensed under the Apache License, version 2.0", *ODD]
    rows = license_scan.scan_licenses(table(spark, texts), license_scan.known_templates(spark)).collect()
    assert {r.doc_id: [entry.license for entry in r.licenses] for r in rows} == {
        1: ["MIT"], 2: ["Apache-2.0"], **{i: [] for i in range(3, 3 + len(ODD))}}


def test_licenses_inside_other_text(spark):
    notice = license_scan.known_templates(spark).where("license = 'MIT'").orderBy(F.length("template").desc()).first().template
    parts = re.sub(r" (?=The above copyright|THE SOFTWARE IS)", r"\n\n", notice)
    assert parts.count("\n\n") == 2
    code = "\n\n".join(f"value_{i} = compute(value_{i - 1}, {i})" for i in range(60))
    texts = [f"{code}\n\n{parts}\n\n{code}", "A tool for maps. Released under the MIT License. Thanks to all.", code]
    rows = license_scan.scan_licenses(table(spark, texts), license_scan.known_templates(spark)).collect()
    found = {r.doc_id: [(entry.license, entry.passage) for entry in r.licenses] for r in rows}
    assert found == {1: [("MIT", parts)], 2: [("MIT", "Released under the MIT License.")], 3: []}


def test_every_template_states_its_own_license(spark):
    templates = license_scan.known_templates(spark)
    known = [(row.license, row.template) for row in templates.collect()]
    assert {"BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1", "AGPL-3.0", "Unlicense", "CC-BY-ND-4.0"} <= {name for name, _ in known}
    rows = license_scan.scan_licenses(table(spark, [text for _, text in known]), templates).collect()
    for row in rows:
        name, text = known[row.doc_id - 1]
        assert (name, 1.0, text) in [tuple(entry) for entry in row.licenses]


def test_licenses_against_every_run_of_lines(spark):
    # Made-up notices and texts of few words, so that many passages are nearly alike.
    rng = random.Random(8)
    words = [f"word{i}" for i in range(60)]
    notices = [" ".join(rng.sample(words, n)) for n in (4, 9, 20, 35)]
    texts = []
    for _ in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randrange(1, 9))) for _ in range(4)]
        told = rng.choice(notices).split()
        if rng.random() < 0.5:
            told[rng.randrange(len(told))] = "other"
        lines[2:2] = [" ".join(told[i:i + 7]) for i in range(0, len(told), 7)]
        texts.append("\n".join(lines))
    templates = spark.createDataFrame([(f"L{i}", text) for i, text in enumerate(notices)], "license string, template string")

    def pairs(text):
        found = text.split()
        return set(zip(found, found[1:]))

    def best(text, notice):
        lines = text.split("\n")
        runs = ["\n".join(lines[a:b]) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)]
        return max(2 * len(pairs(run) & pairs(notice)) / (len(pairs(run)) + len(pairs(notice))) for run in runs)

    for row in license_scan.scan_licenses(table(spark, texts), templates).collect():
        scores = {f"L{i}": best(texts[row.doc_id - 1], notice) for i, notice in enumerate(notices)}
        assert {e.license: pytest.approx(e.score) for e in row.licenses} == {k: s for k, s in scores.items() if s >= 0.8}


def test_a_file_of_many_notices(spark):
    known = license_scan.known_templates(spark)
    full = {r.license: r.template for r in known.where("license IN ('MIT', 'ISC', 'BSD-3-Clause')").orderBy(F.length("template")).collect()}
    notices = [re.sub(r"\. ", ".\n\n", full[("MIT", "ISC", "BSD-3-Clause")[i % 3]]) for i in range(400)]
    text = "\n\n".join(f"Package number{i}\n\n{notice}" for i, notice in enumerate(notices))
    row = license_scan.scan_licenses(table(spark, [text]), known).first()
    assert [entry.license for entry in row.licenses] == ["BSD-3-Clause", "ISC", "MIT"]
    assert all(entry.score > 0.99 and len(entry.passage) < 3000 for entry in row.licenses)


def test_tokens_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    rng = random.Random(6)
    texts = [*ODD, "<|endoftext|>I'll Σ ΑΣ 👍\x1c x\u0085y", "日本語 12 3"]
    texts += ["".join(rng.choice("the anin  '!.éñß🙂Σ\n") for _ in range(80)) for _ in range(200)]
    for row in bpe.tokenized(table(spark, texts), bpe.read_definition(path)).collect():
        ids = known.encode(texts[row.doc_id - 1] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_long_words_are_looked_up_in_slices(monkeypatch):
    known = bpe.vocabulary(bpe.read_definition())
    seen, automaton = [], known.automaton

    class Watched:
        def longest_prefix(self, rest: str) -> int:
            seen.append(len(rest))
            return automaton.longest_prefix(rest)

    monkeypatch.setattr(known, "automaton", Watched())
    known.encode_piece("abcdefgh" * 500)
    assert max(seen) <= max(map(len, known.ids))


def test_pieces_of_a_batch_are_encoded_together(monkeypatch):
    # Made-up pieces of few letters, so that many longest tokens have to be given up again.
    known, rng = bpe.vocabulary(bpe.read_definition()), random.Random(8)
    pieces = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for letters in ("ab", "aeinrst", "!?.-", "äöé", "漢字") for _ in range(300)]
    one_by_one = [known.encode_piece(piece) for piece in pieces]
    ids, offsets = known.encode_pieces(pieces)
    assert [tuple(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])] == one_by_one

    alone, encode_piece = [], known.encode_piece
    monkeypatch.setattr(known, "encode_piece", lambda piece: alone.append(piece) or encode_piece(piece))
    text = " ".join(["ab" * 500, *pieces, "<|endoftext|>", "cd" * 500, "x"])
    ids, offsets = known.encode([text])
    assert ids.tolist() == Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode(
        text, add_special_tokens=False).ids
    assert alone == ["ab" * 500, "cd" * 500]


def test_classifiers_without_anything_to_learn_from(spark):
    empty = table(spark, ODD).selectExpr("doc_id", "text", "cast(null as string) lang", "cast(null as int) toxic")
    text = empty["text"]
    found = empty.select(language_id.language_of(spark, text, language_id.learn(empty)).alias("found")).collect()
    assert {tuple(r.found) for r in found} == {("und", 0.0)}
    scores = empty.select(toxicity.toxicity(spark, text, toxicity.learn(empty)).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    assert quality.learn(empty.limit(0)) is None
    assert quality.score_quality(empty, None).count() == len(ODD)


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    test = F.col("doc_id") % 4 == 0
    model = language_id.learn(documents.where(~test))
    right = documents.where(test).select((language_id.language_of(spark, F.col("text"), model)["lang_pred"]
                                          == F.col("lang")).cast("double").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97

    labelled = documents.join(labels, "doc_id")
    harm = toxicity.learn(labelled.where(~test))
    scored = labelled.where(test).select("toxic", (toxicity.toxicity(spark, F.col("text"), harm) >= 0.5).alias("found"))
    counts = {(r.toxic, r.found): r["count"] for r in scored.groupBy("toxic", "found").count().collect()}
    assert counts.get((0, True), 0) <= 0.02 * counts[0, False]
    assert counts[1, True] > counts.get((1, False), 0)

    good = quality.score_quality(documents, quality.learn(documents)).join(labels.select("doc_id", "quality").withColumnRenamed(
        "quality", "label"), "doc_id").select(((F.col("quality") >= 0.5) == (F.col("label") == 1)).cast("double").alias("right"))
    assert good.agg(F.avg("right")).first()[0] > 0.93


def test_toxicity_of_balanced_classes(spark):
    # Made-up texts, half of them with an insult.
    texts = spark.range(400).select((F.col("id") % 2).cast("int").alias("toxic"), F.concat_ws(
        " ", F.lit("this is"), F.when(F.col("id") % 2 == 1, "foolish"), F.concat(F.lit("w"), "id")).alias("text"))
    scored = texts.select("toxic", toxicity.toxicity(spark, F.col("text"), toxicity.learn(texts)).alias("score"))
    assert all((row.score >= 0.5) == (row.toxic == 1) for row in scored.collect())


def test_toxicity_of_rare_expressions(spark):
    # Made-up texts: an insult is one of 150 variants, each in far less than 1% of the toxic texts.
    rng = random.Random(3)
    filler = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(4400):
        words = rng.choices(filler, k=12)
        if i % 2:
            words[rng.randrange(12)] = f"insult{rng.randrange(150)}"
        rows.append((i, " ".join(words), i % 2))
    texts = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    train, test = texts.where("doc_id < 4000"), texts.where("doc_id >= 4000")
    sent, joined = toxicity.learn(train), toxicity.learn(train, broadcast_expressions=0)
    assert joined.keys is None
    scores = {r.doc_id: r for r in toxicity.with_toxicity(test, sent).collect()}
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scores.values()) > 0.9 * len(scores)
    for row in toxicity.with_toxicity(test, joined).collect():
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-6)


def test_near_lanes_counts_bits():
    rng = np.random.default_rng(7)
    block = rng.integers(0, 1 << 63, (5, 64), np.uint64)
    block[:, 1] = block[:, 0] ^ np.uint64(5)
    block[:, 2] = block[:, 0] ^ np.uint64(7)
    near = near_dedup.near_lanes(block)
    expected = np.bitwise_count(block[:, :, None] ^ block[:, None, :]) <= 2
    assert (((near[:, :, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(bool) == expected).all()


def test_numerals_are_no_letters():
    model = language_id.LanguageModel(["en"], {kind: {} for kind in (0, *language_id.GROUPS)}, array("f"))
    for text in ["½ ² ①", "Ⅷ", "12", "_", ""]:
        assert model.predict(text) == (language_id.UNKNOWN, 0.0)
    assert model.predict("ⅷ a")[0] == "en"
