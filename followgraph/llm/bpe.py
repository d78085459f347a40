"""BPE encoding and decoding for tokenizer files with word ends and byte-level symbols.

Encoding takes the longest token at each place of a word (an Aho-Corasick automaton
finds the matches) and keeps it only if the merges could have produced it beside the
token before; otherwise it tries shorter tokens or steps back. The one segmentation
whose neighbours are all compatible is the one that applying every merge in order
gives, so no merge is ever simulated. The pieces of a batch take these steps together, as
numpy arrays; only long pieces and special tokens are encoded by themselves. Decoding
cuts each token's text out of one joined string by a table of offsets.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import batched, chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACES = regex.compile(r"\p{White_Space}+")
CONTROLS = regex.compile("[\x1c-\x1f]")
WORD_END = "\n"  # stands for the end-of-word suffix; no byte-level symbol is a line feed
PART_BYTES = 3 << 20  # text whose words are gathered at once
LISTS_AT_ONCE = 200
LONG_PIECE = 200  # characters; a few longer pieces would keep all others' steps waiting


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(rest)) for byte in range(256)]


class Vocabulary:
    """Token ids, the pairs they are merged from, and the automaton that finds them."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.names = {number: text for text, number in model["vocab"].items()}
        self.names |= {number: text for text, number in self.special.items()}
        self.ids = {self._inner(text): number for text, number in model["vocab"].items()}
        self.symbols = byte_symbols()
        self.merged: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        self.rank: dict[str, int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            left, right = self._inner(left), self._inner(right)
            self.merged[left, right] = rank
            self.parts.setdefault(left + right, (left, right))
            self.rank.setdefault(left + right, rank)
        self.automaton = ahocorasick.Automaton()
        for text in self.ids:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()
        # The longest token that begins every beginning of a token, and the next shorter one
        # to try instead of each token.
        self.most = max(map(len, self.ids), default=0)  # characters of the longest token
        self.longest: dict[str, str | None] = {"": None}
        self.shorter: dict[str, str | None] = {}
        for text in sorted(self.ids, key=len):
            for n in range(1, len(text) + 1):
                if text[:n] not in self.longest:
                    self.longest[text[:n]] = text[:n] if text[:n] in self.ids else self.longest[text[:n - 1]]
            self.shorter[text] = self.longest[text[:-1]]
        self.compatible = lru_cache(1 << 16)(self._compatible)
        self._number_tokens()
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_strings = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    def _number_tokens(self) -> None:
        """The same tables by token id, and the automaton as arrays, for many pieces at once."""
        count = max(self.ids.values(), default=-1) + 2  # the last row stands for no token, -1
        self.codes = np.array([ord(symbol) for symbol in self.symbols], "<u2")
        self.codes[ord(WORD_END)] = ord(WORD_END)  # no piece holds a line feed of its own
        self.sizes, self.next_shorter, self.ranks, self.lefts, self.rights = np.full((5, count), -1, np.int32)
        self.sizes[-1] = 0
        for text, number in self.ids.items():
            self.sizes[number] = len(text)
            self.next_shorter[number] = self.ids.get(self.shorter[text], -1)
        for text, (left, right) in self.parts.items():
            number = self.ids[text]
            self.ranks[number], self.lefts[number], self.rights[number] = self.rank[text], self.ids[left], self.ids[right]
        self.pair_ranks = Table([self.ids[left] << 32 | self.ids[right] for left, right in self.merged], self.merged.values())

        # This automaton reads backwards, so its states are the ends of tokens. What it has read
        # last begins with the longest token at that place.
        ends = sorted({text[n:] for text in self.ids for n in range(len(text) + 1)}, key=len)
        states = {text: number for number, text in enumerate(ends)}
        self.failures, self.found = np.zeros(len(ends), np.int32), np.full(len(ends), -1, np.int32)
        for text in ends[1:]:
            known = text[:-1]
            while known not in states:
                known = known[:-1]
            self.failures[states[text]] = states[known]
            self.found[states[text]] = self.ids.get(text, self.found[states[known]])
        self.moves = Table([states[text[1:]] << 32 | ord(text[0]) for text in ends[1:]], range(1, len(ends)))

    def _inner(self, text: str) -> str:
        if len(text) > len(self.suffix) and text.endswith(self.suffix):
            return text[:-len(self.suffix)] + WORD_END
        return text

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging never joins anything across the border of these two tokens.

        Undoes the merges inside both tokens from the last to the first. A pair that
        touches the border would have been merged if its merge comes before the one
        that ended the existence of either of its sides.
        """
        until = len(self.merged)
        while True:
            if self.merged.get((left, right), until) < until:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            # Of equal merges the left one comes first, so the right one is undone first.
            if a > b:
                until, left = a, self.parts[left][1]
            else:
                # The pair at the border stands further left than this merge, so of
                # equal ranks the border's is applied before it.
                until, right = b + 1, self.parts[right][0]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token ids of a run of letters, a digit or a run of other characters that ends a word or not."""
        # Printable ASCII characters are their own symbols.
        word = (piece if piece.isascii() and piece.isprintable()
                else "".join([self.symbols[byte] for byte in piece.encode()])) + WORD_END
        prefix, longest, shorter, compatible, most = (
            self.automaton.longest_prefix, self.longest, self.shorter, self.compatible, self.most)
        taken: list[str] = []
        dead: set[int] = set()  # a prefix has one segmentation, so a place that failed once always fails
        at, before, end = 0, None, len(word)
        while at < end:
            rest = word[at:at + most]
            token = longest[rest[:prefix(rest)]]
            while token is None or before is not None and not compatible(before, token) or (
                    dead and at + len(token) in dead):
                if token is not None:
                    token = shorter[token]
                    continue
                dead.add(at)
                last = taken.pop()
                at -= len(last)
                before = taken[-1] if taken else None
                token = shorter[last]
            taken.append(token)
            at += len(token)
            before = token
        ids = self.ids
        return tuple([ids[token] for token in taken])

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_compatible`` for many pairs of token ids at once."""
        good = np.ones(len(left), bool)
        at, until = np.arange(len(left)), np.full(len(left), len(self.merged), np.int32)
        while len(at):
            rank = self.pair_ranks.get(left, right)
            joined = (rank >= 0) & (rank < until)
            good[at[joined]] = False
            a, b = self.ranks[left], self.ranks[right]
            on = np.flatnonzero(~joined & (np.maximum(a, b) >= 0))
            at, left, right, a, b = at[on], left[on], right[on], a[on], b[on]
            undo_left = a > b
            until = np.where(undo_left, a, b + 1)
            left, right = np.where(undo_left, self.rights[left], left), np.where(undo_left, right, self.lefts[right])
        return good

    def _longest_tokens(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token at every place: one run of the automaton from the end of each piece to its start."""
        longest = np.full(len(codes), -1, np.int32)
        at, state = ends - 1, np.zeros(len(ends), np.int32)
        while len(at):
            moved = self.moves.get(state, codes[at])
            read = (moved >= 0) | (state == 0)
            state = np.where(read, np.maximum(moved, 0), self.failures[state])
            longest[at[read]] = self.found[state[read]]
            at = at - read
            on = at >= starts
            if not on.all():
                at, state, starts = at[on], state[on], starts[on]
        return longest

    def encode_pieces(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many pieces one after another, and the offsets at which each begins.

        Takes the steps of ``encode_piece``, each for all pieces that are not finished.
        """
        if not pieces:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        codes = self.codes[np.frombuffer((WORD_END.join(pieces) + WORD_END).encode(), np.uint8)]
        ends = all_ends = np.flatnonzero(codes == ord(WORD_END)) + 1
        at = starts = np.concatenate(([0], ends[:-1]))
        longest = self._longest_tokens(codes, starts, ends)
        taken = np.full(len(codes), -1, np.int32)  # each token taken, at its last character
        dead = np.zeros(len(codes), bool)  # whether what follows this character can't be encoded from there
        before, token = np.full(len(ends), -1, np.int32), longest[at]
        while len(at):
            last = at + self.sizes[token] - 1
            fits = (token >= 0) & ~dead[last]
            beside = np.flatnonzero(fits & (before >= 0))
            fits[beside] = self._all_compatible(before[beside], token[beside])
            back = np.flatnonzero(token < 0)
            token = np.where(fits, token, self.next_shorter[token])
            taken[last[fits]] = token[fits]
            before = np.where(fits, token, before)
            at = np.where(fits, last + 1, at)
            if len(back):
                gone, place = before[back], at[back] - 1
                if gone.min() < 0:
                    raise ValueError("a symbol has no token")
                dead[place], taken[place] = True, -1
                place -= self.sizes[gone]
                at[back], token[back] = place + 1, self.next_shorter[gone]
                before[back] = np.where(place >= starts[back], taken[place], -1)
            on = at < ends
            if not on.all():
                at, before, token, starts, ends, fits = at[on], before[on], token[on], starts[on], ends[on], fits[on]
            token[fits] = longest[at[fits]]
        kept = taken >= 0
        return taken[kept], np.concatenate(([0], np.cumsum(kept)[all_ends - 1]))

    def split(self, text: str) -> list[str]:
        """The lower-cased words of a text. A special token is a word of its own, after a line feed."""
        if not any(special in text for special in self.special):
            return self._lower_words(text)
        return [word for part in self.special_strings.split(text)
                for word in ([WORD_END + part] if part in self.special else self._lower_words(part))]

    def _lower_words(self, text: str) -> list[str]:
        if not text.isascii():
            # Each character is lowered by itself, so a final sigma has no form of its own.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        lower = text.lower()
        # str.split also splits at these four characters, which are not white space here.
        return [word for word in SPACES.split(lower) if word] if CONTROLS.search(lower) else lower.split()

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and the offsets at which each text begins.

        Different words are cut into pieces once, different pieces are encoded once, and their
        ids are copied to all places.
        """
        words, pieces = Places(), Places()
        word_at, texts_end = _numbered(map(self.split, texts), words)
        piece_at, words_end = _numbered(
            ((word,) if word.isalpha() and word.isascii() or word[0] == WORD_END else PIECES.findall(word)
             for word in words), pieces)
        del words  # the pieces are all that is needed from here on
        # Special tokens and long pieces are encoded one by one, after the others.
        alone = np.fromiter((piece[0] == WORD_END or len(piece) > LONG_PIECE for piece in pieces), bool, len(pieces))
        run = np.empty(len(pieces), np.int64)
        run[np.argsort(alone, kind="stable")] = np.arange(len(pieces))
        ids, pieces_end = self.encode_pieces([piece for piece, single in zip(pieces, alone) if not single])
        found = [(self.special[piece[1:]],) if piece[0] == WORD_END else self.encode_piece(piece)
                 for piece in compress(pieces, alone)]
        pieces_end = np.concatenate((pieces_end, len(ids) + np.cumsum([*map(len, found)], dtype=np.int64)))
        ids = np.concatenate((ids, np.fromiter(chain.from_iterable(found), np.int32)))
        ids, words_end = _copied(ids, pieces_end, run[piece_at], words_end)
        return _copied(ids, words_end, word_at, texts_end)


class Table:
    """Numbers from 0 on by pairs of numbers below 2^31, looked up for whole arrays (-1: none)."""

    def __init__(self, pairs: Iterable[int], numbers: Iterable[int]):
        pairs, numbers = np.fromiter(pairs, np.int64), np.fromiter(numbers, np.int32)
        self.bits = (4 * len(pairs)).bit_length()
        self.pairs, self.numbers = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, -1, np.int32)
        at = self._first_slots(pairs)
        while len(at):
            free = self.pairs[at] < 0
            self.pairs[at[free]] = pairs[free]
            mine = self.pairs[at] == pairs
            self.numbers[at[mine]] = numbers[mine]
            at, pairs, numbers = self._next_slots(at[~mine]), pairs[~mine], numbers[~mine]

    def _first_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def _next_slots(self, at: np.ndarray) -> np.ndarray:
        return at + 1 & len(self.pairs) - 1

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        at = self._first_slots(pairs)
        there = self.pairs[at]
        numbers = np.where(there == pairs, self.numbers[at], -1)
        on = np.flatnonzero((there != pairs) & (there >= 0))
        at = at[on]
        while len(on):
            at = self._next_slots(at)
            there = self.pairs[at]
            same = there == pairs[on]
            numbers[on[same]] = self.numbers[at[same]]
            more = ~same & (there >= 0)
            on, at = on[more], at[more]
        return numbers


class Places(dict):
    """Numbers its keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


def _numbered(lists: Iterable[Sequence[str]], places: Places) -> tuple[np.ndarray, np.ndarray]:
    """The number of every item of the lists one after another, and the offsets of the lists."""
    numbers, sizes = [np.zeros(0, np.int32)], []
    for part in batched(lists, LISTS_AT_ONCE):  # their strings take far more memory than the numbers
        sizes.extend(map(len, part))
        numbers.append(np.fromiter(map(places.__getitem__, chain.from_iterable(part)), np.int32))
    return np.concatenate(numbers), np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _copied(values: np.ndarray, ends: np.ndarray, at: np.ndarray, lists_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each number in ``at`` by the run of values it stands for; the offsets of the lists move along."""
    counts = np.diff(ends)[at]
    after = np.concatenate(([0], np.cumsum(counts)))
    source = np.repeat(ends[at] - after[:-1], counts)
    source += np.arange(after[-1])
    return values[source], after[lists_end]


@lru_cache(1)
def vocabulary(definition: str) -> Vocabulary:
    """Built once in each Python process."""
    built = Vocabulary(definition)
    gc.freeze()  # its many small objects stay, so the garbage collector need not visit them again
    return built


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default word_bpe_49k.json in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, definition: str) -> Column:
    """Token ids of every text, without added special tokens; none for an empty text or NULL."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def token_ids(texts: pa.Array) -> pa.Array:
        known = vocabulary(shared.value)
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        parts = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1)
        found = [known.encode([text or "" for text in texts.take(pa.array(part)).to_pylist()]) for part in parts]
        # The process goes on to serve other jobs, which need the memory.
        known.compatible.cache_clear()
        pa.default_memory_pool().release_unused()
        lengths = np.concatenate([np.diff(offsets) for _, offsets in found])
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([ids for ids, _ in found])))

    return token_ids(text)


def decode(spark: SparkSession, ids: Column, definition: str) -> Column:
    """The tokens of every list of ids, joined by spaces; ids outside the vocabulary are left out.

    The tokens keep their byte-level symbols and word ends, as these tokenizer files name
    no decoder of their own.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf(T.StringType())
    def token_text(lists: pa.Array) -> pa.Array:
        names = vocabulary(shared.value).names
        # One string and an offset for each id: looking a token up is cutting out a slice.
        table = pa.array([names.get(number) for number in range(max(names) + 1)])
        flat = lists.values.to_numpy(zero_copy_only=False)
        known = np.isin(flat, np.fromiter(names, np.int64))
        before = np.concatenate(([0], np.cumsum(known)))
        kept = pa.ListArray.from_arrays(pa.array(before[lists.offsets.to_numpy()], pa.int32()),
                                        table.take(pa.array(flat[known])))
        return pc.binary_join(kept, " ")

    return token_text(ids)


def tokenized(documents: DataFrame, definition: str, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """One row per document: the id, token_ids and decoded (the tokens' text).

    NULL counts as empty and has no tokens. Repeated rows are encoded each; other
    columns are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    return (documents.select(F.col(id_column), encode(spark, text, definition).alias("token_ids"))
            .withColumn("decoded", decode(spark, F.col("token_ids"), definition)))
