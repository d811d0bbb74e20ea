"""Count tokens at every prefix of a text, so that later questions need no second encoding.

A byte-pair encoding has a property that dynamic programming can use: without
its last token, the encoding of a prefix is that of a shorter prefix.  So the
count of a prefix is that of the shorter one plus one, and the last token is
the only one that fits behind the shorter prefix's own last token.  Whether
two tokens fit depends on them alone: the model must give both back when it
encodes them together.

The table of a text holds one signed byte a character: by how many tokens that
character changes the count.  Their running sum is the exact count at every
prefix, and it tells where to cut a text for any budget.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import accumulate
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.packing import Encoder

COUNTS = "doc_id long, n_bytes long, n_tokens long, fits_chars long, steps binary"

#: Words that a cache holds before it is put aside; those used again are taken back from there.
CACHED_WORDS = 250_000
#: Beginnings of words of up to so many symbols are kept for longer.
SHORT_BEGINNING = 6
WORD_END = "</w>"
#: The tokenizer's white space: Python's, but for four control characters.
_SPACE = re.compile(r"([^\S\x1c-\x1f]+)")
#: Below this, letters are in composed form and each has one lower-case letter.
_PLAIN_BELOW = "İ"


class PrefixCounter(dict):
    """By how many tokens each character of a word changes the count, as signed bytes.

    Words are what single spaces part; other white space may lie within them.
    Each distinct word is worked out once and then looked up.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer, models

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        described = json.loads(tokenizer_json)
        model = described["model"]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"the tokenizer must mark the end of a word by {WORD_END}")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.tokens = frozenset(t for t in model["vocab"] if not t.endswith(WORD_END))
        self.end_tokens = frozenset(t.removesuffix(WORD_END) for t in model["vocab"] if t.endswith(WORD_END))
        self.longest = max(map(len, self.tokens | self.end_tokens))
        self.within = models.BPE(vocab=model["vocab"], merges=merges)
        self.at_end = self.tokenizer.model
        self.special = re.compile("|".join(re.escape(t["content"]) for t in described["added_tokens"]) or r"(?!)")
        #: By token, what ``_fits`` says of strings behind it.
        self.fitting: dict[str, dict[str, int]] = {}
        self.n_fitting = 0
        #: For each beginning of a piece: counts within a word, last tokens and counts at its end.
        self.begun: dict[str, tuple[list[int], list[str], list[int]]] = {"": ([0], [""], [0])}

    def _fits(self, before: str, token: str) -> int:
        """Whether ``token`` can follow ``before``, or start a word if that is empty.

        The sum of 1 if it can within a word and 2 if it can as the word's end.
        """
        if self.n_fitting > 4 * CACHED_WORDS:
            self.fitting.clear()
            self.n_fitting = 0
        fits, first = 0, [before] if before else []
        if token in self.tokens:
            fits += [t.value for t in self.within.tokenize(before + token)] == [*first, token]
        if token in self.end_tokens:
            fits += 2 * ([t.value for t in self.at_end.tokenize(before + token)] == [*first, token + WORD_END])
        self.fitting.setdefault(before, {})[token] = fits
        self.n_fitting += 1
        return fits

    def piece(self, symbols: str) -> list[int]:
        """Token counts of the prefixes of a piece that the tokenizer encodes as a whole.

        The piece has one symbol a byte.  A prefix ends a word, so its last
        token has the end mark; those before it don't.  Pieces that begin alike
        share the work on what they have in common.
        """
        size = len(symbols)
        shared = size if size < 40 else 0
        while symbols[:shared] not in self.begun:
            shared -= 1
        inner, last, counts = self.begun[symbols[:shared]]
        if shared == size:
            return counts[:size + 1]
        inner, last, counts = state = inner[:shared + 1], last[:shared + 1], counts[:shared + 1]
        nothing: dict[str, int] = {}
        known, longest = self.fitting.get, self.longest
        after = [known(before, nothing) for before in last]
        for end in range(shared + 1, size + 1):
            n_inner = n_end = 0
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                token = symbols[start:end]
                fits = after[start].get(token)
                if fits is None:
                    fits = self._fits(last[start], token)
                    after[start] = known(last[start], nothing)
                if fits:
                    if fits & 1:
                        n_inner, last_token = inner[start] + 1, token
                    if fits & 2:
                        n_end = inner[start] + 1
                    if n_inner and n_end:
                        break
            else:
                raise ValueError("the tokenizer's vocabulary lacks a single byte")
            after.append(known(last_token, nothing))
            inner.append(n_inner)
            last.append(last_token)
            counts.append(n_end)
            if size < 40:
                self.begun[symbols[:end]] = state
        return counts

    def _normal(self, text: str) -> list[int]:
        """Counts at each prefix of a normalised text without white space."""
        counts = [0]
        for symbols, (begin, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            sizes = np.cumsum([len(c.encode()) for c in text[begin:end]])
            found, before = self.piece(symbols), counts[-1]
            counts += [before + found[n] for n in sizes]
            if end - begin == 3 and text[begin] == "'" and text[begin + 1].isalpha():
                # Cut short, a contraction such as 're falls apart into its characters.
                counts[-2] = counts[-3] + self.piece(symbols[1])[-1]
        return counts

    def _any(self, text: str) -> list[int]:
        """Counts at each prefix of any text without white space and special tokens."""
        if text.isascii():
            return self._normal(text.lower())
        normalise = self.tokenizer.normalizer.normalize_str
        whole = normalise(text)
        counts = self._normal(whole)
        if len(whole) == len(text) and all(map(str.__eq__, map(normalise, text), whole)):
            return counts
        # Characters that combine: follow each group of them through the normalised text.
        pieces = [begin for _, (begin, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole)]
        found, first, offset = [0], 0, 0
        for end in range(1, len(text) + 1):
            group = normalise(text[first:end - 1])
            if normalise(text[first:end]) == group + normalise(text[end - 1]):
                first, offset = end - 1, offset + len(group)
            tail = normalise(text[first:end])
            if whole.startswith(tail, offset):
                found.append(counts[offset + len(tail)])
            else:
                begin = pieces[max(int(np.searchsorted(pieces, offset, "right")) - 2, 0)]
                found.append(counts[begin] + self._normal(whole[begin:offset] + tail)[-1])
        return found

    def counts(self, text: str) -> list[int]:
        """Counts at each prefix of a text without white space."""
        found, first = [0], 0
        for special in self.special.finditer(text):
            before = self._any(text[first:special.end() - 1])
            base = found.pop()
            found += [base + n for n in before]
            found.append(base + before[special.start() - first] + 1)
            first = special.end()
        base = found.pop()
        return found + [base + n for n in self._any(text[first:])]

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            steps = self[word] = self.older[word]
            return steps
        core = word[:-1] if word[-1:] in (".", ",") else word
        if core.isalpha() and (core.isascii() or max(core) < _PLAIN_BELOW):
            plain = core.lower()
            if plain.isascii():
                counts = self.piece(plain)
            else:
                counts = self.piece(plain.encode().decode("latin-1").translate(Encoder.letters))
                counts = [counts[n] for n in accumulate((1 if c < "\x80" else 2 for c in plain), initial=0)]
            steps = _steps(counts) if core is word else _steps(counts) + b"\1"
        elif word and _SPACE.search(word):
            steps = b"".join(bytes(len(p)) if i % 2 else self[p] for i, p in enumerate(_SPACE.split(word)))
        else:
            steps = _steps(self.counts(word))
        if len(word) < 40:
            self[word] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """The table of a text: one signed byte a character."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(self.begun) > 3 * CACHED_WORDS:
            self.begun = {begin: state for begin, state in self.begun.items() if len(begin) <= SHORT_BEGINNING}
        return b"\0".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _steps(counts: list[int]) -> bytes:
    """The differences of successive counts as signed bytes; none is near 127, the most that fit."""
    return bytes([n & 255 for n in map(sub, counts[1:], counts)])


def prefix_counts(steps: bytes) -> np.ndarray:
    """The token count of each prefix of a text, the empty one first, from its table."""
    return np.concatenate([[0], np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)])


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    if budget < 0:
        return 0
    return int(np.flatnonzero(prefix_counts(steps) <= budget)[-1])


def fits_budget(steps: Column | str, budget: Column | str) -> Column:
    """:func:`longest_prefix` as a column, for tables stored by :func:`count_tokens`."""
    return _ask(longest_prefix)(steps, budget)


def tokens_within(steps: Column | str, n_chars: Column | str) -> Column:
    """The tokens of a text's first ``n_chars`` characters as a column; all, if it has fewer."""
    return _ask(lambda table, n: int(np.frombuffer(table, np.int8)[:max(n, 0)].sum(dtype=np.int64)))(steps, n_chars)


def _ask(question):
    @F.arrow_udf("long")
    def answer(steps: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([None if s is None or n is None else question(s, n)
                         for s, n in zip(steps.to_pylist(), numbers.to_pylist())], pa.int64())

    return answer


_counters: dict[int, PrefixCounter] = {}


def _counter(vocabulary) -> PrefixCounter:
    """The worker's counter for a broadcast tokenizer, kept from task to task."""
    key = hash(vocabulary.value)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PrefixCounter(vocabulary.value)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, *, budget: int = 2048) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_tokens``, ``fits_chars``, ``steps``) for each row of ``docs``.

    ``n_tokens`` is the tokenizer's count for the whole text, special tokens
    only where their text occurs.  ``fits_chars`` is the length of the longest
    prefix of at most ``budget`` tokens.  ``steps`` is the text's table: stored,
    it answers :func:`fits_budget` and :func:`tokens_within` for other budgets
    and prefixes.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  A NULL text counts as empty, a NULL ``doc_id`` stays NULL,
    repeated rows are counted as often as they occur, and an empty table gives
    no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    names = [c.split()[0] for c in COUNTS.split(", ")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                texts = part.column(1)
                steps = [counter.steps(t) if t else b"" for t in texts.to_pylist()]
                tokens = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
                fits = [len(s) if n <= budget else longest_prefix(s, budget) for s, n in zip(steps, tokens)]
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.record_batch([part.column(0), size, pa.array(tokens, pa.int64()),
                                       pa.array(fits, pa.int64()), pa.array(steps, pa.binary())], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(count, COUNTS)
