"""Group spelling variants: rare words next to a much more frequent word one letter away.

Two words one edit apart use almost the same letters.  Count how often each
letter group occurs in a word: an inserted letter is a surplus of one in one
group, a deleted one a deficit of one, and a replaced one both or neither.  So
words are arranged in a trie by their successive group counts, and the search
for a word's neighbours walks down from the root with a budget of one surplus
and one deficit.  Only words in the leaves it reaches are compared letter by
letter.

The top of the trie is dealt over the cluster: each combination of the first
counts is one branch, and a word goes to its own branch and asks those within
its budget.  A task builds the rest of each branch and searches it depth first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored
from ledgerloom.llm.text_blocks import span_hashes

#: Letter groups, one level of the trie each; all other letters are one more group.
GROUPS = "e a i n s t r o l u d c m h g p bk fv yj wq xz".split()
#: Levels whose counts choose the branch, and with it the task.
TOP = 8
#: A node with fewer words than this isn't divided further.
SMALL_NODE = 12
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Pairs of words whose halves are compared at once.
COMPARED_PAIRS = 500_000

_LEVEL = np.full(256, len(GROUPS), np.int64)
for _i, _letters in enumerate(GROUPS):
    _LEVEL[list(_letters.encode())] = _i
#: Latin-1 bytes of A-Z a-z and the letters from U+00C0 on, A-Z as a-z; anything else is a space.
_RUNS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: What is left to spend below a branch: surplus and deficit, a deficit that must be spent, or nothing.
FREE, OWING, SPENT = range(3)


def letter_runs(text: str) -> list[bytes]:
    """Maximal runs of letters up to U+00FF, with A-Z in lower case, as Latin-1."""
    return text.encode("latin-1", "replace").translate(_RUNS).split()


def _count(least_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts]
            return pa.record_batch([pa.array(words, pa.string()), pa.array(list(counts.values()), pa.int64())],
                                   ["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for at in range(0, len(batch), 64):
                for text in batch.column("text").slice(at, 64).to_pylist():
                    counts.update(letter_runs(text or ""))
                if len(counts) > COUNTED_WORDS:
                    counts = Counter({w: n for w, n in counts.items() if len(w) >= least_length})
                    yield out()
                    counts = Counter()
        counts = Counter({w: n for w, n in counts.items() if len(w) >= least_length})
        yield out()

    return run


def count_words(docs: DataFrame, *, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(``word``, ``n``) of words with at least that many letters and occurrences in all texts."""
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_count(least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row a word: how many of its letters each level of the trie counts."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    level = _LEVEL[np.frombuffer(b"".join(words), np.uint8)]
    width = len(GROUPS) + 1
    return np.bincount(owner * width + level, minlength=len(words) * width).reshape(-1, width)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word for its own branch and for every other one that its budget reaches.

    A pair of words is found once: from the longer one, or from the one whose
    surplus comes at an earlier level.
    """
    weights = np.random.default_rng(11).integers(1, 1 << 63, TOP).astype(np.uint64)
    moves = [(FREE, None, None), *((SPENT, None, g) for g in range(TOP)), *((OWING, g, None) for g in range(TOP)),
             *((SPENT, g, h) for g, h in permutations(range(TOP), 2) if g < h)]
    for batch in batches:
        for at in range(0, len(batch), 10_000):
            part = batch.slice(at, 10_000)
            counts = letter_counts([w.encode("latin-1") for w in part.column("word").to_pylist()])
            home = (counts[:, :TOP].astype(np.uint64) * weights).sum(1, dtype=np.uint64)
            some_below = counts[:, TOP:].any(1)
            for budget, more, fewer in moves:
                rows = np.flatnonzero(counts[:, fewer] > 0 if fewer is not None
                                      else some_below if budget == OWING else np.ones(len(part), bool))
                branch = home[rows]
                if more is not None:
                    branch = branch + weights[more]
                if fewer is not None:
                    branch = branch - weights[fewer]
                yield pa.record_batch([branch.view(np.int64), np.full(len(rows), budget, np.int32),
                                       part.column("word").take(pa.array(rows)), part.column("n").take(pa.array(rows))],
                                      ["branch", "budget", "word", "n"])


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one deleted or replaced letter turns ``a`` into ``b``, given that the lengths allow it."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and a[same + 1:] == b[same + len(b) + 1 - len(a):]


class Trie:
    """The words of one branch below the top levels, divided where many share a node."""

    def __init__(self, counts: np.ndarray, members: np.ndarray, level: int) -> None:
        self.level, self.members, self.children = level, members, {}
        if len(members) >= SMALL_NODE and level < len(GROUPS) + 1:
            n = counts[members, level]
            self.children = {k: Trie(counts, members[n == k], level + 1) for k in np.unique(n).tolist()}

    def search(self, counts: np.ndarray, asking: np.ndarray, budget: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The leaves that letter counts within the budgets lead to, depth first: who asks there, and the members.

        All words that ask at a node go down from it together.
        """
        if not self.children:
            yield asking, self.members
            return
        own = counts[asking, self.level]
        for n, child in self.children.items():
            more, fewer = (own == n + 1) & (budget != SPENT), (own == n - 1) & (budget == FREE)
            on = np.flatnonzero((own == n) | more | fewer)
            if len(on):
                left = np.where(more[on], SPENT, np.where(fewer[on], OWING, budget[on]))
                yield from child.search(counts, asking[on], left)


class Halves:
    """The words' lengths and hashes of their halves, to find pairs that an edit leaves half alike."""

    def __init__(self, words: list[bytes]) -> None:
        self.length = np.array([len(w) for w in words])
        letters, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum(self.length)
        starts = ends - self.length
        # The shorter half, and as many letters as the shorter half of a word with one letter more has.
        self.first, self.more_first = (span_hashes(letters, starts, starts + n // 2) for n in (self.length, self.length + 1))
        self.last, self.more_last = (span_hashes(letters, ends - n // 2, ends) for n in (self.length, self.length + 1))

    def alike(self, asking: np.ndarray, members: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs with half of the letters in common, the first as long as the second or one letter longer."""
        step = max(1, COMPARED_PAIRS // len(members))
        for at in range(0, len(asking), step):
            some = asking[at:at + step]
            first, last, longer = self.first[some, None], self.last[some, None], self.length[some, None] - self.length[members]
            equal = (longer == 0) & ((first == self.first[members]) | (last == self.last[members]))
            equal |= (longer == 1) & ((first == self.more_first[members]) | (last == self.more_last[members]))
            rows, columns = np.nonzero(equal)
            yield from zip(some[rows].tolist(), members[columns].tolist())


def _search_branch(rows: pa.Table) -> pa.RecordBatch | None:
    """For each word of a branch's near pairs: how many pairs, and the best partner's ``n`` and name."""
    budget = rows["budget"].to_numpy()
    own = np.flatnonzero(budget == FREE)
    if not len(own) or len(budget) < 2:
        return None
    words = [w.encode("latin-1") for w in rows["word"].to_pylist()]
    n = rows["n"].to_pylist()
    counts, halves = letter_counts(words), Halves(words)
    near: Counter[int] = Counter()
    best: dict[int, tuple[int, bytes]] = {}
    for some, members in Trie(counts, own, TOP).search(counts, np.arange(len(words)), budget):
        for asking, found in halves.alike(some, members):
            word, other = words[asking], words[found]
            if one_edit_apart(word, other) and (
                    len(word) > len(other) or (counts[asking].tolist(), word) < (counts[found].tolist(), other)):
                for a, b in ((asking, found), (found, asking)):
                    near[a] += 1
                    best[a] = min(best.get(a, (1, b"")), (-n[b], words[b]))
    if not near:
        return None
    rank = [best[i] for i in near]
    return pa.record_batch([
        rows["word"].take(pa.array(list(near))).combine_chunks(), pa.array(list(near.values()), pa.int64()),
        pa.array([-b[0] for b in rank], pa.int64()), pa.array([b[1].decode("latin-1") for b in rank])],
        ["word", "n_near", "form_n", "form"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        branch = batch.column("branch").to_numpy()
        cuts = [0, *(np.flatnonzero(branch[1:] != branch[:-1]) + 1).tolist(), len(batch)]
        for begin, end in zip(cuts, cuts[1:]):
            if held and held[-1].column("branch")[0].as_py() != branch[begin]:
                if (found := _search_branch(pa.Table.from_batches(held))) is not None:
                    yield found
                held = []
            held.append(batch.slice(begin, end - begin))
    if held and (found := _search_branch(pa.Table.from_batches(held))) is not None:
        yield found


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``n_near``, ``form``, ``form_n``): words one edit from others, with the most frequent one.

    Among equally frequent ones, ``form`` is the first in code-point order.
    """
    asked = words.select("word", "n").mapInArrow(_branches, "branch long, budget int, word string, n long")
    found = asked.repartition("branch").sortWithinPartitions("branch").mapInArrow(
        _search, "word string, n_near long, form_n long, form string")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), F.col("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", "best.form_n")


def spelling_variants(docs: DataFrame, *, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """(``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``) for each word of the texts.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF with
    A-Z in lower case, of at least ``least_length`` letters and ``least_count``
    occurrences ``n``.  ``n_near`` counts the words one inserted, deleted or
    replaced letter away.  ``form`` is the most frequent of these, the first in
    code-point order among equals, if it occurs at least ``ratio`` times as
    often as the word; else it is NULL, as is its count ``form_n``.  ``root``
    is the last word that forms lead to from here, or the word itself.  Only
    ``text`` is read: repeated rows count each time, NULL texts hold no words,
    and an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    words = stored(count_words(docs, least_length=least_length, least_count=least_count), "words")
    joined = words.join(near_words(words), "word", "left")
    much_more = F.col("form_n") >= ratio * F.col("n")
    known = stored(joined.select("word", F.when(much_more, F.col("form")).alias("form"), "n",
                                 F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(much_more, F.col("form_n")).alias("form_n")), "forms")
    # Each round doubles the steps that a word has taken towards its root.
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return known.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
