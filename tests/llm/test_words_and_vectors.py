"""Spelling variants, token counts and hard negatives against brute force, with odd rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import spelling
from ledgerloom.llm.hard_negatives import hard_negatives
from ledgerloom.llm.spelling import spelling_variants
from ledgerloom.llm.token_counts import PrefixCounter, count_tokens, fits_budget, prefix_counts, tokens_within

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts):
    """Every word compared with every other one."""
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_few_words_of_a_branch_are_compared_letter_by_letter(monkeypatch):
    # Made-up words of the same letters in other orders, so that all share a leaf, some with a letter less.
    rng = random.Random(8)
    words = sorted({"".join(rng.sample("kfvyjwqxzb", 10)) for _ in range(400)})
    words += sorted({w[:i] + w[i + 1:] for w in words[:40] for i in [w.index("k")]})
    calls, compare = [], spelling.one_edit_apart
    monkeypatch.setattr(spelling, "one_edit_apart", lambda a, b: calls.append(a) or compare(a, b))
    rows = pa.table({"branch": pa.array([1] * len(words), pa.int64()), "budget": pa.array([spelling.FREE] * len(words), pa.int32()),
                     "word": words, "n": pa.array(range(len(words)), pa.int64())})
    found = spelling._search_branch(rows).to_pydict()
    near = {w: sum(one_edit(w, v) for v in words) for w in words}
    assert dict(zip(found["word"], found["n_near"])) == {w: n for w, n in near.items() if n}
    assert len(calls) < len(words) ** 2 / 50


def test_spelling_variants_match_brute_force(spark):
    # Texts made up of few syllables, so that many words are one letter apart.
    rng = random.Random(5)
    words = ["".join(rng.choice(["an", "na", "e", "t", "st", "é", "É", "÷", "o", "w", "x"])
                     for _ in range(rng.randint(3, 6))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(500)], k=400)) for _ in range(40)]
    texts += [None, "", " \n", "Naive NAIVE naïve naïve naïve", "中thereĀthere-there", "y" * 50_000,
              *["y" * 50_000] * 2, *["y" * 49_999] * 3, texts[0]]
    docs = spark.createDataFrame([(t, "kept") for t in texts], "text string, word string").repartition(5)
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = list(map(tuple, got.collect()))
    want = variants(texts)
    assert len(got) == len(want) and set(got) == want
    assert any(root != (form or word) for word, form, root, *_ in want)
    assert spelling_variants(docs.limit(0)).isEmpty()


@needs_tokenizer
def test_every_prefix_has_the_tokenizers_count():
    from tokenizers import Tokenizer

    with open(TOKENIZER, encoding="utf-8") as file:
        described = file.read()
    tokenizer, counter = Tokenizer.from_str(described), PrefixCounter(described)
    rng = random.Random(2)
    parts = ["e", "́", "ab", "the", "'", "'re", "s", "!", "...", " ", "\n", "\x1c", "2024", "İ", "Ünï", "漢字",
             "が", "<|endoftext|>", "<|end", "\U0001f642", "한", "I'M", "-", "x" * 45, "\x00"]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        want = [len(tokenizer.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert prefix_counts(counter.steps(text)).tolist() == want, text


@needs_tokenizer
def test_stored_counts_answer_later_questions(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["The quick brown fox, isn't it?", "", None, "Café " * 2000, "z" * 200_000, "The quick brown fox, isn't it?"]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "one", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    counted = count_tokens(docs, TOKENIZER, budget=7)
    tokens = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    got = {r.doc_id: r for r in counted.withColumns(
        {"in_9": tokens_within("steps", F.lit(9)), "for_3": fits_budget("steps", F.lit(3))}).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        row, text = got[doc], text or ""
        assert (row.n_bytes, row.n_tokens, row.in_9) == (len(text.encode()), tokens(text), tokens(text[:9]))
        for fits, budget in ((row.fits_chars, 7), (row.for_3, 3)):
            assert tokens(text[:fits]) <= budget
            assert fits == len(text) or all(tokens(text[:n]) > budget for n in range(fits + 1, min(fits + 40, len(text) + 1)))
    assert count_tokens(docs.limit(0), TOKENIZER).isEmpty()


def negatives(rows):
    """Each anchor scored against all rows, one pair at a time."""
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ([math.floor(256 * x) for x in vector], label)
    out = set()
    for anchor in (i for i in usable if i % 5 == 0):
        mine, label = usable[anchor]
        order = sorted((-sum(a * b for a, b in zip(mine, v)), i, l) for i, (v, l) in usable.items() if i != anchor)
        for score, positive, _ in [o for o in order if o[2] == label][:5]:
            fitting = [o for o in order if o[2] != label and 50 * -score <= 100 * -o[0] <= 95 * -score]
            out |= {(anchor, positive, r, i, -score, -s) for r, (s, i, _) in enumerate(fitting[:3], 1)}
    return out


@pytest.mark.parametrize("block", [1 << 14, 7])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("ledgerloom.llm.hard_negatives.CANDIDATE_BLOCK", block)
    monkeypatch.setattr("ledgerloom.llm.hard_negatives.ANCHOR_BLOCK", block)
    rng = np.random.default_rng(4)
    centre = rng.normal(0, 0.3, 19)
    rows = [(i, (centre + rng.normal(0, 0.2, 19)).round(1).tolist(), i % 3) for i in range(90)]
    rows += [(100 + i, rows[0][1], i % 3) for i in range(12)]  # ties
    rows += [(200, None, 1), (205, [None] * 19, 1), (210, [float("nan")] * 19, 1), (215, [float("inf")] * 19, 2),
             (220, [0.0] * 19, 1), (225, rows[1][1], None), (None, rows[1][1], 1), (230, [-1.0] * 19, 7),
             (235, [300.0] * 19, 2), rows[5]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows],
                                    "vec_id long, embedding array<double>, label int, anchor_id string").repartition(4)
    got = list(map(tuple, hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()))
    want = negatives(rows)
    assert len(got) == len(want) and set(got) == want
    assert hard_negatives(vectors.limit(0), F.lit(True)).isEmpty()
    assert hard_negatives(vectors, F.lit(False)).isEmpty()
