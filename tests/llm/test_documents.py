"""Document operators against brute force, on small invented texts with odd rows."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import repeated_spans, text_blocks
from ledgerloom.llm.contamination import find_contamination, item_words, positional_index, proximity_matches
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.packing import Encoder, balanced_sequences, pack_documents
from ledgerloom.llm.repeated_spans import SPAN, _find_landmarks, _find_suffixes, remove_repeated_spans

SCHEMA = "doc_id long, text string, part string"


def made_up(seed, n=40):
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioubdklmé") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1] + " " + passage, passage + " " + texts[2], passage]
    near = texts[3].split() + [word() for _ in range(60)]
    texts += [" ".join(near), " ".join([*near[:-1], "other"]), "x" * 400, "Word " * 3000]
    rows = [(i, t, "p") for i, t in enumerate(texts)]
    return rows + [(900, None, None), (901, "", "p"), (902, " \n", "p"), (None, passage, "p")], passage


@pytest.fixture(scope="module")
def corpus(spark):
    rows, passage = made_up(1)
    return rows, passage, spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_spans_match_brute_force(corpus):
    rows, _, docs = corpus
    first = {}
    for doc, text, _ in rows:
        data = (text or "").encode()
        for p in range(len(data) - SPAN + 1 if doc is not None else 0):
            first[data[p:p + SPAN]] = min(first.get(data[p:p + SPAN], doc), doc)
    want = set()
    for doc, text, _ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - SPAN + 1 if doc is not None else 0):
            if first[data[p:p + SPAN]] < doc:
                gone[p:p + SPAN] = b"\1" * SPAN
        spans = len(re.findall(b"\1+", bytes(gone)))
        want.add((doc, bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    got = remove_repeated_spans(docs).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert {(r[0], bytes(r[1]), *r[2:]) for r in got} == want and len(got) == len(rows)


def test_common_passages_are_combined_before_they_are_shuffled():
    passage = "".join(random.Random(4).choices("abcdefgh ", k=300))
    for texts in ([passage] * 2000, ["x" * 300_000, "x" * 200_000], ["abcde" * 50_000] * 2):
        docs, versions = np.arange(len(texts)), np.zeros(len(texts), np.int32)
        found = list(_find_landmarks(1)(iter([pa.record_batch([docs, versions, pa.array(texts)], ["a", "b", "c"])])))
        assert sum(pa.compute.sum(b["size"]).as_py() for b in found) <= 40 * len(texts)
        starts = pa.array([list(range(0, 250))] * len(texts), pa.list_(pa.int32()))
        rows = pa.record_batch([docs, versions, pa.array([t.encode() for t in texts]), starts],
                               ["_doc", "_version", "_bytes", "_starts"])
        compared = [b.filter(b["contexts"].is_valid()) for b in _find_suffixes(np.zeros(0, np.int64))(iter([rows]))]
        assert 0 < sum(pa.compute.sum(b["size"]).as_py() or 0 for b in compared) < 200


def test_windows_are_hashed_in_small_blocks(monkeypatch):
    monkeypatch.setattr(text_blocks, "_powers", text_blocks._Powers())
    half = np.random.default_rng(3).integers(0, 256, (10_000, repeated_spans._KEY), np.uint8)
    half[:, repeated_spans.CONTEXT], half[:, repeated_spans.CONTEXT + 1] = repeated_spans.BEFORE, 0
    rows, offsets = repeated_spans._repeated_windows(np.concatenate([half, half]), np.arange(20_000))
    assert rows.tolist() == list(range(10_000, 20_000)) and (offsets == [repeated_spans.BEFORE, 0]).all()
    # What a worker keeps from hashing stays below 16 MB.
    assert text_blocks._powers.up.nbytes + text_blocks._powers.down.nbytes < 16 << 20


def test_long_runs_match_brute_force(spark):
    # Invented texts whose every position looks alike, with a shorter share of each in a smaller document.
    texts = ["x" * 60 + "q", "ab" * 26 + "c", "k" + "x" * 250_000 + "y" + "ab" * 100_000, "x" * 49 + "ab" * 24, "x" * 70_000]
    seen, want = set(), []
    for doc, text in enumerate(texts):
        starts = range(len(text) - SPAN + 1)
        gone = bytearray(len(text))
        for p in starts:
            if text[p:p + SPAN] in seen:
                gone[p:p + SPAN] = b"\1" * SPAN
        seen |= {text[p:p + SPAN] for p in starts}
        want.append((doc, sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = remove_repeated_spans(docs).select("doc_id", "n_removed", "n_spans").collect()
    assert sorted(map(tuple, got)) == want


def test_similar_documents_match_brute_force(corpus):
    rows, _, docs = corpus
    sets = {}
    for doc, text, _ in rows:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    links = {d: [e for e in sets if e not in (d, None) and sets[d] and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])]
             for d in sets if d is not None}
    group = {d: d for d in links}
    for _ in links:
        group = {d: min([group[d], *(group[e] for e in links[d])]) for d in links}
    want = {(d, group[d], len(links[d]), group[d] == d) for d in links} | {(None, None, 0, True)}
    assert set(map(tuple, near_duplicates(docs).collect())) == want


def test_contamination_matches_brute_force(spark, corpus):
    rows, passage, docs = corpus
    items = [(1, passage), (2, "Word word"), (3, None), (4, "..."), (None, passage), (5, "nowhere to be found"), (1, passage)]
    table = spark.createDataFrame(items, "item_id long, text string")
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    want = []
    for doc, text, _ in rows:
        words, hit, names = words_of(text), set(), set()
        for item, item_text in items:
            sought = words_of(item_text)
            span = min(13, len(sought))
            windows = {tuple(sought[i:i + span]) for i in range(len(sought) - span + 1)} if sought and item else set()
            for i in range(len(words) - span + 1):
                if tuple(words[i:i + span]) in windows:
                    hit |= set(range(i, i + span))
                    names.add(str(item))
        want.append((doc, len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)))
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, find_contamination(docs, table).collect()), key=order) == sorted(want, key=order)


def test_proximity_finds_a_passage_with_a_word_put_in(spark):
    docs = spark.createDataFrame([(1, "zebra quickly new crossed rivers"), (2, "zebra " + "far " * 9 + "quickly")],
                                 "doc_id long, text string")
    items = item_words(spark.createDataFrame([(7, "zebra quickly crossed rivers")], "item_id long, text string"))
    assert [tuple(r) for r in proximity_matches(positional_index(docs, items), items).collect()] == [(1, 7)]


def test_sequences_hold_every_token_once():
    lengths = [9000, 4096, 1, 700, 700, 3000, 12, 5]
    rows = balanced_sequences(lengths, 4096, 1024)
    for doc, length in enumerate(lengths):
        mine = sorted((s, n) for d, s, n, _, _ in rows.tolist() if d == doc)
        assert [s for s, _ in mine] == [sum(n for _, n in mine[:i]) for i in range(len(mine))]
        assert sum(n for _, n in mine) == length
    for sequence in set(rows[:, 3]):
        mine = sorted((o, n) for _, _, n, s, o in rows.tolist() if s == sequence)
        assert [o for o, _ in mine] == [sum(n for _, n in mine[:i]) for i in range(len(mine))]
        total = sum(n for _, n in mine)
        assert total <= 4096 and total & (total - 1) == 0


def test_packed_ids_are_the_tokenizers(corpus):
    rows, _, docs = corpus
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = Encoder(open(path, encoding="utf-8").read())
    pieces = pack_documents(docs, path).where("doc_id is not null").collect()
    texts = {d: t for d, t, _ in rows}
    for doc in texts.keys() - {None}:
        ids = encoder.encode(texts[doc] or "") + (2).to_bytes(4, "little")
        mine = [p for p in pieces if p.doc_id == doc]
        assert sum(p.length for p in mine) == len(ids) // 4 == mine[0].doc_tokens
        for p in mine:
            assert p.ids_crc32 == zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)])


@pytest.mark.parametrize("text", ["", "don't STOP, it's 3.4...", "\xa0x yİ Σας ΣΑΣ éÉ é", "a\x1cb c\x85d",
                                  "<|endoftext|> a<|startoftext|>b", "日本語 テキスト。", "a,b,.c ..,"])
def test_word_lookup_equals_whole_encoding(text):
    encoder = Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    assert encoder.document(text) == encoder.encode(text)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeated_spans(docs).count() == 0
    assert near_duplicates(docs).count() == 0
    assert find_contamination(docs, items).count() == 0
    assert pack_documents(docs.withColumn("start", F.lit(1)), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
