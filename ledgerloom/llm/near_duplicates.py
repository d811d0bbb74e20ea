"""Join documents whose sets of word shingles are similar, by bands of MinHash values.

1. Each text becomes a set of five-word shingles.  Texts of equal words are
   one class, represented by its smallest ``doc_id``.
2. Each class gets one label per tree: a row of MinHash values.  Classes whose
   labels are equal in some tree meet.  All labels have one length, the longest
   with which a pair at the threshold is found with the target recall.
3. Classes that meet and whose sketches don't rule out similarity are tied
   together into candidate groups.
4. Each candidate group compares the exact shingle sets of all its members.

Texts travel only once, to their candidate group.  Similar pairs are counted
and merged where they are compared, never emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.pair_blocks import compare_groups, in_block_pairs, local_components
from ledgerloom.llm.storage import stored
from ledgerloom.llm.text_blocks import Words, mix, text_blocks, words

SHINGLE_WORDS = 5
TREES = 24
LABEL_LENGTH = 8
#: Members of a candidate group that are compared at once.
SKETCH_BLOCK = 2000
TEXT_BLOCK = 400

_SIGNATURES = "doc_id long, class_a long, class_b long, n_words long, prefixes array<long>, sketch binary"
_LINKS = "u long, v long, n_links long"


def prefix_length(threshold: float, recall: float, trees: int = TREES, longest: int = LABEL_LENGTH) -> int:
    """The longest prefix with which some tree finds a pair at ``threshold`` with chance ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shingles(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's shingles and their bounds; a shorter text is one shingle."""
    counts = np.diff(found.bounds)
    n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    begin = np.repeat(found.bounds[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    size = np.repeat(np.minimum(counts, SHINGLE_WORDS), n)
    padded = np.concatenate([found.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    value = size.astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        value *= np.uint64(0x9E3779B97F4A7C15)
        value += np.where(k < size, padded[begin + k], np.uint64(0))
    return mix(value), bounds


def _sign(values: int):
    """Class digests, tree prefixes and sketches of texts; ``values`` MinHash values per prefix."""
    rng = np.random.default_rng(20)
    total = TREES * values
    flips, factors = (rng.integers(0, 1 << 32, total, dtype=np.uint32) for _ in range(2))
    factors |= np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = words(block)
                n_words = np.diff(found.bounds)
                some = np.flatnonzero(n_words)
                if not len(some):
                    continue
                grams, bounds = shingles(found)
                order = np.arange(len(found.hashes)) - np.repeat(found.bounds[:-1], n_words)
                digests = [np.add.reduceat(mix(found.hashes + order.astype(np.uint64) * np.uint64(seed)),
                                           found.bounds[some]) for seed in (0x632BE59BD9B4E019, 0xD6E8FEB86659FD93)]
                short = (grams >> np.uint64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat((short ^ flip) * factor, bounds[some])
                                  for flip, factor in zip(flips, factors)], 1)
                prefix = np.zeros((len(some), TREES), np.uint64)
                for k in range(values):
                    prefix = mix(prefix * np.uint64(31) + least[:, k::values] + np.uint64(1))
                prefix += np.arange(TREES, dtype=np.uint64)
                sketch = mix(least.astype(np.uint64)).astype(np.uint8)
                rows = block.first + some
                yield pa.record_batch([
                    batch.column("doc_id").take(pa.array(rows)),
                    *(d.view(np.int64) for d in digests), n_words[some],
                    pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * TREES,
                                             prefix.view(np.int64).ravel()),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                ], ["doc_id", "class_a", "class_b", "n_words", "prefixes", "sketch"])

    return run


def _meet(least_share: float):
    """Tie together the classes with one label that sketches connect.

    Each member is compared with those not reached yet, so a label full of
    near copies costs one comparison a member.
    """

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = group["doc_id"].to_numpy()
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
        left, right, unreached = [], [], np.arange(len(ids))
        while len(unreached) > 1:
            seed, unreached = unreached[0], unreached[1:]
            waiting = [seed]
            while waiting and len(unreached):
                near = (sketches[unreached] == sketches[waiting.pop()]).mean(1) >= least_share
                reached, unreached = unreached[near], unreached[~near]
                waiting += reached.tolist()
                left += [seed] * len(reached)
                right += reached.tolist()
        if left:
            yield pa.record_batch([ids[left], ids[right]], ["u", "v"])

    return run


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether each two sets of distinct hashes have a Jaccard similarity of ``threshold`` or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(item)[item] > 1
    owner, item = owner[shared], np.unique(item[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    width = 4096
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        begin, end = np.searchsorted(item, [first, first + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[begin:end], item[begin:end] - first] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes - common
    return common >= threshold * union - 1e-6


def _verify(threshold: float):
    """Links between the members of a candidate group, as counts and merged components."""

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, copies, block = (group[c].to_numpy() for c in ("doc_id", "copies", "_block"))
        sets = []
        for part in text_blocks(group["text"].combine_chunks()):
            grams, bounds = shingles(words(part))
            sets += [np.unique(grams[b:e]) for b, e in zip(bounds, bounds[1:])]
        linked = similar_pairs(sets, threshold)
        np.fill_diagonal(linked, False)
        left, right = group["_left"][0].as_py(), group["_right"][0].as_py()
        if left != right:
            linked &= block[:, None] != block
        order = np.argsort(ids)
        pairs = np.nonzero(np.triu(linked[order][:, order]))
        top = ids[order][local_components(len(ids), *pairs)]
        counts = linked @ copies
        yield pa.record_batch([ids[order], top, counts[order]], ["u", "v", "n_links"])

    return run


def near_duplicates(docs: DataFrame, *, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """(``doc_id``, ``group_id``, ``n_links``, ``kept``) for each row of ``docs``.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is ``threshold`` or more; ``n_links`` counts a document's links, copies
    included.  ``group_id`` is the smallest ``doc_id`` that links lead to and
    ``kept`` marks that document.  A text of fewer than five words is one
    shingle; texts without words, NULL ones included, link with nothing.  Rows
    that repeat a ``doc_id`` count as copies or versions of one document and
    give one row.  Rows with a NULL ``doc_id`` are kept, unlinked.
    """
    source = docs.select(F.col("doc_id").cast("long"), "text")
    length = prefix_length(threshold, recall)
    signed = stored(source.where("doc_id is not null").mapInArrow(_sign(length), _SIGNATURES), "signatures")
    same = ["class_a", "class_b", "n_words"]
    texts = signed.select("doc_id", *same).distinct()
    classes = texts.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("copies"))
    members = stored(texts.join(classes, same).select("doc_id", "first", "copies"), "classes")
    heads = members.where("doc_id = first").groupBy("doc_id").agg(F.max("copies").alias("copies"))

    signed = signed.join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nodes = in_block_pairs(signed.select("doc_id", F.explode("prefixes").alias("prefix")),
                           "prefix", "doc_id", SKETCH_BLOCK)
    sketch_values = TREES * length
    spread = 5 * (threshold * (1 - threshold) / sketch_values) ** 0.5
    met = compare_groups(nodes.join(signed.select("doc_id", "sketch"), "doc_id"), "prefix",
                         _meet(threshold - spread), "u long, v long")
    candidates = connected_components(met).withColumnRenamed("vertex", "doc_id")

    # A merge join at every size: few candidates here still mean many in a larger corpus.
    texts = source.join(candidates.join(heads, "doc_id").hint("merge"), "doc_id")
    links = stored(compare_groups(in_block_pairs(texts, "component", "doc_id", TEXT_BLOCK), "component",
                                  _verify(threshold), _LINKS), "links")
    copies = members.select(F.col("doc_id").alias("u"), F.col("first").alias("v"))
    groups = connected_components(links.select("u", "v").unionByName(copies))
    found = links.groupBy(F.col("u").alias("first")).agg(F.sum("n_links").alias("others"))
    counted = members.join(found, "first", "left").groupBy("doc_id").agg(
        F.sum(F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = counted.join(groups.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
    every = source.select("doc_id").where("doc_id is not null").distinct().join(known, "doc_id", "left")
    every = every.unionByName(source.select("doc_id").where("doc_id is null"), allowMissingColumns=True)
    group = F.coalesce("component", "doc_id")
    return every.select("doc_id", group.alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))
