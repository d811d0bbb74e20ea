"""Mine hard negatives: vectors of another label that are nearly as close as a positive.

Scores are exact inner products of whole numbers, worked out by table lookup.
Each candidate's components are cut into bit planes and packed, eight
dimensions a byte.  For an anchor and a group of eight dimensions, a table
holds the sum of the anchor's components for each of the 256 subsets.  A
candidate's byte then looks up what its eight bits add to the score, and the
planes' sums are shifted and added.

Anchors meet all candidates in blocks: each task gets one block of either.
The nearest vectors of an anchor's own label are its positives; a second pass
finds the negatives within each positive's range of scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.storage import stored

#: Candidates and anchors that one task compares.
CANDIDATE_BLOCK = 1 << 14
ANCHOR_BLOCK = 1 << 12
#: Anchors whose tables are held at a time.
TABLE_ANCHORS = 128
#: Candidates whose scores are summed at a time, few enough for a processor's cache.
LOOKUP_ROWS = 512
#: Whole numbers beyond this count as this much, so that no score overflows.
LARGEST = (1 << 19) - 1
#: Values that a vector may hold.
LONGEST = 1 << 10


def packed_planes(whole: np.ndarray) -> np.ndarray:
    """Bit planes of whole numbers (rows, dimensions) as bytes (rows, planes, groups of eight).

    The last plane is the sign's.
    """
    n_planes = max(int(np.abs(whole).max(initial=0)), 1).bit_length() + 1
    padded = np.pad(whole, ((0, 0), (0, -whole.shape[1] % 8)))
    bits = (padded[:, None, :] >> np.arange(n_planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each subset of them, the anchors' sums.

    Each table doubles eight times: with one more dimension, the sums so far
    are repeated with its component added.
    """
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.T.reshape(-1, 8, len(anchors))
    tables = np.zeros((len(groups), 1, len(anchors)), anchors.dtype)
    for dimension in range(8):
        tables = np.concatenate([tables, tables + groups[:, dimension, None]], 1)
    return tables


def table_scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products (anchors, candidates) by lookup, from the highest plane down."""
    out = np.empty((tables.shape[2], len(planes)), tables.dtype)
    _, sign, groups = np.array(planes.shape) - 1
    for at in range(0, len(planes), LOOKUP_ROWS):
        part = planes[at:at + LOOKUP_ROWS]
        scores = np.zeros((len(part), tables.shape[2]), tables.dtype)
        added = np.empty_like(scores)
        for plane in range(sign, -1, -1):
            scores <<= 1
            for group in range(groups + 1):
                np.take(tables[group], part[:, plane, group], axis=0, out=added, mode="clip")
                np.subtract(scores, added, scores) if plane == sign else np.add(scores, added, scores)
        out[:, at:at + LOOKUP_ROWS] = scores.T
    return out


def _whole_numbers(rows: pa.Table) -> np.ndarray:
    """The packed vectors as rows of numbers, shorter ones with zeros behind."""
    values = [np.frombuffer(v, "<i4") for v in rows["whole"].to_pylist()]
    out = np.zeros((len(values), max(map(len, values))), np.int64)
    for row, value in zip(out, values):
        row[:len(value)] = value
    return out


def _ranked_scores(anchors: pa.Table, candidates: pa.Table):
    """For blocks of anchors: their places, and ascending keys of all candidates for each.

    A key is the score times the number of candidates, plus the place from the
    end, so the smaller of two ids comes later among equal scores.
    """
    size = len(candidates)
    ours, theirs = _whole_numbers(anchors), _whole_numbers(candidates)
    width = min(ours.shape[1], theirs.shape[1])
    planes = packed_planes(theirs[:, :width])
    # Half the memory where no sum can leave 32 bits.
    bound = np.abs(ours).max(initial=1) * (2 << planes.shape[1]) * width
    ours = ours[:, :width].astype(np.int32 if bound < 1 << 31 else np.int64)
    for at in range(0, len(ours), TABLE_ANCHORS):
        scores = table_scores(planes, subset_sums(ours[at:at + TABLE_ANCHORS])).astype(np.int64)
        yield at, scores * size + (size - 1 - np.arange(size))


def _in_order(candidates: pa.Table) -> pa.Table:
    return candidates.sort_by("vec_id")


def _nearest(count: int):
    """The ``count`` candidates of highest score for each anchor, itself left out."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(candidates):
            candidates = _in_order(candidates)
            ids, ours, size = candidates["vec_id"].to_numpy(), anchors["vec_id"].to_numpy(), len(candidates)
            for at, keys in _ranked_scores(anchors, candidates):
                keys.sort(axis=1)
                top = keys[:, ::-1][:, :count + 1]
                partner = ids[size - 1 - top % size]
                anchor = np.repeat(ours[at:at + len(top)], top.shape[1]).reshape(top.shape)
                other = partner != anchor
                found.append(np.stack([anchor[other], partner[other], (top // size)[other]]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return run


def _within_range(count: int, least: int, most: int):
    """For each positive, the ``count`` highest of another label whose score is in its range."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(candidates):
            candidates = _in_order(candidates)
            ids, size = candidates["vec_id"].to_numpy(), len(candidates)
            labels, own = candidates["label"].to_numpy(), anchors["label"].to_numpy()
            ours, positives = anchors["vec_id"].to_numpy(), anchors["positives"].to_pylist()
            for at, keys in _ranked_scores(anchors, candidates):
                for row, place in zip(keys, range(at, at + len(keys))):
                    row = np.sort(row[labels != own[place]])
                    for positive in positives[place]:
                        score = positive["positive_score"]
                        low, high = -(-least * score // 100), most * score // 100
                        begin, end = np.searchsorted(row, [low * size, (high + 1) * size])
                        top = row[max(begin, end - count):end][::-1]
                        if len(top):
                            same = np.ones(len(top), np.int64)
                            found.append(np.stack([same * ours[place], same * positive["positive_id"], same * score,
                                                   ids[size - 1 - top % size], top // size]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _table(found: list[np.ndarray], names: list[str]) -> pa.Table:
    columns = np.concatenate([np.zeros((len(names), 0), np.int64), *found], 1)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _block_count(rows: Column, block: int) -> Column:
    return F.ceil(rows / block).cast("long")


def _compare(anchors: DataFrame, candidates: DataFrame, keys: list[str], run, schema: str) -> DataFrame:
    """Apply ``run`` to every block of anchors with every block of candidates that has the same ``keys``.

    Both have the columns ``anchor_blocks`` and ``candidate_blocks``: how many
    blocks there are.  Each row lies in one block and goes to all of the other side.
    """
    sides = []
    # Both come from one table; Spark tells their columns apart once one side's are named anew.
    candidates = candidates.toDF(*candidates.columns)
    for rows, own, other in ((anchors, "anchor_block", "candidate_block"), (candidates, "candidate_block", "anchor_block")):
        sides.append(rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own + "s"))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other + "s") - 1))).groupBy(
            *keys, "anchor_block", "candidate_block"))
    return sides[0].cogroup(sides[1]).applyInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, scale: int = 256, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` tells
    which rows are anchors.  Components are multiplied by ``scale`` and rounded
    down; a score is the inner product of the results.  An anchor's positives
    are the ``positives`` other rows of its label with the highest scores.  For
    each, the result has the first ``negatives`` rows of other labels whose
    score is from ``least_percent`` to ``most_percent`` of the positive's.
    Higher scores come first, then smaller ids.

    Rows without id, label or vector and vectors with a NULL or non-finite
    component take no part; nor do vectors of over 1,024 components.  An empty
    one has score 0 with all, and a product beyond 2**19 counts as that.  Of rows that repeat a ``vec_id``, the one with
    the smallest label, then vector, counts.  Of vectors of different lengths,
    the first components count that both have.  An empty table, or one without
    anchors, gives no rows.
    """
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        "vec_id is not null and label is not null and embedding is not null").where(finite).where(
        F.size("embedding") <= LONGEST)
    one_each = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row"))

    def round_down(batches):
        for batch in batches:
            whole = [np.clip(np.floor(np.multiply(v, float(scale))), -LARGEST - 1, LARGEST).astype("<i4").tobytes()
                     for v in batch.column("embedding").to_pylist()]
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), batch.column("is_anchor"),
                                   pa.array(whole, pa.binary())], ["vec_id", "label", "is_anchor", "whole"])

    rows = stored(one_each.select("vec_id", "row.*").mapInArrow(
        round_down, "vec_id long, label long, is_anchor boolean, whole binary"), "whole_numbers")
    blocks = stored(rows.groupBy("label").agg(
        _block_count(F.count_if("is_anchor"), ANCHOR_BLOCK).alias("anchor_blocks"),
        _block_count(F.count("vec_id"), CANDIDATE_BLOCK).alias("candidate_blocks")).where("anchor_blocks > 0"), "blocks")
    anchors = rows.where("is_anchor")
    nearest = _compare(anchors.join(blocks, "label"), rows.join(blocks, "label"), ["label"], _nearest(positives),
                       "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = nearest.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = stored(anchors.join(chosen, "vec_id"), "positives")
    counts = {"anchor_blocks": _block_count(F.lit(asking.count()), ANCHOR_BLOCK),
              "candidate_blocks": _block_count(F.lit(rows.count()), CANDIDATE_BLOCK)}
    found = _compare(asking.withColumns(counts), rows.withColumns(counts), [],
                     _within_range(negatives, least_percent, most_percent),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
