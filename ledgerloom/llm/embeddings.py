"""Find near-duplicate vectors by hashing them to the cells of a lattice.

Each table projects the unit vectors to eight random directions and decodes
the result to the nearest point of the E8 lattice, the densest in eight
dimensions.  A vector is filed under that cell and the nearest neighbouring
ones.  Vectors that share a cell are compared by their cosine and tied
together; then all vectors of a tied group are compared with each other, so
links inside a group don't depend on the hashing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.pair_blocks import compare_groups, in_block_pairs
from ledgerloom.llm.storage import stored
from ledgerloom.llm.text_blocks import mix

TABLES = 6
CELLS = 4
#: Lattice units per unit of length: a larger value makes smaller cells.
SCALE = 10.0
BLOCK = 2000

#: The 240 shortest vectors of the lattice, which lead to a cell's neighbours.
ROOTS = np.array(
    [[s if k == i else t if k == j else 0 for k in range(8)]
     for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    + [[s / 2 for s in signs] for signs in product((1, -1), repeat=8) if np.prod(signs) > 0], float)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates of even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    error = (x - point)[odd]
    worst = np.abs(error).argmax(1)
    point[odd, worst] += np.where(error[np.arange(len(odd)), worst] < 0, -1, 1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: whole or half-odd coordinates of even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = np.square(x - half).sum(1) < np.square(x - whole).sum(1)
    return np.where(nearer[:, None], half, whole)


def lattice_cells(unit: np.ndarray, tables: int = TABLES, cells: int = CELLS, scale: float = SCALE) -> np.ndarray:
    """Codes of the ``cells`` cells per table nearest to each unit vector."""
    size = unit.shape[1]
    rng = np.random.default_rng(8)
    weights = rng.integers(1, 1 << 62, 8).astype(np.uint64) | np.uint64(1)
    codes = []
    for table in range(tables):
        directions = np.linalg.qr(rng.standard_normal((max(size, 8), 8)))[0][:size]
        x = unit @ directions * (scale * np.sqrt(size / 64))
        point = nearest_point(x)
        beyond = np.argpartition(-(x - point) @ ROOTS.T, cells - 2, axis=1)[:, :cells - 1]
        near = np.concatenate([point[:, None], point[:, None] + ROOTS[beyond]], 1)
        doubled = np.rint(2 * near).astype(np.int64).view(np.uint64)
        codes.append(mix((doubled * weights).sum(2, dtype=np.uint64) + np.uint64(table)))
    return np.concatenate(codes, 1).view(np.int64)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = values.flatten().to_numpy().astype(float).reshape(len(values), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(1, keepdims=True))


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            sizes = pc.list_value_length(part.column("embedding")).to_numpy()
            for size in np.unique(sizes).tolist():
                rows = part.take(pa.array(np.flatnonzero(sizes == size)))
                codes = lattice_cells(_unit(rows.column("embedding")))
                labels = rows.column("label").to_numpy().astype(np.int64).view(np.uint64)
                codes = codes.view(np.uint64) ^ mix(labels * np.uint64(1 << 20) + np.uint64(size))[:, None]
                yield pa.record_batch([np.repeat(rows.column("vec_id").to_numpy(), codes.shape[1]),
                                       codes.view(np.int64).ravel()], ["vec_id", "cell"])


def _meet(threshold: float):
    """Tie together the vectors of a cell that links connect."""

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, unit = group["vec_id"].to_numpy(), _unit(group["embedding"])
        left, right, unreached = [], [], np.arange(len(ids))
        while len(unreached) > 1:
            seed, unreached = unreached[0], unreached[1:]
            waiting = [seed]
            while waiting and len(unreached):
                near = unit[unreached] @ unit[waiting.pop()] >= threshold
                reached, unreached = unreached[near], unreached[~near]
                waiting += reached.tolist()
                left += [seed] * len(reached)
                right += reached.tolist()
        if left:
            yield pa.record_batch([ids[left], ids[right]], ["u", "v"])

    return run


def _count(threshold: float):
    """Links of each vector of a tied group within this pair of blocks."""

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, copies, block = (group[c].to_numpy() for c in ("vec_id", "copies", "_block"))
        unit = _unit(group["embedding"])
        across = group["_left"][0] != group["_right"][0]
        links = np.zeros(len(ids), np.int64)
        for at in range(0, len(ids), 500):
            part = slice(at, at + 500)
            linked = unit[part] @ unit.T >= threshold
            linked[np.arange(linked.shape[0]), np.arange(at, at + linked.shape[0])] = False
            if across:
                linked &= block[part, None] != block
            links[part] = linked @ copies
        yield pa.record_batch([ids, links], ["vec_id", "n_links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, *, threshold: float = 0.98) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) for each row of ``vectors``.

    Two vectors of one ``label`` and length are linked when their cosine is
    ``threshold`` or more.  ``component_id`` is the smallest ``vec_id`` that
    links lead to, and ``kept`` marks that vector.  A vector that is NULL,
    empty or zero, holds a NULL or a non-finite number, or has no label links
    with nothing.  Rows that repeat a whole vector and its id count once; a
    repeated ``vec_id`` gives one row.
    """
    source = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                            F.col("embedding").cast("array<double>"))
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    usable = source.where("vec_id is not null and label is not null").where(finite).where(
        "exists(embedding, x -> x != 0)")
    # Equal vectors are one class, known by two hashes; its members stay rows of their own.
    same = ["label", "class_a", "class_b"]
    heads = usable.distinct().groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    hashes = {"class_a": F.xxhash64("embedding"), "class_b": F.xxhash64(F.lit(1), "embedding")}
    heads = stored(heads.withColumns(hashes), "vectors")
    members = stored(usable.withColumns(hashes).select("vec_id", *same).distinct(), "members")
    filed = heads.select("vec_id", "label", "embedding").mapInArrow(_file, "vec_id long, cell long")
    near = in_block_pairs(filed, "cell", "vec_id", BLOCK).join(heads.select("vec_id", "embedding"), "vec_id")
    groups = connected_components(compare_groups(near, "cell", _meet(threshold), "u long, v long"))
    groups = groups.withColumnRenamed("vertex", "vec_id")
    tied = in_block_pairs(heads.join(groups, "vec_id"), "component", "vec_id", BLOCK)
    counts = compare_groups(tied, "component", _count(threshold), "vec_id long, n_links long")
    found = heads.select("vec_id", "copies", *same).join(groups, "vec_id", "left").join(
        counts.groupBy("vec_id").agg(F.sum("n_links").alias("others")), "vec_id", "left")
    # Both sides are stored, so Spark can split a class that holds many of the rows.
    found = stored(found.withColumnRenamed("vec_id", "first"), "classes")
    members = members.join(found, same).select(
        "vec_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    members = members.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    every = source.select("vec_id").where("vec_id is not null").distinct().join(members, "vec_id", "left")
    every = every.unionByName(source.select("vec_id").where("vec_id is null"), allowMissingColumns=True)
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
