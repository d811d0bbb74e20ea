"""Compare all members of a group with each other, in blocks of bounded size.

A group of ``m`` members is cut into ``ceil(m / block)`` blocks and one task
unit gets each pair of blocks, so a group that holds a third of all rows is
spread over many tasks and no pair is left out.  Pairs are counted where they
are compared; they never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Rows of groups of two or more, with ``_left``, ``_right`` and ``_block`` added.

    Each row goes to every pair (``_left`` <= ``_right``) that contains its own ``_block``.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block).cast("int")
    return (rows.join(sizes, group)
            .withColumn("_block", F.pmod(F.xxhash64(member), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("_left", F.least("_block", "_other"))
            .withColumn("_right", F.greatest("_block", "_other"))
            .drop("_size", "_other"))


def compare_groups(rows: DataFrame, group: str, compare: Callable[[pa.Table], Iterator[pa.RecordBatch]],
                   schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each (group, ``_left``, ``_right``).

    Unlike a grouped map it is called within one pass over a partition, so
    millions of small groups cost little.
    """
    keys = [group, "_left", "_right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not len(batch):
                continue
            values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            changes = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
            cuts = [0, *changes.tolist(), len(batch)]
            for begin, end in zip(cuts, cuts[1:]):
                key = tuple(v[begin] for v in values)
                if held and key != last:
                    yield from compare(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(begin, end - begin))
                last = key
        if held:
            yield from compare(pa.Table.from_batches(held))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For vertices 0..n-1, the smallest vertex that edges ``left[i]-right[i]`` connect each with."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
