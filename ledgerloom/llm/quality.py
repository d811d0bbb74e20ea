"""Judge documents by their text and by the record of the site they come from.

A classifier turns a text's shape into the chance that it is good.  Averaged
over all documents of a site, and of each section of it, these chances give
the site's record.  Sparse records are shrunk: a section's towards its site's
and a site's towards the corpus's, by as much as the spread between sites
warrants (empirical Bayes).  The record then shifts each text's own odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.samples import labelled_sample
from ledgerloom.llm.storage import stored, wider
from ledgerloom.llm.text_blocks import TextBlock, text_blocks, words

FEATURES = ["capitals", "symbols", "repeats", "distinct", "word_length", "length"]
#: The most labelled documents the classifier is fitted on.
SAMPLE_ROWS = 10_000


def text_shape(block: TextBlock) -> np.ndarray:
    """A row of ``FEATURES`` per text.

    Shares of capitals among ASCII letters, of symbols among bytes, of words
    that repeat the one before, and of distinct words; mean word length, and
    the logarithm of the number of words.
    """
    data, bounds = block.data, block.bounds
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])
    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, space = (data >= 48) & (data <= 57), data <= 32
    plain = upper | lower | digit | space | (data >= 128) | np.isin(data, np.frombuffer(b".,;:'\"()-?", np.uint8))
    found = words(block)
    n = np.diff(found.bounds)
    text = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(text))
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((found.hashes, text))
    first = np.ones(len(text))
    first[1:] = (np.diff(found.hashes[order]) != 0) | (np.diff(text[order]) != 0)
    by_text = lambda values: np.bincount(text, values, minlength=len(n))
    some, size = np.maximum(n, 1), np.maximum(np.diff(bounds), 1)
    return np.stack([total(upper) / np.maximum(total(upper | lower), 1), total(~plain) / size, by_text(again) / some,
                     np.bincount(text[order], first, minlength=len(n)) / some,
                     by_text(found.ends - found.starts) / some, np.log1p(n)], 1)


class ShapeModel(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.spread, -8, 8)
        return 1 / (1 + np.exp(-np.clip(scaled @ self.weights[:-1] + self.weights[-1], -12, 12)))


def fit_shape(rows: np.ndarray, labels: np.ndarray, decay: float = 1.0) -> ShapeModel:
    """Logistic regression by Newton's method."""
    centre, spread = rows.mean(0), np.maximum(rows.std(0), 1e-6)
    x = np.concatenate([np.clip((rows - centre) / spread, -8, 8), np.ones((len(rows), 1))], 1)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -12, 12)))
        slope = x.T @ (chance - labels) + decay * weights
        bend = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + decay * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return ShapeModel(centre, spread, weights)


def fit_quality(docs: DataFrame, labels: DataFrame, *, max_rows: int = SAMPLE_ROWS) -> ShapeModel:
    """Fit on ``labels`` (``doc_id``, ``label`` 1 for good) of ``max_rows`` documents at most.

    Without labels of both kinds every text counts as good.
    """
    names = [*FEATURES, "label"]

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = text_shape(block)
                label = batch.column("label").slice(block.first, len(rows))
                yield pa.record_batch([*rows.T, label], names)

    sample = labelled_sample(docs, labels, max_rows).selectExpr("text", "cast(label as double) label")
    table = sample.mapInArrow(shapes, ", ".join(f"{n} double" for n in names)).toArrow().sort_by(
        [(n, "ascending") for n in names])
    rows = np.stack([c.to_numpy() for c in table.columns], 1)
    if len(np.unique(rows[:, -1])) < 2:
        return ShapeModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.array([0.0] * len(FEATURES) + [12.0]))
    return fit_shape(rows[:, :-1], rows[:, -1])


def _log_odds(chance: Column) -> Column:
    bounded = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(bounded / (1 - bounded))


def _record(level: DataFrame, keys: list[str], name: str, prior: Column) -> DataFrame:
    """Shrink each group's mean chance towards ``prior`` and name it ``name``.

    The strength of the prior, in documents, is the spread within groups over
    the spread between them beyond what chance explains.
    """
    mean = F.col("good") / F.col("n")
    within = F.sum(F.col("squares") - F.col("good") * mean) / F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    between = F.sum(F.col("n") * F.pow(mean - prior, 2)) / F.sum("n") - within * F.count("n") / F.sum("n")
    strength = level.agg((within / F.greatest(between, F.lit(1e-6))).alias("strength"))
    bounded = F.least(F.greatest(F.col("strength"), F.lit(1.0)), F.lit(1e6))
    shrunk = (F.col("good") + bounded * prior) / (F.col("n") + bounded)
    return level.join(F.broadcast(strength)).select(*keys, shrunk.alias(name))


def judge_quality(docs: DataFrame, model: ShapeModel, *, site: str = "source", section: str = "lang",
                  least: float = 0.5) -> DataFrame:
    """``docs`` with ``text_quality``, ``site_quality``, ``quality_score`` (0 to 1) and ``good``.

    ``site`` names the column of the host and ``section`` that of the path
    below it; NULLs in either form a group of their own.  ``good`` is whether the
    score is ``least`` or more.  NULL and empty texts are scored like any other,
    by having no words.
    """
    added = ["text_quality", "site_quality", "quality_score", "good"]
    if clash := set(added) & set(docs.columns):
        raise ValueError(f"docs already has columns {sorted(clash)}")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [shared.value.chances(text_shape(b)) for b in text_blocks(batch.column("text"))]
            yield pa.record_batch([*batch.columns, np.concatenate([*chances, np.zeros(0)])],
                                  [*batch.schema.names, "text_quality"])

    def record_of(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_site", "_section").agg(
            F.count("text_quality").alias("n"), F.sum("text_quality").alias("good"),
            F.sum(F.pow("text_quality", F.lit(2))).alias("squares"))

    keyed = lambda rows: rows.withColumns({"_site": F.col(site).cast("string"), "_section": F.col(section).cast("string")})
    judged = docs.mapInArrow(judge, wider(docs, "text_quality double"))
    narrow = keyed(docs).select("text", "_site", "_section")
    sections = stored(record_of(narrow.mapInArrow(judge, wider(narrow, "text_quality double"))), "site_records")
    corpus = sections.agg((F.sum("good") / F.sum("n")).alias("corpus"))
    sites = sections.groupBy("_site").agg(*(F.sum(c).alias(c) for c in ("n", "good", "squares")))
    sites = sites.join(F.broadcast(corpus))
    sites = _record(sites, ["_site", "corpus"], "site", F.col("corpus"))
    same_site = sections["_site"].eqNullSafe(sites["_site"])
    records = _record(sections.join(sites, same_site).drop(sites["_site"]), ["_site", "_section", "corpus"],
                      "site_quality", F.col("site"))
    records = stored(
        records.select(F.col("_site").alias("_s"), F.col("_section").alias("_p"),
                       F.col("corpus").alias("_corpus"), "site_quality"), "records")
    match = F.col("_site").eqNullSafe(F.col("_s")) & F.col("_section").eqNullSafe(F.col("_p"))
    odds = _log_odds(F.col("text_quality")) + _log_odds(F.col("site_quality")) - _log_odds(F.col("_corpus"))
    score = 1 / (1 + F.exp(-odds))
    return keyed(judged).join(records, match, "left").withColumn("quality_score", score).withColumn(
        "good", F.col("quality_score") >= least).select(*docs.columns, *added)
