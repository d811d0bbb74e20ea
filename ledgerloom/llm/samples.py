"""Bounded samples of labelled texts to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(doc_id: Column, folds: int) -> Column:
    """A fold number from the CRC-32 of the id written as text; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(``text``, ``label``) of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``.  The rows are those whose ids hash
    lowest, so the choice doesn't depend on how the tables are laid out.  They
    are at most ``max_rows`` pairs of numbers, so they go to the texts by broadcast.
    """
    chosen = (labels.where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.where("text is not null").select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label")
