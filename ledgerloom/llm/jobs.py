"""The operators over the tables of a data folder, as functions of (spark, folder).

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding,
label) are read as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.contamination import find_contamination
from ledgerloom.llm.embeddings import near_duplicate_vectors
from ledgerloom.llm.language import fit_languages, predict_language
from ledgerloom.llm.licenses import known_digests, scan_licenses
from ledgerloom.llm.near_duplicates import near_duplicates
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import fit_quality, judge_quality
from ledgerloom.llm.repeated_spans import remove_repeated_spans
from ledgerloom.llm.samples import id_fold
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity
from ledgerloom.sources.tables import read_table

#: From this score on a text counts as toxic.
TOXIC_FROM = 0.3
#: Tokens that a model reads at once.
TOKEN_LIMIT = 2048


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents placed in training sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are known licence texts, and licence notices on their lines."""
    return scan_licenses(read_table(spark, folder, "documents"), known_digests(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document; labels of one fold in four are never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_fold(F.col("doc_id"), 4) == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans of each document that earlier documents already hold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; one fold in five is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document by its text and its source's record."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return judge_quality(docs, fit_quality(docs, labels)).drop("text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each embedding and its number of links."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of each document, whether they exceed the limit, and how many characters fit it."""
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_file(), budget=TOKEN_LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                          "fits_chars")
