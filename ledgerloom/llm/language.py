"""Tell the language of texts in two steps: its family first, then the language.

Linear support vector machines over the shares of hashed three-byte strings
do both.  One machine per family tells it from the others.  Within a family
one machine per pair of languages decides between the two, which keeps
closely related ones apart, and the language that wins most pairs is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.storage import stored, wider
from ledgerloom.llm.text_blocks import TextBlock, text_blocks

#: Languages of a family; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "it", "pt", "ca", "gl", "oc", "ro"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
}
UNKNOWN = "und"
BUCKETS = 4096
#: Texts whose counts are held at a time.
BLOCK_TEXTS = 500
#: The most labelled documents the machines are fitted on, and the most of one language.
SAMPLE_ROWS = 6000
LANGUAGE_ROWS = 1000


def gram_shares(block: TextBlock) -> np.ndarray:
    """A row per text: the share of its three-byte strings in each bucket, letters in lower case."""
    data = block.data.astype(np.uint32)
    data += 32 * ((data >= 65) & (data <= 90)).astype(np.uint32)
    data = np.concatenate([data, np.full(2, 32, np.uint32)])
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    code = (code * np.uint32(2654435761)) >> np.uint32(20)
    sizes = np.diff(block.bounds)
    text = np.repeat(np.arange(len(sizes)) * BUCKETS, sizes)
    counts = np.bincount(text + code, minlength=len(sizes) * BUCKETS).reshape(len(sizes), BUCKETS)
    rows = np.sqrt(counts.astype(np.float32))
    return rows / np.maximum(np.sqrt(sizes)[:, None], 1).astype(np.float32)


def fit_machine(rows: np.ndarray, positive: np.ndarray, *, decay: float = 1e-4, rounds: int = 12) -> np.ndarray:
    """Weights and, last, the bias of a linear support vector machine, averaged over its steps."""
    rng = np.random.default_rng(7)
    sign = np.where(positive, 1.0, -1.0)
    balance = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9))
    weights, total, step = np.zeros(rows.shape[1] + 1), np.zeros(rows.shape[1] + 1), 0
    for done in range(rounds):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 32):
            some = order[at:at + 32]
            step += 1
            rate = 1 / (decay * (step + 1000))
            wrong = some[sign[some] * (rows[some] @ weights[:-1] + weights[-1]) < 1]
            weights[:-1] *= 1 - rate * decay
            push = sign[wrong] * balance[wrong] * rate / len(some)
            weights[:-1] += push @ rows[wrong]
            weights[-1] += push.sum() / 10
            if done >= rounds // 2:
                total += weights
    return total / max(np.abs(total[:-1]).max(), 1e-9) if not total.any() else total / (step - step // 2)


class LanguageModel(NamedTuple):
    """Machines as columns: first one per family, then one per pair of a family's languages."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    machines: np.ndarray

    def predict(self, rows: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Each row's language and a score from 0 to 1 that falls as a decision gets close."""
        margins = rows @ self.machines[:-1] + self.machines[-1]
        chance = 1 / (1 + np.exp(-4 * np.clip(margins, -8, 8)))
        family = margins[:, :len(self.families)].argmax(1)
        score = chance[np.arange(len(rows)), family] if len(self.families) > 1 else np.ones(len(rows))
        out = np.full(len(rows), "", object)
        for f, languages in enumerate(self.families):
            mine = np.flatnonzero(family == f)
            votes = np.zeros((len(mine), len(languages)))
            for k, (a, b) in enumerate(self.pairs, len(self.families)):
                if a in languages:
                    # A vote counts one; its certainty only settles ties.
                    won = (margins[mine, k] > 0) + 0.01 * chance[mine, k]
                    votes[:, languages.index(a)] += won
                    votes[:, languages.index(b)] += 1.01 - won
            best = votes.argmax(1)
            out[mine] = np.array(languages, object)[best]
            if len(languages) > 1:
                score[mine] *= votes[np.arange(len(mine)), best] / (1.01 * (len(languages) - 1))
        return out.tolist(), np.clip(score, 0, 1)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), block_texts=BLOCK_TEXTS):
            rows = [r.astype("<f4").tobytes() for r in gram_shares(block)]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column("lang").slice(block.first, len(rows))],
                                  ["grams", "lang"])


def fit_languages(docs: DataFrame, *, families: dict[str, list[str]] | None = None,
                  max_rows: int = SAMPLE_ROWS, language_rows: int = LANGUAGE_ROWS) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of at most ``language_rows`` documents a language.

    ``max_rows`` bounds the sample as a whole; documents are taken by the hash of their text.
    Only about twice as many hashes as a language needs are ever ranked, however many texts it has.
    """
    usable = docs.where("lang is not null and text is not null").where(F.col("text").rlike(r"\p{L}"))
    keys = usable.select("lang", F.xxhash64("text").alias("key"))
    texts = keys.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    # Hashes are spread evenly, so the lowest share of their range holds that share of the texts.
    share = (F.col("key") / 2.0 ** 64 + 0.5) * F.col("texts")
    keys = keys.join(stored(texts, "languages"), "lang").where(
        share <= 2 * language_rows + 100).select("lang", "key").distinct()
    ranked = keys.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
    chosen = ranked.where(F.col("place") <= language_rows).orderBy("place", "lang").limit(max_rows)
    sample = usable.select("text", "lang", F.xxhash64("text").alias("key")).join(
        F.broadcast(chosen.select("lang", "key")), ["lang", "key"]).dropDuplicates(["lang", "key"])
    table = sample.select("text", "lang").mapInArrow(_examples, "grams binary, lang string").toArrow().sort_by("grams")
    rows = np.frombuffer(b"".join(table["grams"].to_pylist()), "<f4").reshape(-1, BUCKETS)
    lang = np.array(table["lang"].to_pylist(), object)
    known = FAMILIES if families is None else families
    family_of = {code: name for name, codes in known.items() for code in codes}
    grouped: dict[str, list[str]] = {}
    for code in sorted(set(lang.tolist())):
        grouped.setdefault(family_of.get(code, f"={code}"), []).append(code)
    members = [grouped[name] for name in sorted(grouped)]
    pairs = [pair for languages in members for pair in combinations(languages, 2)]
    machines = [fit_machine(rows, np.isin(lang, languages)) for languages in members]
    for a, b in pairs:
        either = np.isin(lang, [a, b])
        machines.append(fit_machine(rows[either], lang[either] == a))
    return LanguageModel(members, pairs, np.array(machines).T if machines else np.zeros((BUCKETS + 1, 0)))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    A text that is NULL or has no letter gets ``und`` with score 0, as does
    every text if the model saw no language.
    """
    if clash := {"lang_pred", "score"} & set(docs.columns):
        raise ValueError(f"docs already has columns {sorted(clash)}")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            langs, scores = [], []
            for block in text_blocks(batch.column("text"), block_texts=BLOCK_TEXTS):
                n = len(block.bounds) - 1
                some = model.predict(gram_shares(block)) if model.families else ([UNKNOWN] * n, np.zeros(n))
                langs += some[0]
                scores.append(some[1])
            yield pa.record_batch([*batch.columns, pa.array(langs, pa.string()), np.concatenate([*scores, np.zeros(0)])],
                                  [*batch.schema.names, "lang_pred", "score"])

    guessed = docs.mapInArrow(run, wider(docs, "lang_pred string, score double"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return guessed.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                                "score": F.when(lettered, F.col("score")).otherwise(0.0)})
