"""Score texts for toxicity with a factorization machine over hashed terms.

A term is the hash of a lower-case word, present or not.  Besides a weight,
each term has a short vector, and the product of two terms' vectors weighs
the pair: an insult next to the mention of a group can count for more than
both alone.  Only terms that lean clearly towards one label, by themselves or
together with another term, take part, since a model of all would learn the
sample's rare words by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.samples import labelled_sample
from ledgerloom.llm.storage import wider
from ledgerloom.llm.text_blocks import TextBlock, text_blocks, words

TERM_BITS = 31
#: The most labelled documents a model is fitted on.
SAMPLE_ROWS = 16_000
LEAST_DOCUMENTS = 4
#: Standard errors by which a term's share of toxic documents must differ from the sample's.
LEAST_LEANING = 4.0
#: The same for two terms together, against the share of either alone; higher, as there are many pairs.
LEAST_PAIR_LEANING = 7.0
#: Pairs are judged of terms in this share of the documents; rarer ones hardly meet by chance.
COMMON_SHARE = 0.02


class TermModel(NamedTuple):
    """A bias and, for each of the sorted ``terms``, a weight and a row of ``factors``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The chance of toxicity of each text; ``places[bounds[i]:bounds[i + 1]]`` are text ``i``'s terms."""
        raw, _ = self._raw(places, bounds)
        return 1 / (1 + np.exp(-raw))

    def _raw(self, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        factors = self.factors[places]
        sums = _sums(factors, bounds)
        pairs = (np.square(sums) - _sums(np.square(factors), bounds)).sum(1) / 2
        return np.clip(self.bias + _sums(self.weights[places], bounds) + pairs, -30, 30), sums


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)])
    return total[bounds[1:]] - total[bounds[:-1]]


def distinct_terms(block: TextBlock, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms and their bounds; with ``known``, the places of those among it."""
    found = words(block)
    terms = (found.hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(found.bounds))
    if known is not None:
        places = np.searchsorted(known, terms)
        some = np.append(known, -1)[places] == terms
        terms, text = places[some], text[some]
    both = np.unique(text << TERM_BITS | terms)
    bounds = np.searchsorted(both, np.arange(len(block.bounds)) << TERM_BITS)
    return both & ((1 << TERM_BITS) - 1), bounds


def _leaning(toxic: np.ndarray, counts: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """Standard errors between toxic documents and what ``share`` of ``counts`` would be."""
    return np.abs(toxic - share * counts) / np.sqrt(share * (1 - share) * counts + 1e-9)


def pair_terms(place: np.ndarray, bounds: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Marks terms that lean towards a label when another one is there, beyond what that one tells alone."""
    common = np.flatnonzero(counts >= max(COMMON_SHARE * len(labels), LEAST_DOCUMENTS))
    column = np.full(len(counts), -1)
    column[common] = np.arange(len(common))
    both, toxic = (np.zeros((len(common), len(common)), np.float32) for _ in range(2))
    for at in range(0, len(labels), 1000):
        rows = np.diff(bounds[at:at + 1001])
        held = column[place[bounds[at]:bounds[at] + rows.sum()]]
        present = np.zeros((len(rows), len(common)), np.float32)
        present[np.repeat(np.arange(len(rows)), rows)[held >= 0], held[held >= 0]] = 1
        both += present.T @ present
        marked = present[labels[at:at + 1000] > 0]
        toxic += marked.T @ marked
    share = np.clip(toxic.diagonal() / np.maximum(both.diagonal(), 1), 1e-3, 1 - 1e-3)
    leaning = _leaning(toxic, both, share[:, None])
    found = np.minimum(leaning, leaning.T)
    np.fill_diagonal(found, 0)
    marks = np.zeros(len(counts), bool)
    marks[common] = found.max(1, initial=0) >= LEAST_PAIR_LEANING
    return marks


def fit(terms: list[np.ndarray], labels: np.ndarray, *, size: int = 4, rounds: int = 12, batch: int = 64,
        rate: float = 0.1, decay: float = 1e-4) -> TermModel:
    """Fit by stochastic gradient descent with a step size per weight."""
    rng = np.random.default_rng(3)
    share = np.clip(labels.mean() if len(labels) else 0, 1e-3, 1 - 1e-3)
    lengths = [len(t) for t in terms]
    names, place = np.unique(np.concatenate([*terms, np.zeros(0, np.int64)]), return_inverse=True)
    counts = np.bincount(place, minlength=len(names))
    toxic = np.bincount(place, np.repeat(labels, lengths), minlength=len(names))
    known = (counts >= LEAST_DOCUMENTS) & (_leaning(toxic, counts, share) >= LEAST_LEANING)
    known |= pair_terms(place, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), labels, counts)
    new_place = np.cumsum(known) - 1
    terms = [new_place[p[known[p]]] for p in np.split(place, np.cumsum(lengths)[:-1])] if lengths else []
    model = TermModel(names[known], float(np.log(share / (1 - share))), np.zeros(known.sum()),
                      rng.normal(0, 0.01, (known.sum(), size)))
    seen_w, seen_f = np.full(len(model.terms), 1e-6), np.full((len(model.terms), size), 1e-6)
    for _ in range(rounds):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            lengths = np.array([len(terms[r]) for r in rows])
            flat = np.concatenate([terms[r] for r in rows])
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            raw, sums = model._raw(flat, bounds)
            slope = np.repeat((1 / (1 + np.exp(-raw)) - labels[rows]), lengths)
            if not len(flat):
                continue
            ids, place = np.unique(flat, return_inverse=True)
            by_weight = np.bincount(place, slope) + decay * model.weights[ids]
            rest = slope[:, None] * (np.repeat(sums, lengths, axis=0) - model.factors[flat])
            by_factor = np.stack([np.bincount(place, c) for c in rest.T], 1) + decay * model.factors[ids]
            seen_w[ids] += np.square(by_weight)
            seen_f[ids] += np.square(by_factor)
            model.weights[ids] -= rate * by_weight / np.sqrt(seen_w[ids])
            model.factors[ids] -= rate / 10 * by_factor / np.sqrt(seen_f[ids])
    return model


def _terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            terms, bounds = distinct_terms(block)
            held = [terms[b:e].astype("<i4").tobytes() for b, e in zip(bounds, bounds[1:])]
            yield pa.record_batch([pa.array(held, pa.binary()), batch.column("label").slice(block.first, len(held))],
                                  ["terms", "label"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = SAMPLE_ROWS) -> TermModel:
    """A model of ``labels`` (``doc_id``, ``label`` 0 or 1), fitted on ``max_rows`` documents at most.

    Without labelled documents every text gets the same low score.
    """
    sample = labelled_sample(docs, labels, max_rows).selectExpr("text", "cast(label as int) label")
    rows = sample.mapInArrow(_terms_of, "terms binary, label int").toArrow().sort_by("terms")
    return fit([np.frombuffer(t, "<i4").astype(np.int64) for t in rows["terms"].to_pylist()],
               rows["label"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: TermModel) -> DataFrame:
    """``docs`` with the column ``score``, from 0 to 1; NULL and empty texts get the base rate."""
    if "score" in docs.columns:
        raise ValueError("docs already has a column score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [model.scores(*distinct_terms(b, model.terms)) for b in text_blocks(batch.column("text"))]
            yield pa.record_batch([*batch.columns, np.concatenate([*scores, np.zeros(0)])],
                                  [*batch.schema.names, "score"])

    return docs.mapInArrow(run, wider(docs, "score double"))
