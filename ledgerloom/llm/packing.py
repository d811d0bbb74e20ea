"""Pack tokenised documents into fixed-length training sequences of balanced cost.

The cost of a piece is what its tokens cost a transformer: a part linear in
its length and, for attention within the piece, a quadratic one.  Pieces go,
longest first, to the cheapest sequence that has room.

Packing happens where the documents are read: a task packs blocks of a few
million tokens, so nothing is shuffled and memory is bounded.  Sequences
hold ``max_tokens`` tokens; what a block has left over goes to shorter
sequences whose lengths are powers of two, so none needs padding.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")

CACHED_WORDS = 400_000
#: Python's str.split() parts texts at these characters, the tokenizer doesn't.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
#: Below this, letters are in composed form and each has one lower-case letter.
_PLAIN_BELOW = "\u0130"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder(dict):
    """Token ids of texts, as little-endian 32-bit values.

    The tokenizer never merges across white space or between letters and
    punctuation, so each distinct word is encoded once and then looked up.
    Plain words go straight to the tokenizer's model; anything else takes its
    full path of normalising and splitting.
    """

    letters = _byte_letters()

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word[:-1] if word[-1] in ".," else word
        if core.isalpha() and max(core) < _PLAIN_BELOW:
            if core is not word:
                ids = self[core] + self[word[-1]]
            elif not word.islower():
                ids = self[word.lower()]
            else:
                symbols = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                ids = array("I", [token.id for token in self.model.tokenize(symbols)]).tobytes()
        else:
            ids = self.encode(word)
        if len(word) < 40:
            self[word] = ids
        return ids

    def document(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(c in text for c in _NOT_SPACE):
            return self.encode(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def attention_cost(lengths: np.ndarray, hidden_size: int) -> np.ndarray:
    """Relative cost of pieces: linear layers plus attention, in tokens of linear work."""
    return lengths + np.square(lengths, dtype=float) / (6 * hidden_size)


def balanced_sequences(lengths: np.ndarray, max_tokens: int, hidden_size: int) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that place every token once.

    ``lengths`` are the documents' token counts.  Documents over ``max_tokens``
    give full sequences first.  A document is cut only where no sequence has
    room for what is left of it.
    """
    whole, rest = np.divmod(np.asarray(lengths, np.int64), max_tokens)
    docs = np.repeat(np.arange(len(whole)), whole)
    part = np.arange(len(docs)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [(d, p * max_tokens, max_tokens, s, 0) for s, (d, p) in enumerate(zip(docs, part))]
    full, left = divmod(int(rest.sum()), max_tokens)
    shorter = [1 << b for b in range(left.bit_length()) if left >> b & 1]
    capacity = np.array([max_tokens] * full + shorter[::-1], np.int64)
    room, cost = capacity.copy(), np.zeros(len(capacity))
    for d in np.argsort(-rest, kind="stable"):
        start, length = int(whole[d]) * max_tokens, int(rest[d])
        while length:
            fits = room >= length
            s = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            taken = min(length, int(room[s]))
            pieces.append((d, start, taken, len(docs) + s, int(capacity[s] - room[s])))
            room[s] -= taken
            cost[s] += attention_cost(np.int64(taken), hidden_size)
            start, length = start + taken, length - taken
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, *, end_id: int = 2, max_tokens: int = 4096,
                   hidden_size: int = 1024, block_tokens: int = 1 << 22) -> DataFrame:
    """One row per piece of a document placed in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's ids are those of the tokenizer followed by ``end_id``; NULL and
    empty texts have only that one.  Repeated rows are packed as often as they
    occur, a NULL ``doc_id`` stays NULL, and an empty table gives no rows.
    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit values.
    """
    if max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def placed(ids: list[bytes], names: list[int | None], first_sequence: int) -> pa.RecordBatch:
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        rows = balanced_sequences(lengths, max_tokens, hidden_size)
        sums = [zlib.crc32(ids[d][4 * start:4 * (start + n)]) for d, start, n, _, _ in rows.tolist()]
        columns = [pa.array([names[d] for d in rows[:, 0]], pa.int64()), rows[:, 1], rows[:, 2], sums,
                   lengths[rows[:, 0]], first_sequence + rows[:, 3], rows[:, 4]]
        names_out = [c.split()[0] for c in PIECES.split(", ")]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names_out)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 36
        ids, names, tokens = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids.append(encoder.document(text) + end)
                    names.append(name)
                    tokens += len(ids[-1]) // 4
                    if tokens >= block_tokens:
                        out = placed(ids, names, sequence)
                        sequence = pc.max(out.column("sequence_id")).as_py() + 1
                        yield out
                        ids, names, tokens = [], [], 0
        if ids:
            yield placed(ids, names, sequence)

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(pack, PIECES)


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary) -> Encoder:
    """The worker's encoder of a broadcast tokenizer, kept from task to task."""
    key = hash(vocabulary.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary.value)
    return _encoders[key]
