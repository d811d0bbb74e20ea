"""Remove byte spans that earlier documents already hold, by a sparse suffix array.

A byte goes when a string of ``SPAN`` bytes that covers it also starts in a
document with a smaller ``doc_id``.  Sorting every suffix of a corpus moves
it many times over, so only some suffixes take part:

1. *Landmarks.*  In each window of ``SPAN`` bytes the leading gram with the
   smallest hash is a landmark.  Equal windows have equal landmarks, so a
   window can repeat only if its landmark does.  Landmark hashes are
   shuffled once, packed, to find those that several documents share.
2. *Suffixes.*  Shared landmarks only are looked at again in their text.  The
   suffixes there, with what precedes them, are range-partitioned by their
   leading bytes at splitters sampled from the corpus.  Equal leading bytes
   never straddle two ranges, so no match crosses a boundary.
3. *Ranges.*  Each range sorts its suffixes by multikey quicksort, takes the
   smallest document of each run of equal ones, and compares the windows of
   the rest.

Both shuffles are combined beforehand.  What a block of texts can settle by
itself, it does: a landmark that two of its documents have is shared, and of
equal surroundings all but the smallest document's repeat.  A passage that
many documents hold thus reaches its partition a few times a block, not once
a document.

Texts that are whole copies of an earlier one are found by their digest
beforehand and take no part in this, so large groups of copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored, wider
from ledgerloom.llm.text_blocks import mix, span_hashes, text_blocks

SPAN = 50
GRAM = 16
#: Positions of the gram within a window.
REACH = SPAN - GRAM + 1
BEFORE = REACH - 1
CONTEXT = BEFORE + SPAN
#: Bytes of text per partition; shuffles get as many partitions as the corpus needs.
PARTITION_BYTES = 8 << 20
#: Bytes of a landmark's hash that are shuffled.  A collision only sends a suffix in vain.
HASH_BYTES = 6
#: Landmarks of a text, and surroundings in a range, that are unfolded at once.
SLICE = 20_000
#: Surroundings whose windows are hashed at once, which takes some 30 bytes for each of theirs.
HASHED = 4_000
#: A surrounding as it is sorted: the suffix, what precedes it, and the farthest and nearest window.
_KEY = CONTEXT + 4
_CODEC = pa.Codec("zstd", compression_level=6)

_LANDMARKS = "part int, size int, grams binary, docs binary, versions binary, starts binary"
_SHARED = "_doc long, _version int, _start int"
_SUFFIXES = "part int, size int, docs binary, versions binary, starts binary, ends binary, contexts binary"
_RUNS = "_doc long, _version int, _first int, _last int"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A non-zero hash of the ``GRAM`` bytes at each position that has as many."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,)).copy()
    hashes = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += eight[8:]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes | np.uint64(1)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (a minimum or maximum) of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def window_minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest gram hash of each window that lies in one text, 0 for others."""
    if len(hashes) < REACH:
        return np.zeros(0, np.uint64)
    minima = sliding(np.minimum, hashes, REACH)
    for end in bounds[1:-1].tolist():
        minima[max(0, end - SPAN + 1):end] = 0
    return minima


def landmarks(hashes: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Positions whose gram is the smallest of some window."""
    if not len(minima):
        return np.zeros(0, np.int64)
    edge = np.zeros(REACH - 1, np.uint64)
    return np.flatnonzero(hashes == sliding(np.maximum, np.concatenate([edge, minima, edge]), REACH))


def multikey_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows by their columns in turn; only rows still tied are sorted again.

    Returns the order and, for each sorted row, the number of its run of equal rows.
    """
    order = np.argsort(keys[:, 0], kind="stable")
    run = np.cumsum(np.diff(keys[order, 0], prepend=keys[order[:1], 0]) != 0)
    for column in keys.T[1:]:
        size = np.bincount(run)
        tied = np.flatnonzero(size[run] > 1)
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((column[order[tied]], run[tied]))]
        new = np.zeros(len(order), bool)
        new[1:] = run[1:] != run[:-1]
        later = tied[1:][np.diff(tied) == 1]
        new[later] |= column[order[later]] != column[order[later - 1]]
        run = np.cumsum(new)
    return order, run


def _packed(part: np.ndarray, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per partition number, each holding its entries of every column, compressed."""
    order = np.argsort(part, kind="stable")
    numbers, firsts = np.unique(part[order], return_index=True)
    rows = [[_CODEC.compress(c[piece].tobytes(), asbytes=True) for piece in np.split(order, firsts[1:])]
            for c in columns]
    sizes = np.diff(firsts, append=len(order))
    return pa.record_batch([pa.array(numbers, pa.int32()), pa.array(sizes, pa.int32()),
                            *(pa.array(r, pa.binary()) for r in rows)], names)


def _unpacked(batches: Iterator[pa.RecordBatch], kinds: list[str], widths: list[int]) -> list[np.ndarray]:
    pieces: list[list[bytes]] = [[] for _ in kinds]
    for batch in batches:
        sizes = batch.column(1).to_pylist()
        for k, column in enumerate(batch.columns[2:]):
            pieces[k] += [_CODEC.decompress(value, n * widths[k], asbytes=True)
                          for value, n in zip(column.to_pylist(), sizes)]
    return [np.frombuffer(b"".join(p), kind) for p, kind in zip(pieces, kinds)]


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _find_landmarks(parts: int):
    """Map each text to its landmarks, packed by partitions of their hashes.

    A gram that a text repeats is named once; its other places are found again in the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts = [], 0, 0
        for batch in batches:
            docs, versions = (batch.column(i).to_numpy() for i in (0, 1))
            for first, data, bounds in text_blocks(batch.column(2)):
                hashes = gram_hashes(data)
                starts = landmarks(hashes, window_minima(hashes, bounds))
                text = np.searchsorted(bounds, starts, "right") - 1
                grams = hashes[starts]
                new = np.ones(len(starts), bool)
                new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
                starts, text, grams = starts[new], text[new], grams[new]
                rows = first + text
                held.append((grams, texts + text, docs[rows], versions[rows], (starts - bounds[text]).astype("<i4")))
                size += len(rows)
                texts += len(bounds)
            if size > 400_000:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)

    def pack(held: list) -> pa.RecordBatch:
        grams, texts, docs, versions, starts = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order = np.argsort(grams, kind="stable")
        repeated = np.zeros(len(order), bool)
        repeated[1:] = (np.diff(grams[order]) == 0) & (np.diff(texts[order]) == 0)
        order = order[~repeated]
        grams, docs, versions, starts = (x[order] for x in (grams, docs, versions, starts))
        part = (mix(settled(grams, docs)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        short = grams.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
        return _packed(part, [short, docs, versions, starts], _names(_LANDMARKS))

    def settled(grams: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """What to partition by; landmarks known as shared get hash 0 and are spread by document.

        The smallest and the largest document of a gram keep it, to tell other blocks.
        """
        heads = np.flatnonzero(np.diff(grams, prepend=~grams[:1]) != 0)
        run = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(grams)))
        least, most = (f.reduceat(docs, heads)[run] for f in (np.minimum, np.maximum))
        known = least < most
        for end in (least, most):
            at = np.flatnonzero(docs == end)
            known[at[np.diff(run[at], prepend=-1) != 0]] = False
        keys = np.where(known, docs.view(np.uint64), grams)
        grams[known] = 0
        return keys

    return run


def _find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Landmarks that occur in several documents; those of hash 0 are known to."""
    short, docs, versions, starts = _unpacked(batches, ["u1", "<i8", "<i4", "<i4"], [HASH_BYTES, 8, 4, 4])
    if not len(docs):
        return
    grams = np.pad(short.reshape(-1, HASH_BYTES), ((0, 0), (0, 8 - HASH_BYTES))).view("<u8").ravel()
    order = np.argsort(grams, kind="stable")
    new = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]) != 0)
    sizes = np.diff(new, append=len(order))
    least, most = (np.repeat(f.reduceat(docs[order], new), sizes) for f in (np.minimum, np.maximum))
    kept = np.sort(order[(least < most) | (grams[order] == 0)])
    yield pa.record_batch([docs[kept], versions[kept], starts[kept]], _names(_SHARED))


def _find_suffixes(splitters: np.ndarray):
    """The surroundings of shared landmarks, packed by range of their leading bytes.

    Equal surroundings at most ``SPAN`` bytes apart are one entry from the first
    place to the last, since spans that start there leave no gap.  Rows without
    ``contexts`` hold windows that are already known to repeat.
    """

    def of_text(text: bytes, shared: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data = np.frombuffer(text, np.uint8)
        hashes = gram_hashes(data)
        minima = window_minima(hashes, np.array([0, len(data)]))
        every = landmarks(hashes, minima)
        every = every[np.isin(hashes[every], hashes[shared])]
        padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(SPAN, np.uint8)])
        place = np.arange(-BEFORE, SPAN)
        for at in range(0, len(every), SLICE):
            starts = every[at:at + SLICE]
            windows = starts[:, None] + np.arange(-BEFORE, 1)
            valid = (windows >= 0) & (windows < len(minima))
            valid &= minima[np.where(valid, windows, 0)] == hashes[starts][:, None]
            ahead, behind = BEFORE - valid.argmax(1), valid[:, ::-1].argmax(1)
            around = padded[starts[:, None] + np.arange(CONTEXT)]
            around[(place < -ahead[:, None]) | (place >= SPAN - behind[:, None])] = 0
            keys = np.zeros((len(starts), _KEY), np.uint8)
            keys[:, :SPAN], keys[:, SPAN:CONTEXT] = around[:, BEFORE:], around[:, :BEFORE]
            keys[:, CONTEXT], keys[:, CONTEXT + 1] = ahead, behind
            yield starts, keys

    def pack(held: list) -> Iterator[pa.RecordBatch]:
        texts, docs, versions, starts, keys = (np.concatenate(x) for x in zip(*held))
        held.clear()
        wide = keys.view("<u8")
        weights = mix(np.arange(1, wide.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
        total = np.zeros(len(wide), np.uint64)
        for column, weight in zip(wide.T, weights):
            total += mix(column) * weight
        order = np.argsort(mix(total), kind="stable")
        texts, docs, versions, starts, keys, wide = (x[order] for x in (texts, docs, versions, starts, keys, wide))
        new = np.ones(len(order), bool)
        new[1:] = np.any(wide[1:] != wide[:-1], axis=1)
        heads = np.flatnonzero(new)
        least = np.repeat(np.minimum.reduceat(docs, heads), np.diff(heads, append=len(new)))
        new[1:] |= (np.diff(texts) != 0) | (np.diff(starts) > SPAN)
        first = np.flatnonzero(new)
        ends = starts[np.append(first[1:], len(new)) - 1]
        texts, docs, versions, starts, keys, least = (x[first] for x in (texts, docs, versions, starts, keys, least))
        later = docs > least
        if later.any():
            ahead, behind = keys[later, CONTEXT].astype(np.int32), keys[later, CONTEXT + 1].astype(np.int32)
            rows, begins, finishes = joined_runs(texts[later], starts[later] - ahead, ends[later] - behind)
            some = np.flatnonzero(later)[rows]
            part = np.full(len(some), int(mix(docs[some[:1]].view(np.uint64))[0] % np.uint64(len(splitters) + 1)))
            known = _packed(part, [docs[some], versions[some], begins, finishes], _names(_SUFFIXES)[:-1])
            yield pa.record_batch([*known.columns, pa.nulls(len(known), pa.binary())], _names(_SUFFIXES))
        rest = np.flatnonzero(~later)
        lead = leading(keys[rest])
        order = np.argsort(lead, kind="stable")  # neighbours look alike, which packs well
        rest = rest[order]
        yield _packed(np.searchsorted(splitters, lead[order], "right"),
                      [c[rest] for c in (docs, versions, starts, ends, keys)], _names(_SUFFIXES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts = [], 0, 0
        for batch in batches:
            found = batch.column("_starts")
            rows = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
            text = batch.column("_bytes").cast(pa.binary())
            for row in rows.tolist():
                texts += 1
                doc, version = (batch.column(c)[row].as_py() for c in ("_doc", "_version"))
                for starts, keys in of_text(text[row].as_py(), found[row].values.to_numpy()):
                    n = len(starts)
                    held.append((np.full(n, texts), np.full(n, doc, "<i8"), np.full(n, version, "<i4"),
                                 starts.astype("<i4"), keys))
                    size += n
                    if size > 100_000:
                        yield from pack(held)
                        held, size = [], 0
        if size:
            yield from pack(held)

    return run


def joined_runs(texts: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts in ``texts``, those whose spans touch joined: a row of each, its first and its last start."""
    order = np.lexsort((firsts, texts))
    base = texts[order].astype(np.int64) << 32
    reach = np.maximum.accumulate(base + lasts[order])
    new = np.ones(len(order), bool)
    new[1:] = base[1:] + firsts[order[1:]] > reach[:-1] + SPAN
    heads = np.flatnonzero(new)
    ends = np.append(heads[1:], len(order)) - 1
    return order[heads], firsts[order[heads]].astype("<i4"), (reach[ends] - base[ends]).astype("<i4")


def leading(suffixes: np.ndarray) -> np.ndarray:
    """The first seven bytes of each suffix as a number, in byte order."""
    weights = np.int64(1) << np.arange(48, -1, -8, dtype=np.int64)
    return suffixes[:, :7].astype(np.int64) @ weights


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of a range that also start in a smaller document, as runs of starts."""
    held = []
    for batch in batches:
        known = batch.column("contexts").is_null()
        if known.true_count:
            yield pa.record_batch(_unpacked([batch.filter(known).select(_names(_SUFFIXES)[:-1])],
                                            ["<i8", "<i4", "<i4", "<i4"], [8, 4, 4, 4]), _names(_RUNS))
        held.append(batch.filter(pc.invert(known)))
    docs, versions, starts, ends, flat = _unpacked(held, ["<i8", "<i4", "<i4", "<i4", "u1"], [8, 4, 4, 4, _KEY])
    del held
    if not len(docs):
        return
    suffixes = flat.reshape(-1, _KEY)
    ahead, behind = (suffixes[:, c].astype(np.int32) for c in (CONTEXT, CONTEXT + 1))
    keys = suffixes.view(">u8").astype(np.uint64)
    members, run = multikey_order(keys)
    heads = np.flatnonzero(np.diff(run, prepend=-1))
    least = np.minimum.reduceat(docs[members], heads)
    later = members[docs[members] > least[run]]
    if len(later):
        yield pa.record_batch([docs[later], versions[later], starts[later] - ahead[later], ends[later] - behind[later]],
                              _names(_RUNS))
    # Runs that share a leading gram differ further on: compare them window by window.
    lead = keys[members[heads], :2]
    del keys
    group = np.cumsum(np.any(np.diff(lead, axis=0, prepend=~lead[:1]) != 0, axis=1)) - 1
    mixed = np.flatnonzero(np.bincount(group)[group] > 1)
    cuts = np.flatnonzero(np.diff(group[mixed], prepend=-1))
    at = 0
    while at < len(mixed):
        end = int(np.searchsorted(cuts, at + SLICE))
        end = int(cuts[end]) if end < len(cuts) else len(mixed)
        runs = mixed[at:end]
        some = members[heads[runs]]
        hit, offsets = _repeated_windows(suffixes[some], least[runs])
        # Every place where the run's smallest document has this suffix gets the run's result.
        sizes = np.diff(heads, append=len(members))[runs]
        places = np.repeat(heads[runs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owner = np.repeat(np.arange(len(runs)), sizes)
        same = docs[members[places]] == least[runs][owner]
        places, owner = members[places[same]], owner[same]
        bounds = np.searchsorted(hit, [owner, owner + 1])
        counts = bounds[1] - bounds[0]
        picks = np.repeat(bounds[0] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        who = np.repeat(places, counts)
        if len(who):
            first, last = starts[who] - offsets[picks, 0], ends[who] - offsets[picks, 1]
            yield pa.record_batch([docs[who], versions[who], first.astype(np.int32), last.astype(np.int32)],
                                  _names(_RUNS))
        at = end


def _repeated_windows(suffixes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each surrounding, the windows that a smaller document also has.

    Windows at one distance before the landmark are compared at a time.
    Returns row numbers and, for each, the (farthest, nearest) start of a run
    of such windows.
    """
    hashes = np.empty((REACH, len(suffixes)), np.uint64)
    for at in range(0, len(suffixes), HASHED):
        part = suffixes[at:at + HASHED]
        around = np.concatenate([part[:, SPAN:CONTEXT], part[:, :SPAN]], 1)
        begin = np.arange(REACH)[:, None] + np.arange(len(part)) * CONTEXT
        hashes[:, at:at + HASHED] = span_hashes(around.ravel(), begin, begin + SPAN)
    farthest, nearest = BEFORE - suffixes[:, CONTEXT].astype(int), BEFORE - suffixes[:, CONTEXT + 1].astype(int)
    repeated = np.zeros((len(suffixes), REACH), bool)
    for place in range(REACH):
        rows = np.flatnonzero((farthest <= place) & (place <= nearest))
        if not len(rows):
            continue
        values = hashes[place, rows]
        order = np.argsort(values, kind="stable")
        rows, values = rows[order], values[order]
        new = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
        least = np.minimum.reduceat(docs[rows], new)
        repeated[rows, place] = docs[rows] > np.repeat(least, np.diff(new, append=len(rows)))
    row, place = np.nonzero(repeated)
    begins = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
    ends = np.append(begins[1:], len(row))[:len(begins)] - 1
    return row[begins], BEFORE - np.stack([place[begins], place[ends]], 1)


def _cut(text: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the spans that start in any of the runs; bytes and spans removed."""
    depth = np.zeros(len(text) + 1, np.int32)
    first, last = np.array(runs, np.int64).T
    np.add.at(depth, first, 1)
    np.add.at(depth, last + SPAN, -1)
    removed = np.cumsum(depth[:-1]) > 0
    spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1]))
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), spans


def _content() -> Column:
    """The text's bytes, where a step needs them; what is shuffled holds each text only once."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def _partitions(docs: DataFrame) -> int:
    """How many partitions the texts need."""
    size = docs.agg(F.sum(F.octet_length(_content()))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES + 1)


def _splitters(docs: DataFrame, parts: int) -> np.ndarray:
    """Leading bytes that part the corpus's suffixes into ranges of about equal size.

    One string of each document, at a place that depends on its text, stands
    for the corpus.
    """
    place = F.pmod("_version", F.greatest(F.octet_length(_content()) - GRAM, F.lit(1))) + 1
    sample = F.conv(F.hex(F.substring(_content(), place, 7)), 16, 10).cast("long")
    cuts = docs.agg(F.percentile_approx(sample, [i / parts for i in range(1, parts)] or [0.5], 20_000)).first()[0]
    return np.array(cuts or [], np.int64)


def _copies(docs: DataFrame) -> DataFrame:
    """(``_doc``, ``_version``, ``size``) of texts that are whole copies of a smaller document's."""
    texts = docs.select("_doc", "_version", F.octet_length(_content()).alias("size"), F.md5(_content()).alias("digest"))
    texts = texts.where(F.col("size") >= SPAN)
    first = texts.groupBy("digest", "size").agg(F.min("_doc").alias("least"))
    copies = texts.join(first, ["digest", "size"]).where("_doc > least")
    return stored(copies.select("_doc", "_version", "size").distinct(), "copies")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``docs`` needs ``doc_id`` and ``text``; all its rows and columns are
    returned.  NULL texts count as empty.  Rows with the same ``doc_id`` are
    never compared with each other, each is with all smaller ids.  A row with a
    NULL ``doc_id`` keeps its whole text and takes nothing from others.
    """
    names, added = docs.columns, ["kept", "n_bytes", "n_removed", "n_spans"]
    if clash := set(added) & set(names):
        raise ValueError(f"docs already has columns {sorted(clash)}")
    base = docs.withColumns({"_doc": F.col("doc_id").cast("long"), "_version": F.hash("text")})
    row = ["_doc", "_version"]
    parts = _partitions(base)
    splitters = _splitters(base, parts)
    copies = _copies(base)
    fresh = base.join(copies, row, "left_anti").where("_doc is not null")
    found = fresh.select(*row, "text").mapInArrow(_find_landmarks(parts), _LANDMARKS)
    shared = found.repartitionById(parts, F.col("part")).mapInArrow(_find_shared, _SHARED)
    by_text = shared.groupBy(*row).agg(F.collect_list("_start").alias("_starts"))
    around = base.join(by_text, row, "left").withColumnRenamed("text", "_bytes")
    suffixes = around.mapInArrow(_find_suffixes(splitters), _SUFFIXES)
    runs = suffixes.repartitionById(len(splitters) + 1, F.col("part")).mapInArrow(_compare, _RUNS)
    runs = runs.unionByName(copies.select(*row, F.lit(0).alias("_first"), (F.col("size") - SPAN).alias("_last")))
    cuts = runs.groupBy(*row).agg(F.collect_list(F.struct("_first", "_last")).alias("_runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist()
                runs = batch.column("_runs")
                rows = []
                for i, text in enumerate(texts):
                    spans = runs[i].values if runs[i].is_valid else None
                    if spans is None:
                        rows.append((text, len(text), 0, 0))
                    else:
                        kept, removed, n = _cut(text, np.stack([spans.field(0).to_numpy(), spans.field(1).to_numpy()], 1))
                        rows.append((kept, len(text), removed, n))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary(), *[pa.int64()] * 3])]
                yield pa.record_batch([*(batch.column(n) for n in names), *columns], [*names, *added])

    schema = wider(docs, "kept binary, n_bytes long, n_removed long, n_spans long")
    return base.join(cuts, row, "left").mapInArrow(cut, schema)
