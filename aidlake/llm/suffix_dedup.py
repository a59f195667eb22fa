"""Removal of byte passages that an earlier document already holds.

A passage is a string of ``width`` bytes that also starts in a document with a
smaller id. All bytes that such strings cover are removed; strings are judged on
the input, so the order of removal does not matter.

How it works, on groups of documents spread evenly by their id and text:

1. Whole texts that repeat an earlier one are found by digest; they need no search.
2. Of the others, every window of ``width`` bytes elects the 24-byte gram with the
   least hash as its anchor. Equal windows elect equal anchors wherever they
   stand, so only windows whose anchor occurs in two documents can repeat.
3. Those windows are suffix-sorted. Suffixes that share an anchor are merge
   sorted; two are compared by the length of their common extension, found by
   binary search over prefix polynomial hashes. Neighbours that agree on all
   ``width`` bytes are verified byte by byte, and a hash collision makes its
   group sort again by the bytes themselves.

Passages that a group of documents repeats within itself are settled there, so a
passage found in a third of all documents reaches the global sort once a group.
An anchor that stands ``HOT`` times or more has too many surroundings for one
task: its windows are dealt one by one, by their bytes, and equal ones still meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from . import batches as B

WIDTH = 50
GRAM = 24
#: Text bytes of one group of documents, and of the documents whose grams meet in one bucket.
GROUP_BYTES = 24 << 20
BUCKET_BYTES = 16 << 20
LAST = (1 << 63) - 1
BASE = 0x9E3779B97F4A7C15
SPREAD = np.uint64(0xFF51AFD7ED558CCD)
NONE = np.uint32(0xFFFFFFFF)
SORT_ROWS = 16_000
#: Places of one anchor, counted to within a factor of two, from which its windows are sorted apart.
HOT = 16_384


# ------------------------------------------------------------------ anchors

def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hash of the GRAM bytes that start at each position, put together from powers of two."""
    part, factor, step = data.astype(np.uint64) + np.uint64(1), BASE, 1
    out, done = None, 0
    while True:
        if GRAM & step:
            # The shorter part stands behind this one.
            out = part if out is None else part[:len(out) - step] * np.uint64(pow(BASE, done, 1 << 64)) + out[step:]
            done += step
        if done == GRAM:
            return out * SPREAD
        part = part[:-step] * np.uint64(factor) + part[step:]
        factor, step = factor * factor % (1 << 64), step * 2


def _slide(x: np.ndarray, size: int, op) -> np.ndarray:
    """``op`` over every ``size`` neighbours."""
    done = 1
    while done * 2 <= size:
        x, done = op(x[:-done], x[done:]), done * 2
    return op(x[:len(x) - (size - done)], x[size - done:]) if done < size else x


def anchors(data: np.ndarray, offsets: np.ndarray, width: int):
    """(positions, gram hashes, ranks, least rank of each window) of the elected grams.

    Windows that cross documents elect nothing; their least rank is 0.
    """
    if len(data) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), None, None
    grams = gram_hashes(data)
    rank = (grams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    room = np.repeat(offsets[1:].astype(np.int64), np.diff(offsets)) - np.arange(len(data))
    rank[room[:len(rank)] < GRAM] = NONE
    span = width - GRAM + 1
    low = _slide(rank, span, np.minimum)
    low[room[:len(low)] < width] = 0
    edge = np.zeros(span - 1, np.uint32)
    top = _slide(np.concatenate([edge, low, edge]), span, np.maximum)
    positions = np.flatnonzero(top == rank)
    return positions, grams[positions], rank, low


def _known(table: pa.Table) -> set:
    return set(zip(table["id"].to_pylist(), table["th"].to_pylist(), strict=True)) if len(table) else set()


def _searched(texts: pa.Table, skip: set) -> pa.Table:
    """Documents to search, by id; those in ``skip`` repeat an earlier text as a whole."""
    if skip:
        keep = [k not in skip for k in zip(texts["id"].to_pylist(), texts["th"].to_pylist(), strict=True)]
        texts = texts.filter(pa.array(keep, pa.bool_()))
    return texts.sort_by([("id", "ascending"), ("th", "ascending")])


def _gram_lists(width: int, buckets: int):
    """Per group and bucket: the anchors' hashes, each with its size: the bits of its number of places here,
    and 128 more if two documents have it."""

    def run(key: tuple, texts: pa.Table, copies: pa.Table) -> pa.Table:
        group = key[0].as_py()
        out: tuple[list, ...] = ([], [], [], [])
        found = B.as_bytes(_searched(texts, _known(copies))["text"])
        for a, b in B.slices(found):
            data, offsets = B.buffer(found[a:b])
            at, grams, *_ = anchors(data, offsets, width)
            if not len(at):
                continue
            owner = np.searchsorted(offsets, at, "right")
            order = np.argsort(grams, kind="stable")  # owners stay in order
            grams, owner = grams[order], owner[order]
            heads = _heads(grams)
            ends = np.append(heads[1:], len(grams))
            sizes = np.frexp(ends - heads)[1].astype(np.uint8) | ((owner[heads] != owner[ends - 1]) * 128).astype(np.uint8)
            grams = grams[heads]
            bucket = (grams % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            grams, sizes, bucket = grams[order], sizes[order], bucket[order]
            for s, e in B.runs(bucket):
                for column, value in zip(out, (int(bucket[s]), group, grams[s:e].tobytes(), sizes[s:e].tobytes()), strict=True):
                    column.append(value)
        return pa.table([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.binary()),
                         pa.array(out[3], pa.binary())], names=["bucket", "grp", "grams", "sizes"])

    return run


def _heads(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _shared_grams(lists: pa.Table) -> pa.Table:
    """Of one bucket: for each group, those of its hashes that two documents have, and which of them are hot."""
    parts = [np.frombuffer(x, np.uint64) for x in lists["grams"].to_pylist()]
    sizes = np.concatenate([np.frombuffer(x, np.uint8) for x in lists["sizes"].to_pylist()])
    grams, owner = np.concatenate(parts), np.repeat(lists["grp"].to_numpy(), [len(p) for p in parts])
    order = np.argsort(grams, kind="stable")
    grams, owner, sizes = grams[order], owner[order], sizes[order]
    heads = _heads(grams)
    lengths = np.diff(np.append(heads, len(grams)))
    places = np.add.reduceat(1 << ((sizes & 127).astype(np.int64) - 1), heads)
    shared = np.repeat((lengths > 1) | (np.maximum.reduceat(sizes, heads) > 127), lengths)
    hot = np.repeat(places >= HOT, lengths)[shared]
    grams, owner = grams[shared], owner[shared]
    order = np.argsort(owner, kind="stable")
    grams, owner, hot = grams[order], owner[order], hot[order]
    runs = B.runs(owner)
    return pa.table([pa.array([int(owner[s]) for s, _ in runs], pa.int64()),
                     pa.array([np.unique(grams[s:e]).tobytes() for s, e in runs], pa.binary()),
                     pa.array([np.unique(grams[s:e][hot[s:e]]).tobytes() for s, e in runs], pa.binary())],
                    names=["grp", "grams", "hot"])


# ------------------------------------------------------------------ windows to sort

SPAN = ["grp", "id", "th", "start", "stop"]
PIECES = "anchor long, grp long, id long, th long, start long, stop long, shift int, bytes binary"


def _pieces(width: int):
    """Windows whose anchor is shared: one row an anchor with the bytes they cover, or one row a window if it is hot.

    Bytes seen before in this group, in a document with a smaller id, are
    settled: their row has no bytes and needs no sorting.
    """

    def run(key: tuple, texts: pa.Table, notes: pa.Table) -> pa.Table:
        group = key[0].as_py()
        grams = [np.frombuffer(x, np.uint64) for x in notes["grams"].to_pylist() if x is not None]
        out: list[tuple] = []
        if not grams:
            return _piece_table(out)
        shared = np.unique(np.concatenate(grams))
        hot = {g for x in notes["hot"].to_pylist() if x for g in np.frombuffer(x, np.int64).tolist()}
        found = _searched(texts, _known(notes.filter(notes["id"].is_valid())))
        ids, hashes, text = found["id"].to_pylist(), found["th"].to_pylist(), B.as_bytes(found["text"])
        seen: dict[bytes, int] = {}
        span = width - GRAM + 1
        for a, b in B.slices(text):
            data, offsets = B.buffer(text[a:b])
            at, gram, rank, low = anchors(data, offsets, width)
            place = np.minimum(np.searchsorted(shared, gram), len(shared) - 1)
            hit = shared[place] == gram
            at, gram = at[hit], gram[hit]
            if not len(at):
                continue
            starts = at[:, None] - np.arange(span - 1, -1, -1)
            inside = (starts >= 0) & (starts < len(low))
            elects = inside & (low[np.clip(starts, 0, len(low) - 1)] == rank[at][:, None])
            first, last = starts[np.arange(len(at)), elects.argmax(1)], at - elects[:, ::-1].argmax(1)
            owner = np.searchsorted(offsets, at, "right") - 1
            raw, runs = data.tobytes(), []
            for p, g, s, e, d in zip(at.tolist(), gram.view(np.int64).tolist(), first.tolist(),
                                     (last + width).tolist(), owner.tolist(), strict=True):
                piece, doc = raw[s:e], ids[a + d]
                if seen.setdefault(piece, doc) < doc:
                    _lengthen(runs, d, s, e)
                    continue
                o = int(offsets[d])
                if g not in hot:
                    out.append((g, group, doc, hashes[a + d], s - o, e - o, p - s, piece))
                    continue
                for q in range(s, e - width + 1):
                    window = raw[q:q + width]
                    if seen.setdefault(window, doc) < doc:
                        _lengthen(runs, d, q, q + width)
                    else:
                        out.append((g ^ zlib.crc32(window) << 31, group, doc, hashes[a + d], q - o, q + width - o, p - q, window))
            out += [(hashes[a + d], group, ids[a + d], hashes[a + d], int(s - offsets[d]), int(e - offsets[d]), 0, None)
                    for d, s, e in runs]
        return _piece_table(out)

    return run


def _lengthen(runs: list[list[int]], doc: int, start: int, stop: int) -> None:
    """Adds a settled range to the last run of its document, or begins a new one."""
    if runs and runs[-1][0] == doc and runs[-1][1] <= stop and start <= runs[-1][2]:
        runs[-1][1:] = min(runs[-1][1], start), max(runs[-1][2], stop)
    else:
        runs.append([doc, start, stop])


def _piece_table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int64()] * 6 + [pa.int32(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 8
    names = ["anchor", "grp", "id", "th", "start", "stop", "shift", "bytes"]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


# ------------------------------------------------------------------ suffix sort

class Suffixes:
    """Suffixes of one buffer, compared on their first ``width`` bytes."""

    def __init__(self, data: np.ndarray, width: int, base: int = BASE):
        self.data, self.width, n = data, width, len(data)
        inverse = pow(base, -1, 1 << 64)

        def powers(b):
            out = np.full(n + 1, b, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        self.power = powers(base)
        terms = (data.astype(np.uint64) + np.uint64(1)) * powers(inverse)[:n]
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        padded = np.append(data, np.zeros(7, np.uint8))
        self.head = np.zeros(n, np.uint64)
        for i in range(8):
            self.head = (self.head << np.uint64(8)) | padded[i:i + n]

    def common(self, p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes p and q, by binary search on equal hashes."""
        fp, fq, sp, sq = self.power[p], self.power[q], self.prefix[p], self.prefix[q]

        def equal(length, i=slice(None)):
            return (self.prefix[p[i] + length] - sp[i]) * fp[i] == (self.prefix[q[i] + length] - sq[i]) * fq[i]

        out = np.full(len(p), self.width, np.int64)
        rest = np.flatnonzero(~equal(self.width))
        low, high = np.zeros(len(rest), np.int64), np.full(len(rest), self.width, np.int64)
        while len(rest) and (high - low).max() > 1:
            middle = (low + high) // 2
            same = equal(middle, rest)
            low, high = np.where(same, middle, low), np.where(same, high, middle)
        out[rest] = low
        return out

    def before(self, p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(suffix p sorts before q, they agree on all ``width`` bytes); their first 8 bytes often tell."""
        a, b = self.head[p], self.head[q]
        less, tie = a < b, np.zeros(len(p), bool)
        rest = np.flatnonzero(a == b)
        if len(rest):
            p, q = p[rest], q[rest]
            length = self.common(p, q)
            tie[rest] = length >= self.width
            end = len(self.data) - 1
            less[rest] = ~tie[rest] & (self.data[np.minimum(p + length, end)] < self.data[np.minimum(q + length, end)])
        return less, tie

    def sort(self, at: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Merge sort of all groups at once; ``start`` and ``size`` are those of each suffix's group.

        A run's elements find their place in the neighbouring run by binary search.
        """
        at, width = at.copy(), 1
        place = np.arange(len(at)) - start
        inside = np.flatnonzero(start[1:] == start[:-1]) + 1
        falls = np.zeros(len(at), bool)  # groups that are in order already need no merging
        falls[start[inside[self.before(at[inside], at[inside - 1])[0]]]] = True
        size = np.where(falls[start], size, 1)
        while True:
            active = np.flatnonzero(size > width)
            if not len(active):
                return at
            k, s, n = place[active], start[active], size[active]
            run = k // width
            low = np.minimum((run ^ 1) * width, n)
            begin, high = low.copy(), np.minimum(low + width, n)
            right, mine = (run & 1).astype(bool), at[active]
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) // 2
                other = at[s[open_] + middle]
                less, tie = self.before(other, mine[open_])
                less |= tie & right[open_]
                low[open_[less]] = middle[less] + 1
                high[open_[~less]] = middle[~less]
                open_ = open_[low[open_] < high[open_]]
            to = (run >> 1) * 2 * width + k % width + (low - begin)
            at[s + to] = mine
            width *= 2

    def classes(self, at: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sorted suffixes, marks where the ``width`` bytes differ from the suffix before)."""
        given, at = at, self.sort(at, start, size)
        new = np.ones(len(at), bool)
        if len(at) < 2:
            return at, new
        inside = np.flatnonzero(start[1:] == start[:-1]) + 1
        pairs = inside[self.before(at[inside - 1], at[inside])[1]]
        windows = np.lib.stride_tricks.sliding_window_view(self.data, self.width)
        real = np.ones(len(pairs), bool)
        for i in range(0, len(pairs), 1 << 17):
            part = pairs[i:i + (1 << 17)]
            real[i:i + len(part)] = (windows[at[part - 1]] == windows[at[part]]).all(1)
        new[pairs] = False
        heads = np.unique(start)
        lost = np.add.reduceat(at, heads) != np.add.reduceat(given, heads)
        for s in np.union1d(start[pairs[~real]], heads[lost]):  # collisions: these groups are sorted by their bytes
            rows = slice(s, s + size[s])
            strings = sorted((windows[p].tobytes(), p) for p in given[rows].tolist())
            at[rows] = [p for _, p in strings]
            new[rows] = [i == 0 or x[0] != strings[i - 1][0] for i, x in enumerate(strings)]
        return at, new


def repeated_windows(pieces: pa.Table, width: int) -> pa.Table:
    """(grp, id, th, start, stop) of windows that a smaller id also has; whole anchors only, rows by anchor and id."""
    anchor = pieces["anchor"].to_numpy()
    same = anchor[1:] == anchor[:-1]
    pieces = pieces.filter(pa.array(np.concatenate([[False], same]) | np.concatenate([same, [False]]))).combine_chunks()
    return _sorted_repeats(pieces, width) if len(pieces) else pieces.select(SPAN)


def _later(pieces: pa.Table, first: dict[tuple, int]) -> np.ndarray:
    """Marks pieces that a smaller id has too; ``first`` keeps the least id of each piece of the last anchor."""
    data, offsets = B.buffer(B.as_bytes(pieces["bytes"]))
    raw, edge = data.tobytes(), offsets.tolist()
    anchor, shift, ids = (pieces[c].to_numpy().tolist() for c in ("anchor", "shift", "id"))
    later = np.array([first.setdefault((a, s, raw[b:e]), i) < i
                      for a, s, b, e, i in zip(anchor, shift, edge, edge[1:], ids)], bool)
    for key in [k for k in first if k[0] != anchor[-1]]:
        del first[key]
    return later


def _sorted_repeats(pieces: pa.Table, width: int) -> pa.Table:
    data, offsets = B.buffer(B.as_bytes(pieces["bytes"]))
    ids, anchor = pieces["id"].to_numpy(), pieces["anchor"].to_numpy()
    count = np.diff(offsets) - width + 1
    row = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    shift = pieces["shift"].to_numpy()[row] - step
    at = offsets[:-1][row] + step
    suffixes = Suffixes(data, width)
    # Equal windows also agree on where their anchor stands and on their first and last 8 bytes.
    key = anchor[row].view(np.uint64) + shift.astype(np.uint64) * SPREAD
    for edge in (suffixes.head[at], suffixes.head[at + width - 8]):
        key = (key ^ (key >> np.uint64(29)) ^ edge) * SPREAD
    order = np.argsort(key)
    key, at, row = key[order], at[order], row[order]
    same = key[1:] == key[:-1]
    paired = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    key, at, row = key[paired], at[paired], row[paired]
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(heads, len(at)))
    owner_of = np.empty(len(data), np.int64)
    owner_of[at] = row
    at, new = suffixes.classes(at, np.repeat(heads, sizes), np.repeat(sizes, sizes))
    row = owner_of[at]
    heads = np.flatnonzero(new)
    least = np.repeat(np.minimum.reduceat(ids[row], heads), np.diff(np.append(heads, len(at)))) if len(at) else ids[:0]
    repeat = np.zeros(len(data) + 1, bool)
    repeat[at[ids[row] > least]] = True
    change = np.diff(repeat.astype(np.int8), prepend=np.int8(0))
    begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)  # runs of window starts
    row = np.searchsorted(offsets, begin, "right") - 1
    base = pieces["start"].to_numpy()[row] - offsets[row]
    keep = pieces.take(pa.array(row))
    return pa.table([keep["grp"], keep["id"], keep["th"], pa.array(begin + base), pa.array(end - 1 + width + base)], names=SPAN)


def _sorted_spans(width: int):
    """Reads rows in order of their anchor and id, and sorts the suffixes of a bounded number of anchors at a time.

    Equal pieces are sorted once, for the smallest id; the others are settled as they come.
    """

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        first: dict[tuple, int] = {}
        rows = 0
        for batch in stream:
            table = pa.Table.from_batches([batch])
            ready = table["bytes"].is_null()
            yield from table.filter(ready).select(SPAN).to_batches()
            table = table.filter(table["bytes"].is_valid())
            if not len(table):
                continue
            later = _later(table, first)
            yield from table.filter(pa.array(later)).select(SPAN).to_batches()
            table = table.filter(pa.array(~later))
            held.append(table)
            rows += len(table)
            if rows >= SORT_ROWS:
                table = pa.concat_tables(held).combine_chunks()
                anchor = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield from repeated_windows(table[:cut], width).to_batches()
                held, rows = [table[cut:]], len(table) - cut
        if rows:
            yield from repeated_windows(pa.concat_tables(held).combine_chunks(), width).to_batches()

    return run


# ------------------------------------------------------------------ removal

RESULT = ("id long, th long, n_bytes long, n_removed long, n_spans long, "
          "spans array<struct<start: long, stop: long>>, kept binary")


def _removal(width: int):
    def run(texts: pa.Table, notes: pa.Table) -> pa.Table:
        spans: dict[tuple, list] = {}
        for i, th, s, e in zip(*(notes[c].to_pylist() for c in ("id", "th", "start", "stop")), strict=True):
            spans.setdefault((i, th), []).append((s, e))
        rows: tuple[list, ...] = ([], [], [], [], [])
        for i, th, text in zip(texts["id"].to_pylist(), texts["th"].to_pylist(),
                               B.as_bytes(texts["text"]).to_pylist(), strict=True):
            merged: list[list[int]] = []
            for s, e in sorted(spans.get((i, th), ())):
                e = len(text) if e < 0 else e
                if e - s < width:
                    continue
                if merged and s <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], e)
                else:
                    merged.append([s, e])
            ends = [0, *(e for _, e in merged)]
            kept = b"".join(text[a:b] for a, b in zip(ends, [*(s for s, _ in merged), len(text)], strict=True))
            for column, value in zip(rows, (len(text), len(text) - len(kept), len(merged), merged, kept), strict=True):
                column.append(value)
        flat = np.array([x for m in rows[3] for x in m], np.int64).reshape(-1, 2)
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(m) for m in rows[3]])]).astype(np.int32))
        pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "stop"])
        return pa.table([texts["id"], texts["th"], *(pa.array(c, pa.int64()) for c in rows[:3]),
                         pa.ListArray.from_arrays(offsets, pairs), pa.array(rows[4], pa.binary())],
                        names=["id", "th", "n_bytes", "n_removed", "n_spans", "spans", "kept"])

    return run


def text_group(groups: int) -> Column:
    """The group of a row with the columns id and th; rows that share an id, or have none, are spread by their text."""
    return F.pmod(F.xxhash64("id", "th"), F.lit(groups)).alias("grp")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = WIDTH) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, spans (byte ranges) and kept (bytes left).

    A null or empty text has no bytes and stays. Rows with the same id never
    remove each other's bytes; a null id counts as later than every other id.
    Other columns of ``docs`` are not read. Removal may cut a character's bytes,
    so ``kept`` is binary. ``width`` is at least 24.
    """
    if width < GRAM:
        raise ValueError(f"width must be at least {GRAM}")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"),
                       F.xxhash64(F.col(text_col)).alias("th"), F.col(text_col).cast("string").alias("text"))
    digests = stage(rows.select("id", "th", F.sha2("text", 256).alias("digest"),
                                F.octet_length("text").cast("long").alias("size")), "digests")
    total = digests.agg(F.sum("size")).first()[0] or 0
    groups, buckets = total // GROUP_BYTES + 1, max(64, total // BUCKET_BYTES)

    long = digests.filter(F.col("size") >= width)
    first = long.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = long.join(first, "digest").filter(F.col("id") > F.col("first")).select(text_group(groups), "id", "th").distinct()
    copies = stage(copies, "copies")
    texts = rows.select(text_group(groups), "id", "th", "text")

    def with_texts(notes, run, schema):
        return texts.groupBy("grp").cogroup(notes.groupBy("grp")).applyInArrow(run, schema)

    lists = with_texts(copies, _gram_lists(width, buckets), "bucket long, grp long, grams binary, sizes binary")
    shared = lists.groupBy("bucket").applyInArrow(_shared_grams, "grp long, grams binary, hot binary")
    notes = shared.select("grp", F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("th"), "grams", "hot") \
        .unionByName(copies, allowMissingColumns=True)
    pieces = with_texts(notes, _pieces(width), PIECES)
    spans = pieces.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(
        _sorted_spans(width), "grp long, id long, th long, start long, stop long")
    whole = copies.select("grp", "id", "th", F.lit(0).cast("long").alias("start"), F.lit(-1).cast("long").alias("stop"))
    out = with_texts(spans.unionByName(whole), _removal(width), RESULT)
    return out.select(F.when(F.col("id") != LAST, F.col("id")).alias(id_col), "n_bytes", "n_removed", "n_spans",
                      "spans", "kept")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier documents hold, as counts and a digest."""
    out = remove_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "spans")
