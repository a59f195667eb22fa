"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``radius`` of 64 bits are linked. The bits
are cut into ``radius + 3`` blocks; two linked fingerprints agree on at least
three of them, so every link meets in a bucket keyed by some three blocks. Inside
a bucket, fingerprints stand as vertical bit planes: 64 distances are updated by
one carry-save addition a plane, and words whose distances have all passed the
radius are dropped.

Equal fingerprints are one node, so thousands of copies cost one. A bucket gives
a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from ..session import stage
from . import batches as B

SHINGLE = 3
RADIUS = 2
SEED = 42
LANES = 64
#: Query and word pairs that one bit-sliced comparison holds at a time.
PAIRS = 1 << 18


# ------------------------------------------------------------------ fingerprints

def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` lower-cased words; of all words if there are fewer."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    return [digest(line[s:e - 1], SEED) for s, e in zip(starts, ends[size - 1:])]


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document (``counts`` hashes each): the bits set in more than half of its hashes."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    heads = (np.cumsum(counts) - counts)[full]
    for bit in range(64):
        if len(full):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), heads)
            out[full] |= (2 * ones > counts[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def _fingerprints(size: int):
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts = B.as_bytes(batch["text"])
            for a, b in B.slices(texts):
                each = [shingle_hashes(t, size) for t in texts[a:b].to_pylist()]
                counts = np.array([len(h) for h in each])
                found = majority(np.array([x for h in each for x in h], np.uint64), counts)
                yield pa.record_batch([batch["id"][a:b], batch["th"][a:b], pa.array(found.view(np.int64))],
                                      names=["id", "th", "fp"])

    return run


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = SHINGLE) -> DataFrame:
    """(id, th, fp): the fingerprint of each text; ``th`` tells rows with the same id apart."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col)).alias("th"),
                       F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(_fingerprints(shingle), "id long, th long, fp long")


# ------------------------------------------------------------------ comparison

def within(queries: np.ndarray, planes: np.ndarray, pair_query: np.ndarray, pair_word: np.ndarray,
           valid: np.ndarray, radius: int) -> np.ndarray:
    """For each (query, word) pair: which of the word's 64 lanes are at ``radius`` bits or fewer.

    The vertical counters start so far up that they overflow on passing the radius.
    """
    bits = max(1, radius.bit_length())
    zero, full = np.uint64(0), ~np.uint64(0)
    start = (1 << bits) - 1 - radius
    counters = [np.full(len(pair_query), full if start >> b & 1 else zero) for b in range(bits)]
    over = ~valid[pair_word]
    live = np.arange(len(pair_query))
    out = np.zeros(len(pair_query), np.uint64)
    for bit in range(64):
        asked = zero - ((queries[pair_query] >> np.uint64(bit)) & np.uint64(1))
        carry = planes[bit][pair_word] ^ asked
        for b in range(bits):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        over |= carry
        if bit % 8 == 7:
            keep = over != full
            if not keep.all():
                live, over, pair_query, pair_word = live[keep], over[keep], pair_query[keep], pair_word[keep]
                counters = [c[keep] for c in counters]
    out[live] = ~over
    return out


def to_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(64 bit planes over words of 64 lanes, valid lanes of each word)."""
    words = -(-len(values) // LANES)
    padded = np.zeros(words * LANES, np.uint64)
    padded[:len(values)] = values
    lane = np.arange(LANES, dtype=np.uint64)
    grid = padded.reshape(words, LANES)
    planes = np.stack([np.bitwise_or.reduce(((grid >> np.uint64(b)) & np.uint64(1)) << lane, axis=1)
                       for b in range(64)])
    used = np.arange(words * LANES).reshape(words, LANES) < len(values)
    return planes, np.bitwise_or.reduce(used.astype(np.uint64) << lane, axis=1)


def small_forests(values: np.ndarray, owner: np.ndarray, lane: np.ndarray, radius: int) -> np.ndarray:
    """First linked lane of each value, for many buckets of up to 64 values at once.

    Bucket ``owner`` fills one word, its values the lanes in order.
    """
    words = int(owner[-1]) + 1
    planes = np.zeros((64, words), np.uint64)
    valid = np.zeros(words, np.uint64)
    spot = np.uint64(1) << lane.astype(np.uint64)
    np.bitwise_or.at(valid, owner, spot)
    for b in range(64):
        np.bitwise_or.at(planes[b], owner, spot * ((values >> np.uint64(b)) & np.uint64(1)))
    reach = within(values, planes, np.arange(len(values)), owner, valid, radius)
    first = np.arange(len(values)) - lane
    while True:  # what the reached reach, until nothing is added
        before = reach.copy()
        for k in range(int(lane.max()) + 1):
            rows = np.flatnonzero((reach >> np.uint64(k)) & np.uint64(1))
            reach[rows] |= before[first[rows] + k]
        if (reach == before).all():
            break
    least = reach & (np.uint64(0) - reach)
    return np.log2(least.astype(np.float64)).astype(np.int64)


def large_forest(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links (from, to) of one bucket of any size: each value asks once, for those not yet reached."""
    planes, free = to_planes(values)
    sources, targets = [], []
    for seed in range(len(values)):
        word, lane = divmod(seed, LANES)
        if not int(free[word]) >> lane & 1:
            continue
        free[word] &= ~(np.uint64(1) << np.uint64(lane))
        front = np.array([seed])
        while len(front):
            words = np.flatnonzero(free)
            if not len(words):
                break
            step = max(1, PAIRS // len(words))
            asked, front, found = front[:step], front[step:], []
            pair_q, pair_w = np.repeat(np.arange(len(asked)), len(words)), np.tile(words, len(asked))
            hits = within(values[asked], planes, pair_q, pair_w, free, radius)
            for i in np.flatnonzero(hits).tolist():
                new = hits[i] & free[pair_w[i]]
                free[pair_w[i]] &= ~new
                lanes = np.flatnonzero((new >> np.arange(LANES, dtype=np.uint64)) & np.uint64(1)) + pair_w[i] * LANES
                found.append(lanes)
                sources.append(np.full(len(lanes), asked[pair_q[i]]))
                targets.append(lanes)
            front = np.concatenate([front, *found])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *sources]), np.concatenate([none, *targets])


def _links(radius: int):
    """Reads fingerprints in order of their bucket; gives a spanning forest of each bucket's links."""

    def of(key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(head, len(key)))
        lane = np.arange(len(key)) - np.repeat(head, size)
        each = np.repeat(size, size)
        pairs = []
        small = np.flatnonzero((each > 1) & (each <= LANES))
        if len(small):
            owner = np.cumsum(lane[small] == 0) - 1
            least = small_forests(values[small], owner, lane[small], radius)
            root = small - lane[small] + least
            linked = root != small
            pairs.append((values[small[linked]], values[root[linked]]))
        for s, n in zip(head[size > LANES].tolist(), size[size > LANES].tolist(), strict=True):
            a, b = large_forest(values[s:s + n], radius)
            pairs.append((values[s + a], values[s + b]))
        none = np.zeros(0, np.uint64)
        return pa.record_batch([pa.array(np.concatenate([none, *(p[i] for p in pairs)]).view(np.int64))
                                for i in (0, 1)], names=["src", "dst"])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in stream:
            key = np.concatenate([key, batch["bucket"].to_numpy()])
            values = np.concatenate([values, batch["fp"].to_numpy().view(np.uint64)])
            cut = int(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))[-1]) if len(key) else 0
            if cut:
                yield of(key[:cut], values[:cut])
                key, values = key[cut:], values[cut:]
        if len(key):
            yield of(key, values)

    return run


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(src, dst) links that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other."""
    count = radius + 3
    edges = [64 * i // count for i in range(count + 1)]
    masks = []
    for kept in combinations(range(count), 3):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    return distinct.select("fp", F.explode(keys).alias("bucket")).repartition("bucket") \
        .sortWithinPartitions("bucket", "fp").mapInArrow(_links(radius), "src long, dst long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    radius: int = RADIUS) -> DataFrame:
    """One row per document: id, th (hash of the text), fingerprint (16 hex digits), component_id (the least id
    reachable over links of at most ``radius`` differing bits) and kept (true for one row of each component,
    though equal rows of it share the mark).

    Null and empty texts have fingerprint zero and link like any other. Null ids
    come after all others; a component of null ids only has a null id. Other
    columns of ``docs`` are not read.
    """
    rows = stage(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "th")
    distinct = rows.groupBy("fp").agg(F.min(order).alias("first"))
    roots = component_roots(fingerprint_links(distinct.select("fp"), radius)).withColumnRenamed("node", "fp")
    placed = stage(distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "placed")
    least = placed.groupBy("root").agg(F.min("first").alias("least"))
    component = placed.join(least, "root").select("fp", "least")
    return rows.join(component, "fp").select(
        F.col("id").alias(id_col), "th", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("least.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("least.id")) & (F.col("th") == F.col("least.th"))).alias("kept"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint of three-word runs and its group of near duplicates."""
    out = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
    return out.select("doc_id", "fingerprint", "component_id", "kept")
