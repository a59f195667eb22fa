"""How the word use of each source differs from the other sources of its language.

Term counts are a sparse matrix of groups (language, source) by terms. The matrix is cut into blocks of
terms. Within a block every group's row is multiplied with the term-major index: for each of its terms, the
counts of all peers are looked up and added into one dense row of sums, so pairs of counts are never written
out. A term that only one side has, or neither, still counts: every group gives it a small share, the same
for all terms it lacks. These baselines are added from each group's few distinct shares. All arithmetic is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage
from .batches import as_bytes

LEAST_DOCS = 10
TOP_TERMS = 10
SCALE_STEPS, SCALE_STEP = 3, 1000
# In UTF-8, letters are A-Z, a-z and all bytes of characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
# Distinct terms that one task counts before it passes them on.
HELD_TERMS = 300_000
# Counts in one block of terms.
BLOCK_ROWS = 400_000
COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
FOUND = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _counted(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n: dict[tuple, Counter] = {}
    docs: dict[tuple, Counter] = {}
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in n.items():
            # The row without a term makes the group known even if it has none.
            terms = pa.array([None, *counts], pa.binary()).cast(pa.string())
            seen = docs[lang, source]
            yield pa.record_batch([pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), terms,
                                   pa.array([0, *counts.values()], pa.int64()), pa.array([0, *map(seen.__getitem__, counts)], pa.int64())],
                                  schema=COUNTS)
        n.clear()
        docs.clear()

    for batch in stream:
        for text, lang, source in zip(as_bytes(batch["text"]), batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True):
            found = Counter(TERM.findall(text.as_py().lower()))
            mine = n.setdefault((lang, source), Counter())
            held -= len(mine)
            mine.update(found)
            held += len(mine)
            docs.setdefault((lang, source), Counter()).update(found.keys())
            if held > HELD_TERMS:
                yield from flush()
                held = 0
    yield from flush()


def share(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / total), three digits at a time so that no product leaves 64 bits."""
    out, rest = np.zeros_like(count), count + 2
    for _ in range(SCALE_STEPS):
        rest = rest * SCALE_STEP
        out, rest = out * SCALE_STEP + rest // total, rest % total
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _baseline(shares: np.ndarray, own: np.int64, peers: np.ndarray) -> np.ndarray:
    """Per peer: how far these shares differ from what the peer gives a term it lacks, beyond what ``own`` does."""
    out = np.zeros_like(peers)
    values, times = np.unique(shares, return_counts=True)
    step = max(1, 2_000_000 // len(peers))
    for i in range(0, len(values), step):
        out += (difference(values[i:i + step, None], peers) * times[i:i + step, None]).sum(axis=0)
    return out - len(shares) * difference(own, peers)


def _compare(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """One block of terms: summed differences of each two groups, and each group's leading terms."""
    lang, names, size = key[0].as_py(), groups["source"].combine_chunks(), groups.num_rows
    totals, kept_terms = groups["total"].to_numpy(), int(groups["terms"][0].as_py())
    result = {"source": [], "part": [], "item": [], "value": []}

    def put(source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> None:
        for name, column in zip(result, (source, pa.repeat(part, len(value)), item, pa.array(value, pa.int64())), strict=True):
            result[name].append(column)

    if not kept_terms:
        for g in range(size):
            put(pa.repeat(names[g], size - g - 1), "pair", names[g + 1:], np.zeros(size - g - 1, np.int64))
        return _table(lang, result)
    zero = np.array([share(np.zeros(1, np.int64), int(t) + 2 * kept_terms)[0] for t in totals])
    encoded = counts["term"].combine_chunks().dictionary_encode()
    term, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    peer, n = pc.index_in(counts["source"].combine_chunks(), value_set=names).to_numpy().astype(np.int64), counts["n"].to_numpy()
    order = np.lexsort((peer, term))
    term, peer, n = term[order], peer[order], n[order]
    p = np.zeros_like(n)
    by_peer = np.argsort(peer, kind="stable")
    cuts = np.searchsorted(peer[by_peer], np.arange(size + 1))
    rows = [by_peer[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for g, mine in enumerate(rows):
        p[mine] = share(n[mine], int(totals[g]) + 2 * kept_terms)
    first = np.searchsorted(term, np.arange(len(words) + 1))
    for g, mine in enumerate(rows):
        sums = _baseline(p[mine], zero[g], zero)
        sums[g + 1:] += len(words) * difference(zero[g], zero[g + 1:])
        # All later peers that hold one of this group's terms.
        length = first[term[mine] + 1] - mine - 1
        at = np.repeat(mine + 1 - np.concatenate([[0], np.cumsum(length)[:-1]]).astype(np.int64), length) + np.arange(length.sum())
        own, other, h = np.repeat(p[mine], length), p[at], peer[at]
        np.add.at(sums, h, difference(own, other) - difference(own, zero[h]) - difference(zero[g], other) + difference(zero[g], zero[h]))
        others = np.delete(np.arange(size), g)
        put(pa.repeat(names[g], size - 1), "pair", names.take(pa.array(others)), sums[others])
    if len(words):
        q = share(np.add.reduceat(n, first[:-1]), int(totals.sum()) + 2 * kept_terms)[term]
        above = np.flatnonzero(p > q)
        value = difference(p[above], q[above])
        place = np.empty(len(words), np.int64)
        place[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
        best = np.lexsort((place[term[above]], -value, peer[above]))
        group = peer[above][best]
        best = best[np.arange(len(best)) - np.searchsorted(group, group) < TOP_TERMS]
        put(names.take(pa.array(peer[above][best])), "term", words.take(pa.array(term[above][best])), value[best])
    return _table(lang, result)


def _table(lang: str, result: dict[str, list]) -> pa.Table:
    columns = [pa.chunked_array(result[f.name], f.type) for f in FOUND if f.name != "lang"]
    return pa.Table.from_arrays([pa.chunked_array([pa.repeat(lang, len(columns[0]))]), *columns], schema=FOUND)


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(lang, source, part, item, value, rank): how far each source stands from each other source of its language
    (part ``pair``), and the terms it uses most beyond the language's share (part ``term``, the first ten).

    Terms are runs of letters in at least ``least_docs`` documents of the language. A null text, language or
    source is read as empty; empty texts make their group known. Repeated rows count as documents. Ties are
    ranked by the item. Other columns are not read. No documents give no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = texts.mapInArrow(_counted, "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    kept = stage(counts.select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("all_docs"),
                               F.row_number().over(of_term.orderBy("source")).alias("nth"))
                 .filter(F.col("term").isNull() | (F.col("all_docs") >= least_docs))
                 .select("lang", "source", "term", "n", (F.col("term").isNotNull() & (F.col("nth") == 1)).cast("long").alias("terms")), "terms")
    blocks = kept.count() // BLOCK_ROWS + 1
    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("terms").alias("terms")) \
        .withColumn("terms", F.sum("terms").over(Window.partitionBy("lang"))) \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    rows = kept.filter("term is not null").select("lang", "source", "term", "n", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"))
    found = stage(rows.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, part string, item string, value long"), "differences")
    pairs = found.filter("part = 'pair'").groupBy("lang", F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b")) \
        .agg(F.sum("value").alias("value")) \
        .select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                          F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("x"), "value") \
        .select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    ranked = pairs.unionByName(found.filter("part = 'term'")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_sources(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of the documents differ in their words."""
    return audit_sources(spark.read.parquet(f"{base}/documents.parquet"))
