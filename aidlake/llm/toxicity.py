"""Toxicity of documents, learned from document labels by multiple-instance learning.

A document is a bag of sentences. Each sentence has a logistic score over hashed
character n-grams, and the document's score is their noisy-or: toxic if any
sentence is. Only documents carry labels; the fit decides which sentences explain
them, so the same scores then locate the offending sentences.

The fit uses a bounded sample: at most ``SAMPLE`` labelled documents, of which only
the grams that tell the labels apart (at most ``FEATURES``) reach the driver.
Scoring reads every text whole, where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from . import batches as B

SAMPLE = 30_000
FEATURES = 4_000
#: How much commoner a gram is among toxic documents than among others.
LIFT = 2
TABLE = 1 << 20
LENGTHS = (4, 5, 6)
THRESHOLD = 0.3
MULTIPLIER = np.uint32(0x9E3779B1)
ENDS = b".!?\n"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the grams that matter, and the score of a sentence without any."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


# ------------------------------------------------------------------ features

def _lowered(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; all white space as a blank, so that grams see word edges."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    return table[data]


def _grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, the table slot of the gram that starts at each byte."""
    low = _lowered(data).astype(np.uint32)
    h = np.zeros(len(low), np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        n = len(low) - length + 1
        if n <= 0:
            return
        h = h[:n] * MULTIPLIER + low[length - 1:] + np.uint32(1)
        if length in LENGTHS:
            mixed = (h ^ (h >> np.uint32(15))) * MULTIPLIER
            yield (mixed >> np.uint32(12)).astype(np.int64)


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start of every sentence, its document); every document has one at least."""
    table = np.zeros(256, bool)
    table[list(ENDS)] = True
    ends = np.flatnonzero(table[data]) + 1
    inner = ends[(ends < len(data)) & ~np.isin(ends, offsets)]
    starts = np.concatenate([offsets[:-1], inner])
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, inner, "right") - 1])
    order = np.lexsort((starts, owner))
    return starts[order], owner[order]


def _counts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of this partition have each gram."""
    totals = np.zeros((2, TABLE), np.int64)
    for batch in stream:
        texts, labels = B.as_bytes(batch["text"]), batch["toxic"].to_numpy()
        for text, label in zip(texts, labels, strict=True):
            data = np.frombuffer(text.as_py(), np.uint8)
            for slots in _grams(data):
                seen = np.zeros(TABLE, bool) if len(slots) > TABLE // 8 else None
                if seen is None:
                    totals[label, np.unique(slots)] += 1
                else:
                    seen[slots] = True
                    totals[label] += seen
    used = np.flatnonzero(totals.sum(0) > 0)
    yield pa.record_batch([pa.array(used), pa.array(totals[0, used]), pa.array(totals[1, used])],
                          names=["gram", "clean", "toxic"])


def _bags(grams: np.ndarray):
    """Per document: its sentences' chosen grams, as parallel lists; a sentence without any is only counted."""
    slot = np.full(TABLE, -1, np.int64)
    slot[grams] = np.arange(len(grams))

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts, labels = B.as_bytes(batch["text"]), batch["toxic"]
            rows: tuple[list, list, list] = ([], [], [])
            for text in texts:
                data = np.frombuffer(text.as_py(), np.uint8)
                starts, _ = sentences(data, np.array([0, len(data)]))
                at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for slots in _grams(data):
                    hit = np.flatnonzero(slot[slots] >= 0)
                    at.append(np.searchsorted(starts, hit, "right") - 1)
                    which.append(slot[slots[hit]])
                for column, value in zip(rows, (len(starts), np.concatenate(at), np.concatenate(which)), strict=True):
                    column.append(value)
            yield pa.record_batch([labels, pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.list_(pa.int32())),
                                   pa.array(rows[2], pa.list_(pa.int32()))], names=["toxic", "n", "sentence", "gram"])

    return run


# ------------------------------------------------------------------ fit

def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def noisy_or_fit(labels: np.ndarray, count: np.ndarray, bag: np.ndarray, sentence: np.ndarray, gram: np.ndarray,
                 size: int, rounds: int = 400, rate: float = 0.08, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that make the documents' noisy-or likeliest, by full-batch adaptive gradient steps.

    ``bag`` and ``sentence`` place each gram occurrence; ``count`` is each document's number of sentences.
    """
    key, row = np.unique(bag * (int(count.max(initial=0)) + 1) + sentence, return_inverse=True)
    owner = key // (int(count.max(initial=0)) + 1)
    plain = count - np.bincount(owner, minlength=len(labels))  # sentences without any chosen gram
    weights, bias = np.zeros(size), -6.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        score = bias + np.bincount(row, weights[gram], minlength=len(key))
        clean = np.bincount(owner, _softplus(score), minlength=len(labels)) + plain * _softplus(np.array(bias))
        clean = np.clip(clean, 1e-12, 500)  # minus log of the chance that no sentence is toxic
        slope = np.where(labels == 1, -1 / np.expm1(clean), 1.0) / len(labels)
        each = slope[owner] / (1 + np.exp(-score))
        gradient = np.append(np.bincount(gram, each[row], minlength=size) + decay * weights / 10,
                             each.sum() + (slope * plain).sum() / (1 + np.exp(-bias)))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], min(float(bias - move[-1]), -1.0)
    return weights, bias


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from documents labelled 0 or 1; other labels are left out.

    ``labelled`` should hold at most about ``SAMPLE`` rows. Without any toxic row
    the model gives every sentence the same low score.
    """
    rows = stage(labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic"))
                 .filter(F.col("toxic").isin(0, 1)), "labelled")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    positive, negative = sizes.get(1, 0), sizes.get(0, 0)
    if not positive or not negative:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 3.0 if positive else -12.0)
    share = (F.col("toxic") / positive, F.col("clean") / negative)
    pooled = (F.col("toxic") + F.col("clean")) / (positive + negative)
    spread = F.sqrt(pooled * (1 - pooled) * (1 / positive + 1 / negative) + 1e-12)
    chosen = rows.mapInArrow(_counts, "gram long, clean long, toxic long").groupBy("gram") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .withColumn("strength", (share[0] - share[1]) / spread).filter(F.col("strength") > 4).filter(share[0] >= LIFT * share[1]) \
        .orderBy(F.desc("strength"), "gram").limit(FEATURES).collect()
    grams = np.array([r["gram"] for r in chosen], np.int64)
    bags = rows.mapInArrow(_bags(grams), "toxic int, n long, sentence array<int>, gram array<int>").toArrow()
    labels, count = bags["toxic"].to_numpy(), bags["n"].to_numpy()
    lists = [bags[c].combine_chunks() for c in ("sentence", "gram")]
    sentence, gram = (np.asarray(x.flatten()).astype(np.int64) for x in lists)
    bag = np.repeat(np.arange(len(labels)), np.asarray(lists[0].value_lengths()))
    weights, bias = noisy_or_fit(labels, count, bag, sentence, gram, len(grams))
    return ToxicityModel(grams, weights, bias)


# ------------------------------------------------------------------ scores

def _scores(model: ToxicityModel, threshold: float):
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TABLE, np.float32)
        table[model.grams] = model.weights
        for batch in stream:
            texts = B.as_bytes(batch["text"])
            for a, b in B.slices(texts):
                data, offsets = B.buffer(texts[a:b])
                starts, owner = sentences(data, offsets)
                logit = np.full(len(starts), model.bias)
                room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
                for length, slots in zip(LENGTHS, _grams(data), strict=False):
                    value = table[slots]
                    hit = np.flatnonzero(value)
                    hit = hit[room[hit] >= length]
                    np.add.at(logit, np.searchsorted(starts, hit, "right") - 1, value[hit])
                clean = _softplus(logit)
                score = -np.expm1(-np.bincount(owner, clean, minlength=b - a))
                found = np.flatnonzero(-np.expm1(-clean) >= threshold)
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                ends = np.append(starts[1:], len(data))
                base = letters[offsets[owner[found]]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(letters[starts[found]] - base), pa.array(letters[ends[found]] - base),
                     pa.array(-np.expm1(-clean[found]))], ["start", "stop", "score"])
                cuts = np.searchsorted(owner[found], np.arange(b - a + 1)).astype(np.int32)
                yield pa.record_batch([batch["row"][a:b], pa.array(score), pa.ListArray.from_arrays(pa.array(cuts), spans)],
                                      names=["row", "score", "sentences"])

    return run


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """(row, score, sentences): each input row as a struct, so that no column name can clash; its score from 0 to 1;
    and the character ranges of sentences that reach ``threshold`` alone.

    A null or empty text counts as one sentence without words.
    """
    schema = f"row {docs.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}, " \
             "score double, sentences array<struct<start: long, stop: long, score: double>>"
    return docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(_scores(model, threshold), schema)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def label_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> DataFrame:
    """At most ``limit`` labelled documents (text, toxic), the first in a hashed order of ids, none held out."""
    chosen = labels.filter(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id") \
        .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity and its offending sentences."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = fit(label_sample(docs, spark.read.parquet(f"{base}/labels.parquet")))
    return score(docs, model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
