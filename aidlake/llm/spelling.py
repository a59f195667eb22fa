"""Groups of words that are spelled almost alike.

Two words are near if one letter inserted, deleted or replaced turns one into the other. Every prefix of a
word is a node of a trie, every suffix a node of the trie of reversed words. With its nodes numbered, a word
that skips one letter is a pair of integers: the node before the letter and the node after it. Words that
replace a letter share such a pair, and a word without the letter has the same pair with nothing skipped. So
all near words meet in groups of equal pairs, none else does, and no group exceeds the alphabet.

Shallow nodes are numbered by their letters; only nodes deeper than ``PACKED`` letters need a dictionary.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
LEAST_LETTERS = 7
LEAST_TIMES = 2
# A word's form is a near word at least so many times as frequent.
FORM_TIMES = 10
# Letters whose numbers fit in 63 bits.
PACKED = 9
# Rows of one Arrow batch.
BATCH = 50_000


def _deep_nodes(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, reversed, depth, key) of every node of a word that lies deeper than the packed ones.

    The key is a digest carried on from letter to letter, so a long word costs no more than its length.
    """
    for batch in stream:
        for word in batch["word"].to_pylist():
            out = []
            for back in (False, True):
                letters, digest = (word[::-1] if back else word), b""
                for depth, letter in enumerate(letters, 1):
                    digest = hashlib.sha256(digest + (letters[:depth] if depth == PACKED else letter).encode()).digest()[:16] \
                        if depth >= PACKED else b""
                    if depth > PACKED:
                        out.append((word, back, depth, digest))
            for start in range(0, len(out), BATCH):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out[start:start + BATCH], strict=True)],
                                                 names=["word", "back", "depth", "key"])


def _skipped(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (node before, node after) of every word, with one letter skipped and with none."""
    code = {letter: i for i, letter in enumerate(LETTERS, 1)}
    base = len(LETTERS) + 1

    def numbers(letters: str, deep: dict[int, int]) -> list[int]:
        out = [0]
        for depth, letter in enumerate(letters, 1):
            out.append(out[-1] * base + code[letter] if depth <= PACKED else deep[depth])
        return out

    names = ["before", "after", "word", "n", "whole", "last"]
    rows: list[tuple] = []
    for batch in stream:
        for word, n, nodes in zip(*(batch[c].to_pylist() for c in ("word", "n", "nodes")), strict=True):
            deep = ({}, {})
            for x in nodes or []:
                deep[x["back"]][x["depth"]] = x["node"]
            before, after = numbers(word, deep[0]), numbers(word[::-1], deep[1])[::-1]
            for i, letter in enumerate(word):
                rows.append((before[i], after[i], word, n, True, False))
                # Any letter of a run of equal ones can be deleted with the same result; the last one stands for all.
                rows.append((before[i], after[i + 1], word, n, False, word[i + 1:i + 2] != letter))
            rows.append((before[-1], 0, word, n, True, False))
            while len(rows) >= BATCH:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[:BATCH], strict=True)], names=names)
                del rows[:BATCH]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best) for distinct ``words`` (word, n): how many others are near, and the most frequent of
    them as (-n, word); of equally frequent ones the first in code-point order. Words are of the letters above."""
    deep = words.filter(F.length("word") > PACKED).select("word").mapInArrow(
        _deep_nodes, "word string, back boolean, depth long, key binary")
    # The table fixes the numbers. Those of deep nodes are negative, so they never meet a packed one.
    nodes = stage(deep.select("back", "depth", "key").distinct().withColumn("node", -1 - F.monotonically_increasing_id()), "nodes")
    of_word = deep.join(nodes, ["back", "depth", "key"]).groupBy("word").agg(
        F.collect_list(F.struct("back", "depth", "node")).alias("nodes"))
    pairs = words.join(of_word, "word", "left").select("word", "n", "nodes").mapInArrow(
        _skipped, "before long, after long, word string, n long, whole boolean, last boolean")
    # One whole word at most, and one word per letter of the alphabet.
    groups = pairs.groupBy("before", "after").agg(F.collect_list(F.struct(
        (-F.col("n")).alias("rank"), "word", "whole", "last")).alias("members")).filter(F.size("members") > 1)
    near = lambda x, y: (x["word"] != y["word"]) & ((~x["whole"] & ~y["whole"]) | (x["whole"] & y["last"]) | (y["whole"] & x["last"]))
    met = groups.select(F.explode(F.transform("members", lambda x: F.struct(
        x["word"].alias("word"), (-x["rank"]).alias("n"), F.filter("members", lambda y: near(x, y)).alias("near")))).alias("x")) \
        .select("x.word", "x.n", F.size("x.near").cast("long").alias("n_near"),
                F.array_min(F.transform("x.near", lambda y: F.struct(y["rank"].alias("rank"), y["word"].alias("word")))).alias("best"))
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rank: long, word: string>").alias("best"))
    return met.filter("n_near > 0").unionByName(none).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def group_variants(words: DataFrame, times: int = FORM_TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct ``words`` (word, n).

    ``form`` is the most frequent near word, if at least ``times`` as frequent as the word itself; ``root`` is
    where following the forms ends, the word itself if it has none.
    """
    found = near_words(stage(words, "words"))
    usual = -F.col("best.rank") >= times * F.col("n")
    forms = stage(found.select("word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"),
                               F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    # Each step multiplies the frequency, so chains are short, and every round doubles the steps taken.
    most = forms.agg(F.max("form_n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word) of every run of at least ``least`` letters in the texts, A-Z in lower case.

    Null and empty texts have none; repeated rows give theirs again. Other columns are not read.
    """
    runs = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{least},}}+"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def frequent_words(runs: DataFrame, letters: int = LEAST_LETTERS, times: int = LEAST_TIMES) -> DataFrame:
    """(word, n) of the words with at least so many letters that occur at least so many times."""
    return runs.filter(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= times)
