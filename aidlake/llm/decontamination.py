"""Benchmark passages in documents, whole or slightly changed.

A passage counts as found if a window of the item's size in words shares at least
0.8 of the item's five-word shingles, each weighted by how often it occurs.

Moving a window right to its first shared shingle never lowers what it shares, so
only windows that start at one are tried, or the last one of the document. Shared
shingles are found by one hash lookup each, in any order, and a window with too few
of them to reach the similarity is left out. Each other window gets a SimHash fingerprint.
Cut into ``RADIUS + 1`` blocks, two fingerprints within the radius agree on at least
one, so an equality join on (item, block, value) finds all of them, and the exact
similarity decides. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage

SHINGLE = 5
SIMILARITY = 0.8
#: Differing bits allowed. At a similarity of 0.8 about 10 of 64 bits differ, with a deviation of 3.
RADIUS = 20
#: Benchmark shingles up to which the lookup table is sent to every task; beyond, both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column) -> Column:
    """Hash of every run of SHINGLE words, in order; null if there are fewer words or no text."""
    return F.transform(F.array(words(text)), lambda w: F.when(F.size(w) >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.size(w) - SHINGLE + 1), lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))))[0]


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash: the bits set in more than half of the hashes."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.call_function("getbit", h, b).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda value, b: value.bitwiseOR(bit(b)))


def blocks(value: Column, count: int = RADIUS + 1) -> Column:
    """(block, bits) of each of ``count`` blocks of a fingerprint."""
    edges = [64 * i // count for i in range(count + 1)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(value, edges[i]).bitwiseAND(
        F.lit((1 << edges[i + 1] - edges[i]) - 1)).alias("bits")) for i in range(count)])


def similarity(a: Column, b: Column) -> Column:
    """Shared part of two lists of hashes, each hash weighted by how often it occurs."""
    def times(x: Column, h: Column) -> Column:
        return F.size(F.filter(x, lambda y: y == h))

    common = F.aggregate(F.array_distinct(F.array_intersect(a, b)), F.lit(0),
                         lambda n, h: n + F.least(times(a, h), times(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def window_starts(places: Column, length: Column, count: Column, least: float) -> Column:
    """Starts of the windows of ``length`` shingles that can reach the similarity ``least``.

    ``places`` are the sorted places of the shared shingles among the document's ``count``.
    """
    needed = F.greatest(F.ceil(least * (length + F.least(length, count)) / (1 + least) - 1e-9), F.lit(1)).cast("int")
    full = F.filter(places, lambda at, i: F.coalesce(F.get(places, i + needed - 1) < at + length, F.lit(False)))
    return F.array_distinct(F.transform(full, lambda at: F.greatest(F.least(at, count - length), F.lit(0))))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """(id, th, item_id, similarity, start_word, n_words): the best window of each item in each document that holds it.

    ``th`` is the hash of the text and tells rows with the same id apart; equal rows
    are listed once. Documents without a passage are absent. Null and short texts
    hold nothing, and items under five words are not searched. Other columns are
    not read.
    """
    wanted = items.select(F.col(item_id_col).alias("item_id"), shingles(F.col(item_text_col)).alias("item")) \
        .filter(F.size("item") > 0).dropDuplicates(["item_id", "item"])
    wanted = stage(wanted.withColumn("print", fingerprint(F.col("item"))), "items")
    lookup = stage(wanted.select("item_id", F.size("item").alias("length"), F.explode("item").alias("hash"))
                   .groupBy("hash").agg(F.collect_set(F.struct("item_id", "length")).alias("spots")), "lookup")
    if lookup.count() <= BROADCAST_ROWS:
        lookup = F.broadcast(lookup)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("th"), F.col(text_col).alias("text"))
    found = rows.select("id", "th", shingles(F.col("text")).alias("doc")) \
        .select("id", "th", F.size("doc").alias("count"), F.posexplode("doc").alias("at", "hash")).join(lookup, "hash") \
        .select("id", "th", "count", "at", F.explode("spots").alias("spot"))
    shared = found.groupBy("id", "th", "count", "spot.item_id", "spot.length") \
        .agg(F.array_sort(F.collect_set("at")).alias("places"))
    spots = stage(shared.select("id", "th", "item_id", "length", F.explode(window_starts(
        F.col("places"), F.col("length"), F.col("count"), least)).alias("start")), "windows")
    per_text = spots.groupBy("id", "th").agg(F.collect_set(F.struct("item_id", "length", "start")).alias("spots"))
    texts = rows.withColumnsRenamed({"id": "i", "th": "t"}).join(
        per_text, F.col("i").eqNullSafe(F.col("id")) & (F.col("t") == F.col("th")))
    cut = texts.select("id", "th", shingles(F.col("text")).alias("doc"), "spots").select(
        "id", "th", F.explode(F.transform("spots", lambda s: F.struct(
            s["item_id"].alias("item_id"), s["start"].alias("start"),
            F.slice("doc", s["start"] + 1, s["length"]).alias("window")))).alias("x")).select("id", "th", "x.*")
    cut = stage(cut.distinct().withColumn("print", fingerprint(F.col("window"))), "prints")
    left = cut.select("*", F.explode(blocks(F.col("print"))).alias("b")).select("*", "b.*").drop("b")
    right = wanted.select(F.col("item_id").alias("item_id"), "item", F.col("print").alias("item_print"),
                          F.explode(blocks(F.col("print"))).alias("b")).select("item_id", "item", "item_print", "b.*")
    near = left.join(right, ["item_id", "block", "bits"]) \
        .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS) \
        .select("id", "th", "item_id", "start", "window", "item").distinct()
    scored = near.select("id", "th", "item_id", "start", (F.size("window") + SHINGLE - 1).alias("n_words"),
                         similarity(F.col("window"), F.col("item")).alias("similarity")).filter(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_words"))
    return scored.groupBy("id", "th", "item_id").agg(best.alias("best")).select(
        F.col("id").alias(id_col), "th", "item_id", "best.similarity", (-F.col("best.start")).alias("start_word"), "best.n_words")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return find_passages(spark.read.parquet(f"{base}/documents.parquet"),
                         spark.read.parquet(f"{base}/benchmark.parquet")).drop("th")
