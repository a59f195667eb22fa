"""Mixing sources to target weights, by whole copies of documents.

Every source gets a share of the mix in words. To meet it, each of its documents
should occur ``target / source size`` times, which is rarely a whole number. The
whole part is taken as it is; the fraction is rounded by the pivotal method: two
documents at a time, one passes words to the other, in a random direction and
with fair odds, until one of their fractions is 0 or 1. The words taken stay the
same throughout, so a source misses its target by less than one document.

The pairing runs inside small blocks of documents, each of which leaves one
document with a fraction. Those meet in blocks of the next level, and so on: a
reduction tree whose depth grows with the logarithm of the largest source, with
no source ever in one task. All of it is DataFrame expressions, and every random
choice is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
BLOCK = 256
SEED = 17
#: White space between words, as a character class of the regular expressions used here.
BLANK = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than white space."""
    inner = F.regexp_replace(text, f"^{BLANK}+|{BLANK}+$", "")
    return F.when(F.length(inner) > 0, F.size(F.split(inner, f"{BLANK}+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """(source, source_size, target) for each row (source, source_size) of ``sizes``.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``share`` of all words by them. No target exceeds ``most`` times its source's
    size; what is over is shared again among the others.

    The capped sources are those with the least size for their weight, so one
    running sum over the sources in that order finds where capping ends.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)) \
        .withColumn("cap", F.col("source_size") * F.lit(most))
    everyone = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source") \
        .rowsBetween(Window.unboundedPreceding, -1)
    spent, used = F.coalesce(F.sum("cap").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = (F.sum("source_size").over(everyone) * share - spent) / (F.sum("weight").over(everyone) - used)
    rated = weighed.withColumn("rate", rate).withColumn("full", F.col("cap") <= F.col("rate") * F.col("weight"))
    level = F.max(F.when(~F.col("full"), F.col("rate"))).over(everyone)
    return rated.withColumn("level", level).select(
        "source", "source_size",
        F.when(F.col("full") | F.col("level").isNull(), F.col("cap")).otherwise(F.col("weight") * F.col("level")).alias("target"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _pivot(state: Column, item: Column, level: int) -> Column:
    """One meeting of the document held so far with the next one; settled ones join ``done``."""
    held = state["held"]

    def meet(m: Column) -> Column:
        # m.up: words the next document can pass to the held one; m.down: the other way.
        up = m["draw"] * (m["up"] + m["down"]) < m["down"]
        moved = F.when(up, m["up"]).otherwise(-m["down"])
        first = held["part"] + moved / held["size"]
        second = item["part"] - moved / item["size"]
        held_done = F.when(up, held["size"] * (1 - held["part"]) <= item["size"] * item["part"]) \
            .otherwise(held["size"] * held["part"] <= item["size"] * (1 - item["part"]))
        taken = F.when(held_done, up).otherwise(~up)
        return F.struct(
            F.struct(F.when(held_done, item["key"]).otherwise(held["key"]).alias("key"),
                     F.when(held_done, item["size"]).otherwise(held["size"]).alias("size"),
                     F.least(F.greatest(F.when(held_done, second).otherwise(first), F.lit(0.0)), F.lit(1.0)).alias("part"))
            .alias("held"),
            F.concat(state["done"], F.array(F.struct(
                F.when(held_done, held["key"]).otherwise(item["key"]).alias("key"),
                taken.cast("long").alias("extra")))).alias("done"))

    draw = F.pmod(F.xxhash64(held["key"], item["key"], F.lit(SEED + level)), F.lit(1 << 40)) / float(1 << 40)
    room = F.struct(F.least(held["size"] * (1 - held["part"]), item["size"] * item["part"]).alias("up"),
                    F.least(held["size"] * held["part"], item["size"] * (1 - item["part"])).alias("down"),
                    draw.alias("draw"))
    return _let(room, meet)


def round_fractions(items: DataFrame) -> DataFrame:
    """(key, extra) for each row (source, key, size, part): 1 if the fraction ``part`` is rounded up, else 0.

    Keys are distinct; sizes and fractions are above 0. Each source's sum of
    size * extra comes within one document's size of its sum of size * part.
    """
    settled, level = [], 0
    items = items.select("source", "key", F.col("size").cast("double").alias("size"), "part")
    while True:
        counts = items.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
        most = counts.agg(F.max("blocks")).first()[0] or 0
        block = F.pmod(F.xxhash64("key", F.lit(SEED * 31 + level)), F.col("blocks"))
        placed = items.join(counts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        # Large documents meet first: the small ones after them can still absorb what is left over.
        members = F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), "key", "size", "part")))
        groups = placed.groupBy("source", block.alias("block")).agg(members.alias("all"))
        first = F.col("all")[0]
        start = F.struct(F.struct(first["key"].alias("key"), first["size"].alias("size"), first["part"].alias("part")).alias("held"),
                         F.array().cast("array<struct<key: string, extra: bigint>>").alias("done"))
        met = F.aggregate(F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), start,
                          lambda state, item: _pivot(state, item, level))
        result = stage(groups.select("source", met.alias("met")), "pivots")
        settled.append(result.select(F.explode("met.done").alias("x")).select("x.*"))
        items = result.select("source", "met.held.key", "met.held.size", "met.held.part")
        if most <= 1:
            # One document a source still has a fraction; it goes to the nearer side.
            settled.append(items.select("key", (F.col("part") >= 0.5).cast("long").alias("extra")))
            return reduce(DataFrame.unionByName, settled)
        level += 1


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """One row per document: id, th (hash of the text), size (words), source, source_size, target (words wanted of its source), copies, taken.

    Null and empty texts have no words and one copy at most, which takes none. Null is a source
    of its own. Rows with the same id and text get the same number of copies, and
    count as one larger document. Other columns are not read. At most ``most``
    copies are taken of a document, rounded up.
    """
    rows = stage(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("th"), F.col(source_col).cast("string").alias("source"),
                             F.sha2(F.concat_ws(":", F.coalesce(F.col(id_col).cast("string"), F.lit("-")),
                                                F.xxhash64(F.col(text_col)), F.coalesce(F.col(source_col).cast("string"), F.lit("")),
                                                F.col(source_col).isNull().cast("int")), 256).substr(1, 24).alias("key"),
                             F.coalesce(word_count(F.col(text_col)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = stage(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most),
                    "targets").withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                          .otherwise(0.0))
    wanted = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    part = F.col("ratio") - F.floor("ratio")
    open_ = wanted.filter((F.col("size") > 0) & (part > 1e-9) & (part < 1 - 1e-9)).groupBy("source", "key") \
        .agg(F.sum("size").alias("size"), F.first(part).alias("part"))
    extra = round_fractions(open_)
    whole = F.when(part >= 1 - 1e-9, F.ceil("ratio")).otherwise(F.floor("ratio"))
    copies = (whole + F.coalesce("extra", F.lit(0))).cast("long")
    return wanted.join(extra, "key", "left").select(
        F.col("id").alias(id_col), "th", "size", F.col("source").alias(source_col), "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    out = mix(spark.read.parquet(f"{base}/documents.parquet"))
    return out.select("doc_id", "size", "source_size", "target", "taken", "copies")
