"""Groups of records that describe the same thing in almost the same words, on the same date, for about the same money.

Two records are alike if their title words differ by at most one word each and their amounts lie in
the same or neighbouring steps of a fine scale. Each record is put into bands that all records like
it share: its words with each one left out in turn, beside the amount's step and the one below. Within
a band, everyone is linked to the first record only, so a band never becomes pairs however many it holds,
and a title that a third of all records carry costs one link each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import col_of
from .graph import component_roots

# Words that two different titles must share.
LEAST_SHARED = 3
# Ratio of neighbouring steps of the scale of amounts.
AMOUNT_STEP = 1.05


def title_words(title) -> Column:
    """The distinct words of a title in order; case and punctuation do not matter."""
    words = F.split(F.lower(F.coalesce(col_of(title), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: F.length(w) > 0)))


def word_bands(words: Column, least: int = LEAST_SHARED) -> Column:
    """Digests of the words as they are and with each one left out, if at least ``least`` stay."""
    digest = lambda w: F.xxhash64(F.array_join(w, " "))
    shorter = F.when(F.size(words) > least, F.transform(words, lambda x: digest(F.array_remove(words, x))))
    return F.array_distinct(F.concat(F.array(digest(words)), F.coalesce(shorter, F.array().cast("array<bigint>"))))


def amount_bands(amount: Column, step: float = AMOUNT_STEP) -> Column:
    """The amount's step on a logarithmic scale and the one below it; amounts up to zero have steps of their own."""
    at = F.floor(F.log(F.abs(amount)) / math.log(step)).cast("bigint")
    return F.when(F.coalesce(amount, F.lit(0.0)) > 0, F.array(at, at - 1)).otherwise(F.array(F.lit(None).cast("bigint")))


def alike_groups(records: DataFrame, words: str = "words", amount: str = "amount", exact: tuple[str, ...] = ()) -> DataFrame:
    """(record_id, group_id) of the records that have others like them; group_id is the least record_id of the group.

    The columns ``exact`` must be equal, nulls included. Records without words stay out. A group holds all
    records that a chain of alike ones joins.
    """
    banded = records.filter(F.size(words) > 0).select("record_id", *exact, amount, F.explode(word_bands(F.col(words))).alias("_words")) \
        .select("record_id", *exact, "_words", F.explode(amount_bands(F.col(amount))).alias("_amount"))
    key = F.xxhash64(F.struct(*exact, "_words", "_amount"))
    # Band digests become nodes of the graph below all record ids, so each record needs one link per band and no join.
    links = banded.select(F.col("record_id").cast("string").alias("src"), F.concat(F.lit("band "), key.cast("string")).alias("dst"))
    shared = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("dst")
    roots = component_roots(links.join(shared, "dst", "left_semi")).filter(~F.col("node").startswith("band "))
    groups = roots.groupBy("root").agg(F.min(F.col("node").cast("bigint")).alias("group_id"))
    return roots.join(groups, "root").select(F.col("node").cast("bigint").alias("record_id"), "group_id")
