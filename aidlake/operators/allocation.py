"""Weights and proportional allocation of transactions.

A transaction and the sectors and geographies of its activity live in the same
record, so weights are computed with array functions on the record and the
split is a generator on the transaction row: no join on activity keys, no
window shuffle, and a publisher with a third of all records costs no more than
its share of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.values import strip, to_number
from ..sources.codelists import Decoder

A = "//iati-activity/"

DEFAULT_VOCABULARY = "1"


def _indexed(arr: Column) -> Column:
    """Array items paired with their 0-based position."""
    return F.transform(F.coalesce(arr, F.array()), lambda x, i: F.struct(x.alias("x"), i.alias("i")))


def _pct(c: Column) -> Column:
    """Percentage as a number, null (or not a number) read as 100."""
    return F.coalesce(to_number(c), F.lit(100.0))


def sector_weight_items(rec: Column, link: Column, dec: Decoder) -> Column:
    """Activity sectors usable as weights: vocabulary absent or default, non-zero percentage.

    Items: ``_link, code, codename, percentage`` (links keep the sector's position).
    """
    items = F.filter(_indexed(rec["sector"]),
                     lambda e: e["x"]["@vocabulary"].isNull() | (e["x"]["@vocabulary"] == DEFAULT_VOCABULARY))
    items = F.transform(items, lambda e: F.struct(
        F.concat_ws(".", link, F.lit("sector"), e["i"].cast("string")).alias("_link"),
        e["x"]["@code"].alias("code"),
        dec.name(A + "sector/@code", e["x"]["@code"], {"@vocabulary": e["x"]["@vocabulary"]}).alias("codename"),
        _pct(e["x"]["@percentage"]).alias("percentage"),
    ))
    return F.filter(items, lambda s: s["percentage"] != 0)


def country_total(rec: Column) -> Column:
    """Sum of recipient-country percentages (null read as 100); null when none."""
    countries = F.coalesce(rec["recipient-country"], F.array())
    return F.when(F.size(countries) > 0,
                  F.aggregate(countries, F.lit(0.0), lambda acc, c: acc + _pct(c["@percentage"])))


def geography_weight_items(rec: Column, link: Column, dec: Decoder) -> Column:
    """Countries plus default-vocabulary regions (only without full country coverage).

    Items: ``_link, locationtype, country_code, country_codename, region_code,
    region_codename, percentage``; zero percentages are dropped.
    """
    countries = F.transform(_indexed(rec["recipient-country"]), lambda e: F.struct(
        F.concat_ws(".", link, F.lit("recipientcountry"), e["i"].cast("string")).alias("_link"),
        F.lit("country").alias("locationtype"),
        e["x"]["@code"].alias("country_code"),
        dec.name(A + "recipient-country/@code", e["x"]["@code"]).alias("country_codename"),
        F.lit("").alias("region_code"), F.lit("").alias("region_codename"),
        _pct(e["x"]["@percentage"]).alias("percentage"),
    ))
    full = F.coalesce(country_total(rec) >= 100, F.lit(False))
    regions = F.filter(_indexed(rec["recipient-region"]),
                       lambda e: (e["x"]["@vocabulary"].isNull() | (e["x"]["@vocabulary"] == DEFAULT_VOCABULARY))
                       & ~full)
    regions = F.transform(regions, lambda e: F.struct(
        F.concat_ws(".", link, F.lit("recipientregion"), e["i"].cast("string")).alias("_link"),
        F.lit("region").alias("locationtype"),
        F.lit("").alias("country_code"), F.lit("").alias("country_codename"),
        e["x"]["@code"].alias("region_code"),
        dec.name(A + "recipient-region/@code", e["x"]["@code"], {"@vocabulary": e["x"]["@vocabulary"]})
        .alias("region_codename"),
        _pct(e["x"]["@percentage"]).alias("percentage"),
    ))
    return F.filter(F.concat(countries, regions), lambda g: g["percentage"] != 0)


def total(items: Column) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda acc, s: acc + s["percentage"])


def own_primary_sector(tx: Column, dec: Decoder) -> Column:
    """First sector on the transaction itself with vocabulary absent, empty or default."""
    chosen = F.filter(F.coalesce(tx["sector"], F.array()),
                      lambda s: s["@vocabulary"].isNull() | s["@vocabulary"].isin("", DEFAULT_VOCABULARY))
    first = F.try_element_at(chosen, F.lit(1))
    return F.when(first.isNotNull(), F.struct(
        first["@code"].alias("code"),
        dec.name(A + "transaction/sector/@code", first["@code"], {"@vocabulary": first["@vocabulary"]})
        .alias("codename"),
    ))


def split_items(apply: Column, items: Column, fields: list[str]) -> Column:
    """Parts of one dimension: the weight items with ``frac`` = share of the
    total when ``apply`` holds, else a single neutral part (frac null)."""
    tot = total(items)
    parts = F.transform(items, lambda s: F.struct(*[s[f].alias(f) for f in fields],
                                                  (s["percentage"] / tot).alias("frac")))
    neutral = F.array(F.struct(*[F.lit(None).cast("string").alias(f) for f in fields],
                               F.lit(None).cast("double").alias("frac")))
    use = apply & (F.size(items) > 0) & (tot != 0)
    return F.when(use, parts).otherwise(neutral)
