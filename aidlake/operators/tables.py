"""Named output tables of activity and organisation records.

Each child table is one ``posexplode`` of a repeated element of the upgraded
record; keys and inherited columns are carried through the generator, so no
table needs a join to find its parent. Codes are decoded with map literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.values import collapse_narratives, strip, to_datetime, to_number
from ..sources.codelists import Decoder

A = "//iati-activity/"
O = "//iati-organisation/"

INHERITED = ["_link_activity", "iatiidentifier", "reportingorg_ref", "dataset", "prefix"]


def link_name(element: str) -> str:
    """Table-name form of an element name: hyphens removed, lower case."""
    return element.replace("-", "").lower()


def activity_base(records: DataFrame) -> DataFrame:
    """Record rows with their keys and the columns children inherit."""
    ident = strip(F.col("record")["iati-identifier"])
    return records.select(
        "record_id", "file_path",
        F.col("record_id").cast("string").alias("_link"),
        F.col("record_id").cast("string").alias("_link_activity"),
        F.when(ident != "", ident).alias("iatiidentifier"),
        F.col("record")["reporting-org"]["@ref"].alias("reportingorg_ref"),
        "dataset", "prefix", "record",
    )


def children(base: DataFrame, element: str, parent_link: str = "_link", src: Column | None = None,
             keep: list[str] | None = None) -> DataFrame:
    """One row per occurrence of a repeated element, with a path key.

    ``_link`` = parent link + '.' + element name + '.' + 0-based position.
    """
    arr = src if src is not None else F.col("record")[element]
    keep = keep if keep is not None else INHERITED
    out = base.select(
        *[F.col(c) for c in keep], F.col(parent_link).alias("_parent_link"),
        F.posexplode(arr).alias("_pos", "item"),
    )
    return out.withColumn(
        "_link", F.concat_ws(".", F.col("_parent_link"), F.lit(link_name(element)), F.col("_pos").cast("string"))
    ).drop("_pos")


def last_date(dates: Column, type_code: str) -> Column:
    chosen = F.filter(dates, lambda d: (strip(d["@type"]) == type_code) & (strip(d["@iso-date"]) != ""))
    return to_datetime(F.try_element_at(chosen, F.lit(-1))["@iso-date"])


def activity_table(base: DataFrame, dec: Decoder) -> DataFrame:
    rec = F.col("record")
    status = rec["activity-status"]["@code"]
    dates = rec["activity-date"]
    return base.select(
        "_link", "_link_activity", "iatiidentifier", "dataset", "prefix", "reportingorg_ref",
        rec["@default-currency"].alias("defaultcurrency"),
        collapse_narratives(rec["title"]["narrative"]).alias("title_narrative"),
        status.alias("activitystatus_code"),
        dec.name(A + "activity-status/@code", status).alias("activitystatus_codename"),
        *[last_date(dates, code).alias(name) for code, name in P.PIVOTED_DATES.items()],
    )


def transaction_rows(base: DataFrame) -> DataFrame:
    """Transactions with the record columns they inherit (item = the transaction)."""
    return children(base, "transaction")


def transaction_table(base: DataFrame, dec: Decoder) -> DataFrame:
    t = F.col("item")
    ttype = t["transaction-type"]["@code"]
    country = t["recipient-country"]["@code"]
    region = t["recipient-region"]["@code"]
    return transaction_rows(base).select(
        "_link", "_link_activity", "iatiidentifier", "reportingorg_ref", "dataset", "prefix",
        t["@ref"].alias("ref"),
        ttype.alias("transactiontype_code"),
        dec.name(A + "transaction/transaction-type/@code", ttype).alias("transactiontype_codename"),
        to_datetime(t["transaction-date"]["@iso-date"]).alias("transactiondate_isodate"),
        to_number(t["value"]["$"]).alias("value"),
        t["value"]["@currency"].alias("value_currency"),
        to_datetime(t["value"]["@value-date"]).alias("value_valuedate"),
        collapse_narratives(t["description"]["narrative"]).alias("description_narrative"),
        country.alias("recipientcountry_code"),
        dec.name(A + "transaction/recipient-country/@code", country).alias("recipientcountry_codename"),
        region.alias("recipientregion_code"),
        dec.name(A + "transaction/recipient-region/@code", region,
                 {"@vocabulary": t["recipient-region"]["@vocabulary"]}).alias("recipientregion_codename"),
        t["provider-org"]["@provider-activity-id"].alias("providerorg_provideractivityid"),
    )


def sector_table(base: DataFrame, dec: Decoder) -> DataFrame:
    s = F.col("item")
    return children(base, "sector").select(
        "_link", *INHERITED,
        s["@code"].alias("code"), s["@vocabulary"].alias("vocabulary"),
        to_number(s["@percentage"]).alias("percentage"),
        dec.name(A + "sector/@code", s["@code"], {"@vocabulary": s["@vocabulary"]}).alias("codename"),
    )


def recipientcountry_table(base: DataFrame, dec: Decoder) -> DataFrame:
    c = F.col("item")
    return children(base, "recipient-country").select(
        "_link", *INHERITED,
        c["@code"].alias("code"), to_number(c["@percentage"]).alias("percentage"),
        dec.name(A + "recipient-country/@code", c["@code"]).alias("codename"),
    )


def recipientregion_table(base: DataFrame, dec: Decoder) -> DataFrame:
    r = F.col("item")
    return children(base, "recipient-region").select(
        "_link", *INHERITED,
        r["@code"].alias("code"), r["@vocabulary"].alias("vocabulary"),
        to_number(r["@percentage"]).alias("percentage"),
        dec.name(A + "recipient-region/@code", r["@code"], {"@vocabulary": r["@vocabulary"]}).alias("codename"),
    )


def participatingorg_table(base: DataFrame, dec: Decoder) -> DataFrame:
    o = F.col("item")
    return children(base, "participating-org").select(
        "_link", *INHERITED,
        o["@ref"].alias("ref"),
        o["@role"].alias("role"), dec.name(A + "participating-org/@role", o["@role"]).alias("rolename"),
        o["@type"].alias("type"), dec.name(A + "participating-org/@type", o["@type"]).alias("typename"),
        collapse_narratives(o["narrative"]).alias("narrative"),
    )


def activitydate_table(base: DataFrame, dec: Decoder) -> DataFrame:
    d = F.col("item")
    return children(base, "activity-date").select(
        "_link", *INHERITED,
        d["@type"].alias("type"), dec.name(A + "activity-date/@type", d["@type"]).alias("typename"),
        to_datetime(d["@iso-date"]).alias("isodate"),
    )


def budget_table(base: DataFrame, dec: Decoder) -> DataFrame:
    b = F.col("item")
    return children(base, "budget").select(
        "_link", *INHERITED,
        b["@type"].alias("type"), dec.name(A + "budget/@type", b["@type"]).alias("typename"),
        b["@status"].alias("status"), dec.name(A + "budget/@status", b["@status"]).alias("statusname"),
        to_datetime(b["period-start"]["@iso-date"]).alias("periodstart_isodate"),
        to_datetime(b["period-end"]["@iso-date"]).alias("periodend_isodate"),
        to_number(b["value"]["$"]).alias("value"),
        b["value"]["@currency"].alias("value_currency"),
        to_datetime(b["value"]["@value-date"]).alias("value_valuedate"),
    )


def transaction_sector_table(base: DataFrame, dec: Decoder) -> DataFrame:
    tx = transaction_rows(base).withColumnRenamed("_link", "_link_transaction")
    s = F.col("item")
    return children(tx, "sector", parent_link="_link_transaction", src=F.col("item")["sector"],
                    keep=["_link_transaction", *INHERITED]).select(
        "_link", "_link_transaction", *INHERITED,
        s["@code"].alias("code"), s["@vocabulary"].alias("vocabulary"),
        dec.name(A + "transaction/sector/@code", s["@code"], {"@vocabulary": s["@vocabulary"]}).alias("codename"),
    )


def result_indicator_periods(base: DataFrame) -> DataFrame:
    """Periods with their result and indicator (items ``period``, ``indicator``)."""
    res = children(base, "result").withColumnRenamed("_link", "_link_result").withColumnRenamed("item", "result")
    ind = children(res, "indicator", parent_link="_link_result", src=F.col("result")["indicator"],
                   keep=["_link_result", *INHERITED])
    ind = ind.withColumnRenamed("_link", "_link_result_indicator").withColumnRenamed("item", "indicator")
    per = children(ind, "period", parent_link="_link_result_indicator", src=F.col("indicator")["period"],
                   keep=["_link_result", "_link_result_indicator", "indicator", *INHERITED])
    return per.withColumnRenamed("item", "period")


def result_indicator_period_table(base: DataFrame) -> DataFrame:
    p = F.col("period")
    return result_indicator_periods(base).select(
        "_link", "_link_result", "_link_result_indicator", *INHERITED,
        to_datetime(p["period-start"]["@iso-date"]).alias("periodstart_isodate"),
        to_datetime(p["period-end"]["@iso-date"]).alias("periodend_isodate"),
    )


def location_table(base: DataFrame) -> DataFrame:
    loc = F.col("item")
    pos = loc["point"]["pos"]
    parts = F.split(strip(pos), r"\s+")
    two = F.size(parts) == 2
    return children(base, "location").select(
        "_link", *INHERITED,
        collapse_narratives(loc["name"]["narrative"]).alias("name_narrative"),
        loc["point"]["@srsName"].alias("point_srsname"), pos.alias("point_pos"),
        F.when(two, to_number(F.try_element_at(parts, F.lit(1)))).alias("latitude"),
        F.when(two, to_number(F.try_element_at(parts, F.lit(2)))).alias("longitude"),
    )


def relatedactivity_table(base: DataFrame, dec: Decoder, activity: DataFrame) -> DataFrame:
    """Related activities, with ``target_found`` from a semi-join on trimmed identifiers."""
    r = F.col("item")
    rel = children(base, "related-activity").select(
        "_link", "_link_activity", "iatiidentifier",
        r["@ref"].alias("ref"), r["@type"].alias("type"),
        dec.name(A + "related-activity/@type", r["@type"]).alias("typename"),
    ).withColumn("_ref_key", strip("ref"))
    targets = activity.select(F.col("iatiidentifier").alias("_ref_key")).filter(F.col("_ref_key").isNotNull()) \
        .distinct().withColumn("target_found", F.lit(True))
    return (
        rel.join(targets, "_ref_key", "left")
        .select("_link", "_link_activity", "iatiidentifier", "ref", "type", "typename",
                F.coalesce(F.col("target_found"), F.lit(False)).alias("target_found"))
    )


def documentlink_table(base: DataFrame) -> DataFrame:
    d = F.col("item")
    return children(base, "document-link").select(
        "_link", *INHERITED,
        d["@url"].alias("url"), d["@format"].alias("format"),
        collapse_narratives(d["title"]["narrative"]).alias("title_narrative"),
        F.coalesce(F.transform(d["category"], lambda c: c["@code"]), F.array().cast("array<string>"))
        .alias("category_codes"),
        F.coalesce(F.transform(d["language"], lambda c: c["@code"]), F.array().cast("array<string>"))
        .alias("language_codes"),
    )


# ------------------------------------------------------------ organisations

ORG_INHERITED = ["_link_organisation", "dataset", "prefix"]


def organisation_base(records: DataFrame) -> DataFrame:
    ident = strip(F.col("record")["organisation-identifier"])
    return records.select(
        "record_id", "file_path",
        F.col("record_id").cast("string").alias("_link"),
        F.col("record_id").cast("string").alias("_link_organisation"),
        F.when(ident != "", ident).alias("organisationidentifier"),
        "dataset", "prefix", "record",
    )


def organisation_table(base: DataFrame) -> DataFrame:
    rec = F.col("record")
    return base.select(
        "_link", "_link_organisation", "organisationidentifier", "dataset", "prefix",
        collapse_narratives(rec["name"]["narrative"]).alias("name_narrative"),
        rec["reporting-org"]["@ref"].alias("reportingorg_ref"),
        rec["@default-currency"].alias("defaultcurrency"),
        rec["@last-updated-datetime"].alias("lastupdateddatetime"),
    )


def organisation_totalbudget_table(base: DataFrame) -> DataFrame:
    b = F.col("item")
    return children(base, "total-budget", keep=ORG_INHERITED).select(
        "_link", *ORG_INHERITED,
        b["@status"].alias("status"),
        to_datetime(b["period-start"]["@iso-date"]).alias("periodstart_isodate"),
        to_datetime(b["period-end"]["@iso-date"]).alias("periodend_isodate"),
        to_number(b["value"]["$"]).alias("value"),
        b["value"]["@currency"].alias("value_currency"),
        to_datetime(b["value"]["@value-date"]).alias("value_valuedate"),
    )


def organisation_recipientcountrybudget_table(base: DataFrame) -> DataFrame:
    b = F.col("item")
    return children(base, "recipient-country-budget", keep=ORG_INHERITED).select(
        "_link", *ORG_INHERITED,
        b["recipient-country"]["@code"].alias("recipientcountry_code"),
        to_datetime(b["period-start"]["@iso-date"]).alias("periodstart_isodate"),
        to_datetime(b["period-end"]["@iso-date"]).alias("periodend_isodate"),
        to_number(b["value"]["$"]).alias("value"),
        b["value"]["@currency"].alias("value_currency"),
    )
