"""Reports over the normalised tables: identifiers, spending, budgets, data
quality and the version 1 upgrade. Each function takes a session and the
folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.values import collapse_narratives, strip, to_number, to_datetime
from ..operators import tables as T
from ..operators.currency import broadcast_rates, effective_currency, with_usd
from ..operators.similar import alike_groups, title_words
from ..operators.upgrade import map_code
from ..operators.validate import record_error_lines
from ..session import stage
from .queries import model

SPEND = list(P.SPEND_TYPES)


def _identifiers(m):
    return m.activity_base.select("record_id", "file_path", "prefix", "iatiidentifier") \
        .filter(F.col("iatiidentifier").isNotNull())


def distinct_identifiers(spark, base):
    """Distinct activity identifiers with their record and file counts."""
    return _identifiers(model(spark, base)).groupBy("iatiidentifier").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("file_path").alias("files"))


def duplicate_identifiers(spark, base):
    """Identifiers carried by two or more records, with where they occur."""
    return _identifiers(model(spark, base)).groupBy("iatiidentifier").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("file_path").alias("files"),
        F.countDistinct("prefix").alias("prefixes"), F.min("record_id").cast("string").alias("first_link"),
    ).filter(F.col("records") >= 2)


def approx_distinct_identifiers(spark, base):
    """Approximate distinct identifiers per publisher (HLL sketch, about 0.4% error).

    Small groups are counted exactly by the sketch's list mode.
    """
    ids = _identifiers(model(spark, base))
    return ids.groupBy("prefix").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("iatiidentifier", 16)).alias("approx_identifiers"),
        F.count(F.lit(1)).alias("records"))


def spend_by_publisher_year(spark, base):
    """US dollar disbursements and expenditure per publisher and year."""
    tx = model(spark, base).augmented.filter(F.col("transactiontype_code").isin(*SPEND))
    return tx.groupBy("prefix", F.year("transactiondate_isodate").alias("year")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("value_usd").alias("value_usd"),
        F.sum(F.when(F.col("value_usd").isNull(), 1).otherwise(0)).cast("bigint").alias("unconverted"))


def country_year_spend(spark, base):
    """Allocated US dollar spending per recipient country and year."""
    bd = model(spark, base).transaction_breakdown.filter(
        F.col("transactiontype_code").isin(*SPEND) & F.col("recipientcountry_code").isNotNull()
        & (F.col("recipientcountry_code") != ""))
    return bd.groupBy("recipientcountry_code", F.year("transactiondate_isodate").alias("year")).agg(
        F.max("recipientcountry_codename").alias("recipientcountry_codename"),
        F.sum("value_usd").alias("value_usd"), F.countDistinct("_link_activity").alias("activities"))


def _budget_usd(m, rows: DataFrame, default_currency: str) -> DataFrame:
    cur = effective_currency(F.col("value_currency"), F.col(default_currency))
    return with_usd(rows, broadcast_rates(m.rates), "value", cur, "value_valuedate", m.as_of)


def budget_vs_spend(spark, base):
    """Per activity: total budget and total spending in US dollars."""
    m = model(spark, base)
    budgets = T.children(m.activity_base.withColumn("defaultcurrency", F.col("record")["@default-currency"]),
                         "budget", keep=["_link_activity", "defaultcurrency"])
    b = F.col("item")
    budgets = budgets.select("_link_activity", "defaultcurrency", to_number(b["value"]["$"]).alias("value"),
                             b["value"]["@currency"].alias("value_currency"),
                             to_datetime(b["value"]["@value-date"]).alias("value_valuedate"))
    budget = _budget_usd(m, budgets, "defaultcurrency").groupBy("_link_activity").agg(
        F.sum("value_usd").alias("budget_usd"))
    spend = m.augmented.filter(F.col("transactiontype_code").isin(*SPEND)).groupBy("_link_activity").agg(
        F.sum("value_usd").alias("spend_usd"))
    acts = m.activity_base.select("_link_activity", "iatiidentifier")
    out = acts.join(budget, "_link_activity", "left").join(spend, "_link_activity", "left")
    share = F.when((F.col("budget_usd") != 0), F.col("spend_usd") / F.col("budget_usd"))
    return out.select("_link_activity", "iatiidentifier", "budget_usd", "spend_usd", share.alias("spend_share"))


def org_budget_vs_spend(spark, base):
    """Per organisation and year: declared total budget against its activities' spending."""
    m = model(spark, base)
    org = m.organisation_base.withColumn("defaultcurrency", F.col("record")["@default-currency"])
    tb = T.children(org, "total-budget", keep=["organisationidentifier", "defaultcurrency"])
    b = F.col("item")
    tb = tb.select("organisationidentifier", "defaultcurrency",
                   F.year(to_datetime(b["period-start"]["@iso-date"])).alias("year"),
                   to_number(b["value"]["$"]).alias("value"), b["value"]["@currency"].alias("value_currency"),
                   to_datetime(b["value"]["@value-date"]).alias("value_valuedate"))
    budget = _budget_usd(m, tb, "defaultcurrency").groupBy("organisationidentifier", "year").agg(
        F.sum("value_usd").alias("budget_usd"))
    spend = m.augmented.filter(F.col("transactiontype_code").isin(*SPEND)).groupBy(
        strip("reportingorg_ref").alias("organisationidentifier"),
        F.year("transactiondate_isodate").alias("year")).agg(F.sum("value_usd").alias("spend_usd"))
    return budget.join(spend, ["organisationidentifier", "year"], "left").select(
        "organisationidentifier", "year", "budget_usd", "spend_usd")


def result_achievement(spark, base):
    """Achievement (actual / target) of each result indicator period."""
    per = T.result_indicator_periods(model(spark, base).activity_base)
    p = F.col("period")

    def total(arr):
        nums = F.filter(F.transform(F.coalesce(arr, F.array()), lambda x: to_number(x["@value"])),
                        lambda v: v.isNotNull())
        return F.when(F.size(nums) > 0, F.aggregate(nums, F.lit(0.0), lambda a, v: a + v))

    out = per.select("_link", "_link_activity", "iatiidentifier",
                     to_datetime(p["period-start"]["@iso-date"]).alias("periodstart_isodate"),
                     F.col("indicator")["@ascending"].alias("ascending"),
                     total(p["target"]).alias("target"), total(p["actual"]).alias("actual"))
    return out.withColumn("achievement", F.when(F.col("target") != 0, F.col("actual") / F.col("target")))


def unconvertible_transactions(spark, base):
    """Why transactions have no US dollar value, per reason and currency."""
    tx = model(spark, base).augmented.filter(F.col("value_usd").isNull())
    reason = (
        F.when(F.col("value").isNull(), F.lit("no value"))
        .when(F.col("currency").isNull(), F.lit("no currency"))
        .when(~F.col("rate_found"), F.lit("no rate"))
        .otherwise(F.lit("zero rate"))
    )
    cur = F.when(F.col("currency").isNotNull(), F.upper(strip("currency")))
    staged = tx.select(reason.alias("reason"), cur.alias("currency"))
    return staged.select("reason", F.when(F.col("reason") != "no currency", F.col("currency")).alias("currency")) \
        .groupBy("reason", "currency").agg(F.count(F.lit(1)).alias("transactions"))


def approx_value_quantiles(spark, base):
    """Approximate 0.5, 0.9 and 0.99 quantiles of US dollar values per transaction type."""
    tx = model(spark, base).augmented.filter(F.col("value_usd").isNotNull())
    qs = [0.5, 0.9, 0.99]
    agg = tx.groupBy("transactiontype_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value_usd", qs, 10000).alias("v"))
    return agg.select("transactiontype_code", "n", F.posexplode("v").alias("i", "value")).select(
        "transactiontype_code", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        "n", "value")


def version_mix_by_publisher(spark, base):
    """Standard versions used per publisher, by current files and records."""
    files = model(spark, base).activities.files.filter(F.col("http_status") == 200)
    version = F.when(F.col("well_formed"), F.col("version")).otherwise(F.lit("unparseable"))
    return files.groupBy("prefix", version.alias("version")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("record_count").cast("bigint").alias("records"))


def validate_activity_records(spark, base):
    """Records with at least one validation problem, listed as reason-at-path lines."""
    m = model(spark, base)
    lines = record_error_lines(m.standard.activity)
    return m.raw_records(P.ACTIVITY).select("record_id", "iatiidentifier", lines.alias("_lines")) \
        .filter(F.size("_lines") > 0).select(
            "record_id", "iatiidentifier", F.size("_lines").cast("int").alias("error_count"),
            F.array_join("_lines", "\n").alias("errors"))


def publisher_data_quality(spark, base):
    """Per publisher: current, quarantined and loaded files; records, invalid and repeated ones."""
    m = model(spark, base)
    files = m.activities.files.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(~F.col("well_formed"), 1).otherwise(0)).cast("bigint").alias("quarantined"))
    lines = record_error_lines(m.standard.activity)
    recs = m.raw_records(P.ACTIVITY).select("prefix", "iatiidentifier", (F.size(lines) > 0).alias("invalid"))
    dup = recs.filter(F.col("iatiidentifier").isNotNull()).groupBy("iatiidentifier").agg(
        F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("iatiidentifier", F.lit(True).alias("repeated"))
    per = recs.join(dup, "iatiidentifier", "left").groupBy("prefix").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("invalid"), 1).otherwise(0)).cast("bigint").alias("invalid_records"),
        F.sum(F.when(F.col("repeated"), 1).otherwise(0)).cast("bigint").alias("repeated_identifiers"))
    return files.join(per, "prefix", "left").select(
        "prefix", "files", "quarantined", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("invalid_records", F.lit(0)).cast("bigint").alias("invalid_records"),
        F.coalesce("repeated_identifiers", F.lit(0)).cast("bigint").alias("repeated_identifiers"))


def file_change_summary(spark, base):
    """Identifiers added, removed and kept between successive versions of each file."""
    from ..sources.records import XML_OPTIONS, file_status, read_whole
    m = model(spark, base)
    fetches = m.tables.activity_files.dropDuplicates()
    ident_schema = "struct<`iati-activity`: array<struct<`iati-identifier`: string>>>"
    ok = file_status(fetches.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path"),
                     F.lit(P.RECORD_ELEMENT[P.ACTIVITY]))
    ok = ok.filter("record_elements IS NOT NULL").withColumn("_doc", F.from_xml("content", ident_schema, XML_OPTIONS))
    records = F.col("_doc")["iati-activity"]
    ok = ok.filter(read_whole(records))
    ids = F.transform(F.coalesce(records, F.array()), lambda r: strip(r["iati-identifier"]))
    ids = F.array_distinct(F.filter(ids, lambda x: x.isNotNull() & (x != "")))
    versions = ok.select("file_path", "snapshot_date", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                         "content", ids.alias("ids"))
    w = Window.partitionBy("file_path").orderBy("snapshot_date", "fetched_at", "content")
    prev = versions.withColumn("prev", F.lag("ids").over(w)).withColumn("_n", F.row_number().over(w))
    return prev.filter(F.col("_n") > 1).select(
        "file_path", "snapshot_date", "fetched_at",
        F.size(F.array_except("ids", "prev")).cast("bigint").alias("added"),
        F.size(F.array_except("prev", "ids")).cast("bigint").alias("removed"),
        F.size(F.array_intersect("ids", "prev")).cast("bigint").alias("kept"))


def sample_datasets(spark, base, n: int = 50):
    """Records of the first ``n`` current activity files (by path), numbered as if alone."""
    from ..sources.records import identifier_of, load_records
    m = model(spark, base)
    current = m.current_of(P.ACTIVITY).filter(F.col("filetype") == P.ACTIVITY)
    # Choose files before parsing: the ordering runs on paths only.
    chosen = current.select("file_path").orderBy("file_path").limit(n)
    sample = current.join(chosen, "file_path", "left_semi")
    loaded = load_records(sample, P.ACTIVITY, m.standard)
    return loaded.records.select("record_id", "file_path", "position",
                                 identifier_of(P.ACTIVITY).alias("iatiidentifier"))


# ------------------------------------------------------------------ version 1 upgrade views

def _legacy(m) -> DataFrame:
    return m.activities.records.filter(F.col("version").startswith("1"))


def upgrade_v1_activities(spark, base):
    """Version 1 activity records rewritten to the current layout (JSON)."""
    return _legacy(model(spark, base)).select("record_id", "file_path", "position", "version",
                                              F.to_json("record").alias("record"))


def upgrade_v1_organisations(spark, base):
    """Version 1 organisation records rewritten to the current layout (JSON)."""
    recs = model(spark, base).organisations.records.filter(F.col("version").startswith("1"))
    return recs.select("record_id", "file_path", "position", "version", F.to_json("record").alias("record"))


def v1_code_upgrade(spark, base):
    """Old word codes of version 1 records and their numeric replacements."""
    recs = _legacy(model(spark, base))
    parts = []
    for path, mapping in P.V1_CODE_PATHS.items():
        if path[0] == "policy-marker":
            continue
        elems, attr = path[:-1], path[-1]
        if len(elems) == 1:
            values = F.transform(F.coalesce(F.col("legacy")[elems[0]], F.array()), lambda e: e[attr])
        else:
            values = F.transform(F.coalesce(F.col("legacy")[elems[0]], F.array()), lambda e: e[elems[1]][attr])
        values = F.filter(values, lambda v: v.isNotNull())
        parts.append(recs.select("record_id", F.lit("/".join(path)).alias("element"),
                                 F.posexplode(values).alias("position", "old_code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    new = F.lit(None).cast("string")
    for path, mapping in P.V1_CODE_PATHS.items():
        new = F.when(F.col("element") == "/".join(path), map_code(F.col("old_code"), mapping)).otherwise(new)
    return out.select("record_id", "element", F.col("position").cast("int"), "old_code", new.alias("new_code"))


def v1_narratives(spark, base):
    """Narratives made from the plain text of version 1 titles, descriptions and organisation names."""
    recs = _legacy(model(spark, base))
    r = F.col("record")
    def rows(element, occurrences):
        return recs.select("record_id", F.lit(element).alias("element"),
                           F.posexplode(occurrences).alias("occurrence", "_o")).select(
            "record_id", "element", "occurrence", F.posexplode(F.col("_o")).alias("n", "_n")).select(
            "record_id", "element", F.col("occurrence").cast("int"), F.col("n").cast("int"),
            F.col("_n")["@xml:lang"].alias("lang"), strip(F.col("_n")["$"]).alias("text"))
    parts = [
        rows("title", F.when(r["title"].isNotNull(), F.array(r["title"]["narrative"])).otherwise(F.array())),
        rows("description", F.transform(F.coalesce(r["description"], F.array()), lambda d: d["narrative"])),
        rows("reporting-org", F.when(r["reporting-org"].isNotNull(), F.array(r["reporting-org"]["narrative"]))
             .otherwise(F.array())),
        rows("participating-org", F.transform(F.coalesce(r["participating-org"], F.array()), lambda d: d["narrative"])),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def v1_coordinates(spark, base):
    """Points of version 1 locations, built from coordinates where no point is given."""
    recs = _legacy(model(spark, base))
    return recs.select("record_id", F.posexplode(F.col("record")["location"]).alias("position", "l")).select(
        "record_id", F.col("position").cast("int"), F.col("l")["point"]["@srsName"].alias("srs_name"),
        F.col("l")["point"]["pos"].alias("pos"))


def v1_website_link(spark, base):
    """The document link made from the first activity website of version 1 records."""
    recs = _legacy(model(spark, base)).filter(F.size(F.col("legacy")["activity-website"]) > 0)
    return recs.select(
        "record_id", strip(F.col("legacy")["activity-website"][0]).alias("url"),
        F.lit(P.WEBSITE_LINK_FORMAT).alias("format"), F.lit(P.WEBSITE_LINK_CATEGORY).alias("category_code"),
        F.lit(P.WEBSITE_LINK_TITLE).alias("title"), F.lit(P.WEBSITE_LINK_LANG).alias("lang"))


def v1_other_identifier(spark, base):
    """Version 1 other identifiers as reference, type and owner organisation."""
    recs = _legacy(model(spark, base))
    return recs.select("record_id", F.posexplode(F.col("record")["other-identifier"]).alias("position", "o")).select(
        "record_id", F.col("position").cast("int"), F.col("o")["@ref"].alias("ref"), F.col("o")["@type"].alias("type"),
        F.col("o")["owner-org"]["@ref"].alias("ownerorg_ref"),
        collapse_narratives(F.col("o")["owner-org"]["narrative"]).alias("ownerorg_narrative"))


def canonical_order(spark, base):
    """Child elements of each record in the standard's schema order, unlisted ones last.

    Elements of one name keep their order, and so do all unlisted ones. Records of
    version 1 have the children that their upgrade gives them.
    """
    m = model(spark, base)
    known = sorted(m.standard.activity.elements, key=lambda c: c.position)
    upgraded = []
    for c in known:
        col = F.col("record")[c.name]
        count = F.coalesce(F.size(col), F.lit(0)) if c.repeatable else F.when(col.isNotNull(), 1).otherwise(0)
        upgraded.append(F.array_repeat(F.lit(c.name), count.cast("int")))
    names = F.array(*[F.lit(c.name) for c in known])
    place = lambda name: F.coalesce(F.nullif(F.array_position(names, name), F.lit(0)), F.lit(len(known) + 1))
    published = F.transform("children", lambda name, i: F.struct(place(name).alias("place"), i.alias("i"), name.alias("name")))
    ordered = F.when(F.col("version").startswith("1"), F.concat(*upgraded)) \
        .otherwise(F.transform(F.array_sort(published), lambda x: x["name"]))
    return m.activities.records.select("record_id", F.posexplode(ordered).alias("new_position", "name")) \
        .select("record_id", F.col("new_position").cast("int"), "name")


# ------------------------------------------------------------------ activity graphs

def _nodes(m) -> DataFrame:
    return m.activity_base.select(F.col("iatiidentifier").alias("node")).filter(F.col("node").isNotNull()).distinct()


def funding_chain_upstream(spark, base):
    """Every activity each activity's money comes from through provider links, with distance."""
    from ..operators.graph import upstream_closure
    m = model(spark, base)
    nodes = _nodes(m)
    links = m.augmented.select(F.col("iatiidentifier").alias("src"),
                               strip("providerorg_provideractivityid").alias("dst")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    edges = links.join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi")
    out = upstream_closure(edges)
    return out.select(F.col("node").alias("iatiidentifier"), F.col("upstream").alias("upstream_identifier"),
                      F.col("distance").cast("int"))


def related_activity_groups(spark, base):
    """Activities grouped into families connected by related-activity references."""
    from ..operators.graph import connected_components
    m = model(spark, base)
    nodes = _nodes(m)
    rel = T.children(m.activity_base, "related-activity", keep=["iatiidentifier"]).select(
        F.col("iatiidentifier").alias("src"), strip(F.col("item")["@ref"]).alias("dst")).filter(
        F.col("src").isNotNull())
    edges = rel.join(nodes.withColumnRenamed("node", "dst"), "dst", "left_semi")
    out = connected_components(nodes, edges)
    return out.select(F.col("node").alias("iatiidentifier"), "group_id", F.col("group_size").cast("bigint"))


# ------------------------------------------------------------------ sector model

HOLD_OUT_EVERY = 5


def sector_classifier(spark, base):
    """Predict an activity's first default-vocabulary sector from its title and description.

    Labelled activities whose record id is a multiple of 5 are held out and
    never used to fit; the others train a naive Bayes model on their words.
    Rows: every held-out activity and every activity without a label.
    """
    from ..operators import classify as C
    m = model(spark, base)
    rec = F.col("record")
    first = F.try_element_at(F.filter(F.coalesce(rec["sector"], F.array()),
                                      lambda s: s["@vocabulary"].isNull() | (s["@vocabulary"] == "1")), F.lit(1))
    text = F.concat_ws(" ", collapse_narratives(rec["title"]["narrative"]),
                       F.concat_ws(" ", F.transform(F.coalesce(rec["description"], F.array()),
                                                    lambda d: collapse_narratives(d["narrative"]))))
    sector_codes = m.lookup.filter((F.col("codelist") == "Sector")
                                   & (F.col("path") == "//iati-activity/sector/@code")).select(
        F.col("code").alias("label")).distinct()
    docs = m.activity_base.select(F.col("_link").alias("doc"), "record_id", first["@code"].alias("label"),
                                  text.alias("text"))
    docs = docs.withColumn("held_out", F.col("label").isNotNull() & (F.col("record_id") % HOLD_OUT_EVERY == 0))
    # Training and prediction each read the words several times; texts are taken apart once.
    words = stage(C.doc_words(docs, "text"), "words")
    training = stage(docs.filter(F.col("label").isNotNull() & ~F.col("held_out")).select("doc", "label")
                     .join(sector_codes, "label", "left_semi"), "training")
    known = stage(words.join(C.distinctive_words(words, training), "word", "left_semi"), "known_words")
    weights, lines = C.train(known.join(training.select("doc"), "doc", "left_semi"), training)
    targets = stage(docs.filter(F.col("held_out") | F.col("label").isNull()).select("doc", "held_out"), "targets")
    target_words = known.join(targets.select("doc"), "doc", "left_semi")
    predicted = C.predict(targets, target_words, weights, lines)
    return targets.join(predicted, "doc", "left").select(
        F.col("doc").alias("_link"), "held_out", F.col("label").alias("predicted_code"))


# ------------------------------------------------------------------ near duplicates

def near_duplicate_activities(spark, base):
    """Records that describe the same activity under different identifiers or publishers.

    Titles may differ by one word, total budgets in the same currency by about a twentieth; planned (else actual)
    start dates are equal or both missing. ``group_id`` is the group's first record.
    """
    m = model(spark, base)
    rec = F.col("record")
    currency = lambda b: F.upper(strip(effective_currency(b["value"]["@currency"], rec["@default-currency"])))
    budgets = F.filter(F.transform(F.coalesce(rec["budget"], F.array()), lambda b: F.struct(
        currency(b).alias("currency"), to_number(b["value"]["$"]).alias("value"))), lambda b: b["value"].isNotNull())
    start = F.coalesce(T.last_date(rec["activity-date"], "1"), T.last_date(rec["activity-date"], "2"))
    records = stage(m.activity_base.select(
        "record_id", "_link", "iatiidentifier", "prefix", title_words(collapse_narratives(rec["title"]["narrative"])).alias("words"),
        F.to_date(start).alias("start_date"), budgets.alias("budgets")).select(
        "*", F.array_min(F.transform("budgets", lambda b: b["currency"])).alias("currency")).select(
        "*", F.when(F.size("budgets") > 0, F.aggregate(F.filter("budgets", lambda b: b["currency"].eqNullSafe(F.col("currency"))),
                                                       F.lit(0.0), lambda a, b: a + b["value"])).alias("amount")).drop("budgets"), "described")
    grouped = records.join(alike_groups(records, exact=("start_date", "currency")), "record_id")
    groups = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"), F.countDistinct("iatiidentifier").alias("identifiers"),
        F.countDistinct("prefix").alias("publishers")).filter((F.col("identifiers") > 1) | (F.col("publishers") > 1))
    return grouped.join(groups, "group_id").select(
        "_link", "iatiidentifier", "prefix", F.array_join("words", " ").alias("title_words"), "start_date",
        F.col("amount").alias("budget"), F.col("currency").alias("budget_currency"), "group_size", "identifiers", "publishers",
        F.col("group_id").cast("string").alias("group_id"))
