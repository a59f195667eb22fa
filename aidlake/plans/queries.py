"""Query jobs: each takes a session and the folder of input tables and returns
a DataFrame. They are thin compositions of the model's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.values import strip, to_number
from ..operators import allocation as AL
from ..operators import tables as T
from ..operators.currency import broadcast_rates, effective_currency, with_usd
from ..sources.files import Tables
from .model import AidModel, cells_of


def model(spark: SparkSession, base: str) -> AidModel:
    return AidModel(spark, base)


# ------------------------------------------------------------------ files and records

def latest_file_versions(spark: SparkSession, base: str) -> DataFrame:
    """Current file set: newest fetch per (filetype, file_path) and its fetch count."""
    return model(spark, base).current_files


def load_organisation_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw organisation records with provenance, stable ids, version and JSON record."""
    raw = model(spark, base).raw_records(P.ORGANISATION)
    return raw.select(
        "record_id", "file_path", "position", "prefix", "dataset", "filename", "version",
        "organisationidentifier", F.to_json("record").alias("record"))


def quarantine_bad_files(spark: SparkSession, base: str) -> DataFrame:
    """Current files that yield no records: failed fetches and broken XML."""
    from ..sources.records import quarantined_files
    return quarantined_files(model(spark, base).current_files)


def record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Loaded records per record kind (0 when none)."""
    m = model(spark, base)
    counts = [m.activities.files.select(F.lit(P.ACTIVITY).alias("filetype"), "record_count"),
              m.organisations.files.select(F.lit(P.ORGANISATION).alias("filetype"), "record_count")]
    kinds = spark.range(1).select(F.explode(F.array(F.lit(P.ACTIVITY), F.lit(P.ORGANISATION))).alias("filetype"))
    per = counts[0].unionByName(counts[1]).groupBy("filetype").agg(F.sum("record_count").alias("records"))
    return kinds.join(per, "filetype", "left").select(
        "filetype", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"))


def codelist_lookup(spark: SparkSession, base: str) -> DataFrame:
    """(path, condition, code) → name lookup used to decode coded columns."""
    return model(spark, base).lookup


def run_metadata(spark: SparkSession, base: str, run_time: str | None = None) -> DataFrame:
    """When the processed registry dump was updated, and when the tables were built."""
    from ..sources.registry import run_metadata as build
    return build(Tables(spark, base).registry_snapshots, run_time)


# ------------------------------------------------------------------ tables

def activity_table(spark, base):
    """Root activity table with collapsed title, decoded status and pivoted dates."""
    return model(spark, base).activity_table


def transaction_table(spark, base):
    """One row per transaction with keys, decoded codes, typed value and dates."""
    return model(spark, base).transaction_table


def sector_table(spark, base):
    """Activity-level sectors with vocabulary, percentage and decoded name."""
    return model(spark, base).sector_table


def recipientcountry_table(spark, base):
    """Activity-level recipient countries with percentage and name."""
    return model(spark, base).recipientcountry_table


def recipientregion_table(spark, base):
    """Activity-level recipient regions with vocabulary, percentage and name."""
    return model(spark, base).recipientregion_table


def participatingorg_table(spark, base):
    """Participating organisations with decoded role and type."""
    m = model(spark, base)
    return T.participatingorg_table(m.activity_base, m.decoder)


def activitydate_table(spark, base):
    """All activity dates as a child table."""
    m = model(spark, base)
    return T.activitydate_table(m.activity_base, m.decoder)


def budget_table(spark, base):
    """Activity budgets with period, value, currency, decoded type and status."""
    return model(spark, base).budget_table


def transaction_sector_table(spark, base):
    """Sectors given on transactions (grandchild table)."""
    m = model(spark, base)
    return T.transaction_sector_table(m.activity_base, m.decoder)


def result_indicator_period_table(spark, base):
    """Result indicator periods with links to every repeated ancestor."""
    return T.result_indicator_period_table(model(spark, base).activity_base)


def location_table(spark, base):
    """Activity locations with point position and parsed coordinates."""
    return T.location_table(model(spark, base).activity_base)


def relatedactivity_table(spark, base):
    """Related-activity links, decoded and marked when the target is in the data."""
    m = model(spark, base)
    return T.relatedactivity_table(m.activity_base, m.decoder, m.activity_table)


def documentlink_table(spark, base):
    """Document links with category and language lists."""
    return T.documentlink_table(model(spark, base).activity_base)


def organisation_table(spark, base):
    """Root organisation table."""
    return model(spark, base).organisation_table


def organisation_totalbudget_table(spark, base):
    """Organisation total budgets per period."""
    return T.organisation_totalbudget_table(model(spark, base).organisation_base)


def organisation_recipientcountrybudget_table(spark, base):
    """Organisation budgets per recipient country and period."""
    return T.organisation_recipientcountrybudget_table(model(spark, base).organisation_base)


# ------------------------------------------------------------------ money

def monthly_rates(spark, base):
    """One rate per month and currency: the latest observation of the month."""
    return model(spark, base).rates


def convert_currency(spark, base):
    """US dollar value of every transaction."""
    return model(spark, base).augmented.select("_link", "_link_activity", "currency", "yearmonth", "value_usd")


def primary_sector(spark, base):
    """First default-vocabulary sector given on each transaction."""
    return model(spark, base).augmented.filter(F.col("has_own_sector")).select(F.col("_link").alias("_link_transaction"), "sector_code", "sector_codename")


TRANSACTION_COLUMNS = [
    "_link", "_link_activity", "iatiidentifier", "reportingorg_ref", "dataset", "prefix", "ref",
    "transactiontype_code", "transactiontype_codename", "transactiondate_isodate", "value", "value_currency",
    "value_valuedate", "description_narrative", "recipientcountry_code", "recipientcountry_codename",
    "recipientregion_code", "recipientregion_codename", "providerorg_provideractivityid",
]


def augment_transactions(spark, base):
    """Transaction table plus US dollar value and default-vocabulary sector."""
    # One projection of the transaction rows: no join back to the transaction table.
    return model(spark, base).augmented.select(*TRANSACTION_COLUMNS, "value_usd", "sector_code", "sector_codename")


def sector_weights(spark, base):
    """Activity sector weights with count and total per activity."""
    m = model(spark, base)
    items = m.activity_base.select(
        "_link_activity", AL.sector_weight_items(F.col("record"), F.col("_link"), m.decoder).alias("w"))
    return items.select(
        "_link_activity", F.size("w").cast("bigint").alias("sector_count"), AL.total(F.col("w")).alias("total_percentage"),
        F.explode("w").alias("s"),
    ).select(F.col("s._link").alias("_link"), "_link_activity", F.col("s.code").alias("code"),
             F.col("s.codename").alias("codename"), F.col("s.percentage").alias("percentage"),
             "sector_count", "total_percentage")


def full_country_coverage(spark, base):
    """Activities whose country percentages sum to at least 100."""
    m = model(spark, base)
    return m.activity_base.select("_link_activity", AL.country_total(F.col("record")).alias("country_total")) \
        .filter(F.col("country_total") >= 100)


def geography_weights(spark, base):
    """Countries and residual regions as weights, with total per activity."""
    m = model(spark, base)
    items = m.activity_base.select(
        "_link_activity", AL.geography_weight_items(F.col("record"), F.col("_link"), m.decoder).alias("w"))
    return items.select("_link_activity", AL.total(F.col("w")).alias("total_percentage"),
                        F.explode("w").alias("g")).select(
        F.col("g._link").alias("_link"), "_link_activity", "g.locationtype", "g.country_code", "g.country_codename",
        "g.region_code", "g.region_codename", "g.percentage", "total_percentage")


def transaction_breakdown(spark, base):
    """Every transaction split over sectors and geographies by normalised weights."""
    return model(spark, base).transaction_breakdown


def usd_by_sector_country(spark, base):
    """US dollar value by sector and recipient country after allocation."""
    bd = model(spark, base).transaction_breakdown
    return bd.groupBy("sector_code", "recipientcountry_code").agg(
        F.sum("value_usd").alias("value_usd"), F.count(F.lit(1)).alias("rows"),
        F.countDistinct("_link_transaction").alias("transactions"))


def allocation_conservation(spark, base):
    """Per transaction: its value against the sum of its breakdown parts.

    The breakdown is exploded from the transaction row itself, so the parts are
    summed per row before the explode would multiply them: no shuffle.
    """
    parts = model(spark, base).breakdown_parts()
    p = F.col("_parts")

    def total(v: str):
        shares = F.filter(F.transform(p, lambda x: F.col(v) * x["frac"]), lambda x: x.isNotNull())
        return F.when(F.size(shares) > 0, F.aggregate(shares, F.lit(0.0), lambda a, x: a + x))

    return parts.select(
        F.col("_link").alias("_link_transaction"), F.size(p).cast("bigint").alias("parts"),
        "value", total("value").alias("allocated_value"), "value_usd", total("value_usd").alias("allocated_usd"),
        F.aggregate(p, F.lit(0.0), lambda a, x: a + x["frac"]).alias("weight_sum"))


# ------------------------------------------------------------------ normalisation and catalog

def split_child_tables(spark, base):
    """Every record tree split into parent and child tables, as (table, link, field, value) cells."""
    cells = model(spark, base).cells
    return cells.select("table_name", "_link", "field", "value")


def malformed_items(spark, base):
    """Non-object items met inside lists of objects, reported with their table and link."""
    from ..operators.split import malformed_cells
    m = model(spark, base)
    return malformed_cells(m.activities.records, P.ACTIVITY, m.standard.activity).unionByName(
        malformed_cells(m.organisations.records, P.ORGANISATION, m.standard.organisation))


def type_histogram(spark, base):
    """Observed value types per table and field."""
    return model(spark, base).catalog_parts[1]


def resolve_types(spark, base):
    """One catalog type per field."""
    return model(spark, base).catalog_parts[2]


def field_dictionary(spark, base):
    """Ordered dictionary of the standard's field paths with documentation."""
    from ..operators.catalog import field_dictionary as build
    return build(spark, Tables(spark, base).standard_elements)


def field_catalog(spark, base):
    """The _fields catalog."""
    return model(spark, base).catalog_parts[4]


def table_catalog(spark, base):
    """The _tables catalog."""
    from ..operators.catalog import table_catalog as build
    parts = model(spark, base).catalog_parts
    return build(parts[4], parts[5])


def table_hierarchy(spark, base):
    """Tables grouped under their top-level table."""
    from ..operators.catalog import table_hierarchy as build
    return build(table_catalog(spark, base))


def table_relationships(spark, base):
    """Foreign keys between tables with orphan counts."""
    from ..operators.catalog import table_relationships as build
    from ..operators.split import is_link
    return build(cells_of(model(spark, base), is_link))


def unknown_codes(spark, base):
    """Coded values whose mapping applies but whose code is not in the codelist."""
    from ..operators.split import UNLISTED_CODE, is_coded
    cells = cells_of(model(spark, base), is_coded)
    return cells.filter(F.col("kind") == UNLISTED_CODE).groupBy("table_name", "field", F.col("value").alias("code")) \
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("record_id").alias("records"))
