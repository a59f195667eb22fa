"""The relational model of one run, built lazily from the input tables.

``AidModel`` wires sources and operators together. Every attribute is a lazy
DataFrame; parsed files are persisted once and every table derives from them,
so one run parses each current file a single time.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.values import strip, to_number
from ..operators import allocation as AL
from ..operators import tables as T
from ..operators.currency import broadcast_rates, effective_currency, monthly_rates, with_usd
from ..sources.codelists import Decoder, codelist_lookup
from ..sources.files import Tables, file_fetches, latest_file_versions
from ..sources.records import Loaded, Standard, identifier_of, load_records


# Driver-side dictionaries (the standard's element tree and the codelists) are
# small inputs; they are collected again only when their files change.
_DICTIONARIES: dict[tuple[str, str, str], tuple[list, object]] = {}


def _memo(tables: Tables, what: str, names: tuple[str, ...], build):
    key = (tables.spark.sparkContext.applicationId, tables.base, what)
    files = [sorted(map(tuple, tables.read(n).select("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
                        .distinct().collect())) for n in names]
    if key not in _DICTIONARIES or _DICTIONARIES[key][0] != files:
        _DICTIONARIES[key] = (files, build())
    return _DICTIONARIES[key][1]


class AidModel:
    """All tables of one run over the input tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str, as_of: str = P.DEFAULT_AS_OF):
        self.spark = spark
        self.base = base
        self.tables = Tables(spark, base)
        self.as_of = as_of

    # ------------------------------------------------------------ inputs

    @cached_property
    def standard(self) -> Standard:
        return _memo(self.tables, "standard", ("standard_elements",),
                     lambda: Standard.from_table(self.tables.standard_elements))

    @cached_property
    def lookup(self) -> DataFrame:
        return codelist_lookup(self.tables.codelist_files, self.tables.codelist_mappings)

    @cached_property
    def decoder(self) -> Decoder:
        return _memo(self.tables, "decoder", ("codelist_files", "codelist_mappings"), lambda: Decoder(self.lookup))

    @cached_property
    def rates(self) -> DataFrame:
        return monthly_rates(self.tables.exchange_rates)

    @cached_property
    def current_files(self) -> DataFrame:
        return latest_file_versions(file_fetches(self.tables.activity_files, self.tables.organisation_files))

    def current_of(self, kind: str) -> DataFrame:
        fetches = self.tables.activity_files if kind == P.ACTIVITY else self.tables.organisation_files
        return latest_file_versions(file_fetches(fetches if kind == P.ACTIVITY else None,
                                                 fetches if kind == P.ORGANISATION else None))

    # ------------------------------------------------------------ records

    @cached_property
    def activities(self) -> Loaded:
        return load_records(self.current_of(P.ACTIVITY), P.ACTIVITY, self.standard)

    @cached_property
    def organisations(self) -> Loaded:
        return load_records(self.current_of(P.ORGANISATION), P.ORGANISATION, self.standard)

    def raw_records(self, kind: str) -> DataFrame:
        loaded = self.activities if kind == P.ACTIVITY else self.organisations
        ident = "iatiidentifier" if kind == P.ACTIVITY else "organisationidentifier"
        return loaded.records.select(
            "record_id", "file_path", "position", "prefix", "dataset", "filename", "version",
            identifier_of(kind).alias(ident), "record")

    @cached_property
    def activity_base(self) -> DataFrame:
        return T.activity_base(self.activities.records)

    @cached_property
    def organisation_base(self) -> DataFrame:
        return T.organisation_base(self.organisations.records)

    # ------------------------------------------------------------ tables

    @cached_property
    def activity_table(self) -> DataFrame:
        return T.activity_table(self.activity_base, self.decoder)

    @cached_property
    def transaction_table(self) -> DataFrame:
        return T.transaction_table(self.activity_base, self.decoder)

    @cached_property
    def sector_table(self) -> DataFrame:
        return T.sector_table(self.activity_base, self.decoder)

    @cached_property
    def recipientcountry_table(self) -> DataFrame:
        return T.recipientcountry_table(self.activity_base, self.decoder)

    @cached_property
    def recipientregion_table(self) -> DataFrame:
        return T.recipientregion_table(self.activity_base, self.decoder)

    @cached_property
    def budget_table(self) -> DataFrame:
        return T.budget_table(self.activity_base, self.decoder)

    @cached_property
    def organisation_table(self) -> DataFrame:
        return T.organisation_table(self.organisation_base)

    # ------------------------------------------------------------ money

    def transactions_enriched(self) -> DataFrame:
        """Transaction rows (item = transaction) with activity weights, currency,
        US dollar value and the transaction's own primary sector."""
        dec = self.decoder
        rec = F.col("record")
        base = self.activity_base.select(
            "record_id", "file_path", *T.INHERITED, "_link",
            rec["@default-currency"].alias("defaultcurrency"),
            AL.sector_weight_items(rec, F.col("_link"), dec).alias("sector_weights"),
            AL.geography_weight_items(rec, F.col("_link"), dec).alias("geography_weights"),
            rec["transaction"].alias("_transactions"),
        )
        tx = T.children(base, "transaction", src=F.col("_transactions"),
                        keep=["record_id", "file_path", *T.INHERITED, "defaultcurrency", "sector_weights",
                              "geography_weights"])
        t = F.col("item")
        ttype = t["transaction-type"]["@code"]
        country = t["recipient-country"]["@code"]
        region = t["recipient-region"]["@code"]
        own = AL.own_primary_sector(t, dec)
        tx = tx.select(
            "record_id", "file_path", "_link", *T.INHERITED, "defaultcurrency", "sector_weights", "geography_weights",
            ttype.alias("transactiontype_code"),
            dec.name(T.A + "transaction/transaction-type/@code", ttype).alias("transactiontype_codename"),
            T.to_datetime(t["transaction-date"]["@iso-date"]).alias("transactiondate_isodate"),
            to_number(t["value"]["$"]).alias("value"),
            t["value"]["@currency"].alias("value_currency"),
            T.to_datetime(t["value"]["@value-date"]).alias("value_valuedate"),
            country.alias("recipientcountry_code"),
            dec.name(T.A + "transaction/recipient-country/@code", country).alias("recipientcountry_codename"),
            region.alias("recipientregion_code"),
            dec.name(T.A + "transaction/recipient-region/@code", region,
                     {"@vocabulary": t["recipient-region"]["@vocabulary"]}).alias("recipientregion_codename"),
            own["code"].alias("sector_code"), own["codename"].alias("sector_codename"),
            own.isNotNull().alias("has_own_sector"),
            t["provider-org"]["@provider-activity-id"].alias("providerorg_provideractivityid"),
            t["@ref"].alias("ref"),
            T.collapse_narratives(t["description"]["narrative"]).alias("description_narrative"),
        )
        currency = effective_currency(F.col("value_currency"), F.col("defaultcurrency"))
        return with_usd(tx, broadcast_rates(self.rates), "value", currency, "value_valuedate", self.as_of)

    @cached_property
    def augmented(self) -> DataFrame:
        return self.transactions_enriched()

    def breakdown_parts(self) -> DataFrame:
        """Augmented transactions with ``_parts``: the (sector, geography) pairs
        each transaction is split into, each with its fraction ``frac``."""
        tx = self.augmented
        s_apply = F.col("sector_code").isNull()
        g_apply = F.col("recipientcountry_code").isNull() & F.col("recipientregion_code").isNull()
        s_parts = AL.split_items(s_apply, F.col("sector_weights"), ["code", "codename"])
        g_fields = ["country_code", "country_codename", "region_code", "region_codename"]
        g_parts = AL.split_items(g_apply, F.col("geography_weights"), g_fields)
        pairs = F.flatten(F.transform(s_parts, lambda s: F.transform(g_parts, lambda g: F.struct(
            s.alias("s"), g.alias("g")))))
        frac = lambda p: F.coalesce(p["s"]["frac"], F.lit(1.0)) * F.coalesce(p["g"]["frac"], F.lit(1.0))
        return tx.withColumn("_parts", F.transform(pairs, lambda p: p.withField("frac", frac(p))))

    def breakdown(self) -> DataFrame:
        tx = self.breakdown_parts()
        g_apply = F.col("recipientcountry_code").isNull() & F.col("recipientregion_code").isNull()
        exploded = tx.select("*", F.explode("_parts").alias("_part"))
        s = F.col("_part")["s"]
        g = F.col("_part")["g"]
        frac = F.col("_part")["frac"]
        return exploded.select(
            "prefix", "_link_activity", F.col("_link").alias("_link_transaction"), "iatiidentifier",
            "reportingorg_ref", "transactiontype_code", "transactiontype_codename", "transactiondate_isodate",
            F.coalesce(F.col("sector_code"), s["code"]).alias("sector_code"),
            F.when(F.col("sector_code").isNotNull(), F.col("sector_codename")).otherwise(s["codename"])
            .alias("sector_codename"),
            F.when(g_apply, g["country_code"]).otherwise(F.col("recipientcountry_code")).alias("recipientcountry_code"),
            F.when(g_apply, g["country_codename"]).otherwise(F.col("recipientcountry_codename"))
            .alias("recipientcountry_codename"),
            F.when(g_apply, g["region_code"]).otherwise(F.col("recipientregion_code")).alias("recipientregion_code"),
            F.when(g_apply, g["region_codename"]).otherwise(F.col("recipientregion_codename"))
            .alias("recipientregion_codename"),
            (F.col("value") * frac).alias("value"), "value_currency", "value_valuedate",
            (F.col("value_usd") * frac).alias("value_usd"), frac.alias("percentage_used"),
        )

    @cached_property
    def transaction_breakdown(self) -> DataFrame:
        return self.breakdown()


__all__ = ["AidModel", "strip"]


def cells_of(m: AidModel, *wanted):
    """Cells of every table of both record kinds, or only of the fields that are wanted (see ``split_cells``)."""
    from ..operators.split import split_cells
    return split_cells(m.activities.records, P.ACTIVITY, m.standard.activity, m.decoder, *wanted).unionByName(
        split_cells(m.organisations.records, P.ORGANISATION, m.standard.organisation, m.decoder, *wanted))


def _catalog_parts(m: AidModel):
    """Tables, histogram, resolved types, dictionary and catalogs of a model."""
    from ..operators import catalog as C
    from ..operators.split import wide_tables
    tables = wide_tables(m.activities.records, P.ACTIVITY, m.standard.activity, m.decoder) \
        + wide_tables(m.organisations.records, P.ORGANISATION, m.standard.organisation, m.decoder)
    # One aggregation over all rows feeds every catalog; it is small (one row
    # per table, field and type) and staged so the rows are read once.
    from ..session import stage
    profile = stage(C.cell_profile(tables), "cell_profile")
    hist = C.type_histogram(profile)
    resolved = C.resolve_types(hist)
    dictionary = C.field_dictionary(m.spark, m.tables.standard_elements)
    fields = C.field_catalog(profile, resolved, dictionary)
    return tables, hist, resolved, dictionary, fields, profile


AidModel.cells = cached_property(cells_of)
AidModel.cells.__set_name__(AidModel, "cells")
AidModel.catalog_parts = cached_property(_catalog_parts)
AidModel.catalog_parts.__set_name__(AidModel, "catalog_parts")
