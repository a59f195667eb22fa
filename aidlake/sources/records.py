"""Raw records: current XML files parsed into one row per record.

Each current file is parsed where it lies (no shuffle of the XML text) with
``from_xml`` and an explicit all-text schema built from the standard's
dictionary; a strict parser decides whether the file is well-formed and how many
records it must yield, so a file is read whole or quarantined whole.
Records are then numbered 1, 2, ... over (file_path, position) with a
distributed running total over per-file record counts, and version 1 records
are upgraded to the current layout by a projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from .. import profile as P
from ..functions.values import strip
from ..functions.xmlscan import scan_xml
from ..operators.sequence import exclusive_running_total
from ..operators.upgrade import parse_type, record_type, upgrade_record
from ..session import stage
from .files import spread
from .standard import Node, collect_dictionary, load_tree

# Text is kept as written (no trimming); readers trim where values are compared.
XML_OPTIONS = {"attributePrefix": "@", "valueTag": "$", "mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}


@dataclass
class Standard:
    """Element trees of both record kinds."""

    activity: Node
    organisation: Node

    def tree(self, kind: str) -> Node:
        return self.activity if kind == P.ACTIVITY else self.organisation

    @staticmethod
    def from_table(standard_elements: DataFrame) -> "Standard":
        rows = collect_dictionary(standard_elements)
        return Standard(load_tree(rows, P.ACTIVITY), load_tree(rows, P.ORGANISATION))


def file_status(files: DataFrame, element: Column) -> DataFrame:
    """Adds ``fetched_ok``, ``children`` (of each ``element`` below the root, the names of its child elements) and
    ``record_elements``, the number of those elements; both are null if the file is unparseable.

    Entities that a file declares itself are replaced in ``content``.
    """
    ok = F.coalesce((F.col("http_status") == 200) & F.col("content").isNotNull(), F.lit(False))
    scanned = files.withColumn("fetched_ok", ok).withColumn("_scan", scan_xml(F.when(ok, F.col("content")), element))
    return scanned.withColumn("content", F.coalesce("_scan.expanded", "content")).withColumn("children", F.col("_scan.children")) \
        .withColumn("record_elements", F.when(F.col("children").isNotNull(), F.size("children"))).drop("_scan")


def read_whole(records: Column) -> Column:
    """True when the file is well-formed and ``records`` holds every record element of it.

    The two differ where the lenient parser gives up on well-formed text.
    """
    return F.coalesce(F.col("record_elements") == F.coalesce(F.size(records), F.lit(0)), F.lit(False))


def quarantined_files(files: DataFrame) -> DataFrame:
    """Current files of both kinds that yield no records, with the reason. Records are counted, not converted."""
    element = F.when(F.col("filetype") == P.ACTIVITY, P.RECORD_ELEMENT[P.ACTIVITY]).otherwise(
        P.RECORD_ELEMENT[P.ORGANISATION])
    record = ArrayType(StructType([StructField("@version", StringType())]))
    doc = F.from_xml("content", StructType([StructField(e, record) for e in P.RECORD_ELEMENT.values()]), XML_OPTIONS)
    found = F.when(F.col("filetype") == P.ACTIVITY, F.col("_doc")[P.RECORD_ELEMENT[P.ACTIVITY]]).otherwise(
        F.col("_doc")[P.RECORD_ELEMENT[P.ORGANISATION]])
    status = file_status(spread(files), element).withColumn("_doc", F.when(F.col("record_elements") > 0, doc))
    return status.filter(~read_whole(found)).select(
        "filetype", "file_path", "prefix", "http_status",
        F.when(~F.col("fetched_ok"), F.lit("fetch_failed")).otherwise(F.lit("unparseable")).alias("reason"))


def parse_files(files: DataFrame, kind: str, tree: Node) -> DataFrame:
    """Parse the records of each usable file (one row per file, records as an array)."""
    src = parse_type(tree, kind)
    root = StructType([
        StructField("@version", StringType()),
        StructField(P.RECORD_ELEMENT[kind], ArrayType(src)),
    ])
    usable = F.col("well_formed")
    return (
        file_status(files, F.lit(P.RECORD_ELEMENT[kind]))
        .withColumn("_doc", F.when(F.col("record_elements").isNotNull(), F.from_xml("content", root, XML_OPTIONS)))
        .withColumn("well_formed", read_whole(F.col("_doc")[P.RECORD_ELEMENT[kind]]))
        .withColumn("version", F.when(usable, F.coalesce(F.col("_doc")["@version"], F.lit(P.DEFAULT_VERSION))))
        .withColumn("_records", F.when(usable, F.coalesce(F.col("_doc")[P.RECORD_ELEMENT[kind]],
                                                           F.array().cast(ArrayType(src)))))
        .withColumn("record_count", F.coalesce(F.size("_records"), F.lit(0)).cast("bigint"))
        .drop("_doc", "content", "record_elements")
    )


# Up to so many files, the first record ids are sent to every executor (about 100 bytes a file).
BROADCAST_FILES = 2_000_000


def number_records(parsed: DataFrame) -> DataFrame:
    """Adds ``first_id``: the record id of each file's first record.

    Ids run 1, 2, ... over all records ordered by file path, then position, so
    they do not depend on partitioning or arrival order.
    """
    counts = parsed.filter(F.col("record_count") > 0).select("filetype", "file_path", "record_count")
    starts = exclusive_running_total(counts, ["file_path"], "record_count", "_start")
    starts = starts.select("filetype", "file_path", (F.col("_start") + 1).alias("first_id"))
    # A join by shuffle would move and sort every parsed record to add one number to its file.
    if starts.count() <= BROADCAST_FILES:
        starts = F.broadcast(starts)
    return parsed.join(starts, ["filetype", "file_path"], "inner")


# Built upgrade expressions per (application, kind, tree): building one takes
# thousands of calls into the JVM, and a Column is reusable across queries.
_UPGRADES: dict[tuple, Column] = {}


def upgrade_column(kind: str, tree: Node, raw: str = "_raw", version: str = "version") -> Column:
    from pyspark import SparkContext
    sc = SparkContext._active_spark_context
    key = (sc.applicationId if sc else None, kind, id(tree), raw, version)
    if key not in _UPGRADES:
        _UPGRADES[key] = upgrade_record(F.col(raw), F.col(version), kind, parse_type(tree, kind), record_type(tree))
    return _UPGRADES[key]


def explode_records(numbered: DataFrame, kind: str, tree: Node, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record, upgraded to the current layout, with the columns ``keep`` of its file."""
    # Before a plain posexplode, Spark drops files with empty arrays by a test that reads their XML again, several
    # times and ahead of the shuffle that deals them out. Dropping them afterwards reads it once.
    exploded = numbered.select(
        "file_path", "prefix", "dataset", "version", "first_id", "children", *keep,
        F.posexplode_outer("_records").alias("position", "_raw"),
    ).filter("position IS NOT NULL")
    record = upgrade_column(kind, tree)
    return exploded.select(
        (F.col("first_id") + F.col("position")).cast("bigint").alias("record_id"),
        "file_path", F.col("position").cast("int").alias("position"), "prefix", "dataset",
        F.concat(F.col("dataset"), F.lit(".xml")).alias("filename"), "version",
        record.alias("record"),
        # Version 1 records also keep their parsed source, for upgrade reports.
        F.when(F.col("version").startswith("1"), F.col("_raw")).alias("legacy"),
        # Names of the record's child elements as published, in order.
        F.get("children", F.col("position")).alias("children"), *keep,
    )


def identifier_of(kind: str) -> Column:
    """The record's identifier text, trimmed; null if absent."""
    name = "iati-identifier" if kind == P.ACTIVITY else "organisation-identifier"
    s = strip(F.col("record")[name])
    return F.when(s != "", s)


@dataclass
class Loaded:
    """Parsed files (one row per current file) and their records."""

    files: DataFrame
    records: DataFrame


def load_records(files: DataFrame, kind: str, standard: Standard, persist: bool = True) -> Loaded:
    """Parse current files of one kind into raw records with stable ids."""
    tree = standard.tree(kind)
    parsed = parse_files(spread(files.filter(F.col("filetype") == kind)), kind, tree)
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    records = explode_records(number_records(parsed), kind, tree)
    files_info = parsed.drop("_records", "children")
    if persist:
        # Raw records feed every table: stage them once as Parquet so that each
        # table is a pruned scan instead of a re-parse and re-upgrade.
        records = stage(records, f"{kind}_records")
        files_info = stage(files_info, f"{kind}_files")
        parsed.unpersist()
    return Loaded(files_info, records)
