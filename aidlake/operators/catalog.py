"""Data-driven typing and the field and table catalogs.

Types are inferred from the cells of every table in one aggregation (partial
per task, then final), the field dictionary comes from a recursive query over
the standard's element table, and the catalogs are joins of those small
results. Only the catalog itself (a row per column) is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from .. import profile as P
from ..functions import sqltext as S
from ..functions.values import DATE_START_RE, DATETIME_TYPE_RE, PLAIN_DECIMAL_RE
from .split import LINK, LIST, PROVENANCE, WideTable

# Fixed display order of key and provenance columns.
LINK_ORDER = 0
IDENTIFIER_ORDER = 1
REPORTING_ORG_ORDER = 2
DATE_ORDERS = {"plannedstart": 3, "actualstart": 4, "plannedend": 5, "actualend": 6}
UNDOCUMENTED_ORDER = 9999
DICTIONARY_OFFSET = 10


def is_key_column(field):
    return (field == "_link") | field.startswith("_link_") | field.isin("dataset", "prefix")


KEY = "key"


ABSENT, UNTYPED = "-", "x"
VALUE_TYPES = {"k": KEY, "n": "number", "a": "array", "d": "datetime", "s": "string"}


def value_type_mark(name: str, value: str, kind: str, kind_sql: str) -> str:
    """SQL of one letter for the type of a field's value.

    Key and provenance cells are keys; text in a decimal leaf that is not a plain decimal has no type.
    """
    plain = f"CASE WHEN {value} RLIKE {S.lit(DATE_START_RE)} AND {S.strip(value)} RLIKE {S.lit(DATETIME_TYPE_RE)} THEN 'd' ELSE 's' END"
    number = f"CASE WHEN {S.strip(value)} RLIKE {S.lit(PLAIN_DECIMAL_RE)} THEN 'n' ELSE '{UNTYPED}' END"
    if name == "_link" or name.startswith("_link_") or name in ("dataset", "prefix") or kind_sql in (S.lit(LINK), S.lit(PROVENANCE)):
        mark = "'k'"
    elif kind_sql == S.lit("decimal"):
        mark = number
    elif kind_sql == S.lit(LIST):
        mark = "'a'"
    elif S.lit("decimal") in kind_sql:
        mark = f"CASE WHEN {kind} = 'decimal' THEN {number} ELSE {plain} END"
    else:
        mark = plain
    return f"CASE WHEN {value} IS NULL THEN '{ABSENT}' ELSE {mark} END"


def cell_profile(tables: list[WideTable], keys: dict[str, str] | None = None) -> DataFrame:
    """(table_name, field, value_type) → count of cells, over all tables. ``keys`` adds columns by their SQL over a row.

    Most rows of a table hold the same types of values in the same fields. Rows are counted by these first,
    and only the few distinct ones are taken apart into fields.
    """
    keys = keys or {}
    spark = tables[0].rows.sparkSession
    rows = None
    for t in tables:
        marks = ", ".join(value_type_mark(*f) for f in t.fields)
        part = t.rows.selectExpr(*[f"{sql} AS {S.q(k)}" for k, sql in keys.items()], f"{S.lit(t.name)} AS table_name", f"concat({marks}) AS _marks")
        rows = part if rows is None else rows.unionByName(part)
    # Staged, as filters above so wide a projection take the planner minutes.
    alike = stage(rows.groupBy(*keys, "table_name", "_marks").agg(F.count(F.lit(1)).alias("_rows")), "alike_rows")
    names = spark.createDataFrame([(t.name, i, f[0]) for t in tables for i, f in enumerate(t.fields)],
                                  "table_name string, _place int, field string")
    own = F.create_map(*[F.lit(x) for t in tables for x in (t.name, ABSENT * t.own)])
    cells = alike.filter(~F.col("_marks").startswith(F.try_element_at(own, "table_name"))).select(*keys, "table_name", "_rows", F.posexplode(F.split("_marks", "")).alias("_place", "_mark"))
    types = F.create_map(*[F.lit(x) for pair in VALUE_TYPES.items() for x in pair])
    return (
        cells.filter(F.col("_mark").isin(*VALUE_TYPES))
        # One row per column of the tables: a bounded broadcast.
        .join(F.broadcast(names), ["table_name", "_place"])
        .groupBy(*keys, "table_name", "field", F.try_element_at(types, "_mark").alias("value_type"))
        .agg(F.sum("_rows").alias("count"))
    )


def type_histogram(profile: DataFrame) -> DataFrame:
    """(table_name, field, value_type) → count of cells, keys and provenance excluded."""
    return profile.filter(F.col("value_type") != KEY)


def resolve_types(histogram: DataFrame) -> DataFrame:
    """One type per field: the single observed type, else ``string``."""
    return histogram.groupBy("table_name", "field").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("value_type")).otherwise(F.lit("string")).alias("type"),
        F.sum("count").cast("bigint").alias("count"),
    )


FIELD_DICTIONARY_SQL = """
WITH RECURSIVE walk (record_kind, element_id, path, sort_key, docs) AS (
  SELECT c.record_kind, c.element_id,
         regexp_replace(regexp_replace(c.name, '^@?[^:]*:', ''), '[@-]', ''),
         array(named_struct('a', IF(c.is_attribute, 0, 1), 'p', c.position, 'id', c.element_id)),
         c.docs
  FROM {table} c JOIN {table} r ON c.parent_id = r.element_id
  WHERE r.parent_id IS NULL AND c.name <> '$'
  UNION ALL
  SELECT c.record_kind, c.element_id,
         concat(w.path, '_', regexp_replace(regexp_replace(c.name, '^@?[^:]*:', ''), '[@-]', '')),
         concat(w.sort_key, array(named_struct('a', IF(c.is_attribute, 0, 1), 'p', c.position, 'id', c.element_id))),
         c.docs
  FROM {table} c JOIN walk w ON c.parent_id = w.element_id
  WHERE c.name <> '$'
),
ordered AS (
  SELECT record_kind, path, docs,
         {offset} + row_number() OVER (PARTITION BY record_kind ORDER BY sort_key) - 1 AS field_order
  FROM walk
)
SELECT record_kind, path, CAST(min(field_order) AS INT) AS field_order, min_by(docs, field_order) AS docs
FROM ordered GROUP BY record_kind, path
"""


def field_dictionary(spark: SparkSession, standard_elements: DataFrame) -> DataFrame:
    """(record_kind, path) → display order (10 + pre-order index) and docs.

    The walk visits a node, then its attributes, then its elements, each in
    position order. The dictionary is the standard's fixed node list, so the
    ordering window over it is bounded.
    """
    name = "_aidlake_standard_elements"
    standard_elements.createOrReplaceTempView(name)
    return spark.sql(FIELD_DICTIONARY_SQL.format(table=name, offset=DICTIONARY_OFFSET))


def table_kind(table):
    return F.when(table.startswith(P.ORGANISATION), F.lit(P.ORGANISATION)).otherwise(F.lit(P.ACTIVITY))


def field_catalog(profile: DataFrame, resolved: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The ``_fields`` catalog: type, non-null count, docs and display order per column."""
    keys = (
        profile.filter(F.col("value_type") == KEY)
        .select("table_name", "field", F.col("count").cast("bigint").alias("count"))
        .withColumn("type", F.lit("string"))
    )
    fields = resolved.unionByName(keys.select("table_name", "field", "type", "count"))
    kind = table_kind(F.col("table_name"))
    stem = F.regexp_replace(F.col("table_name"), "^" + P.ORGANISATION + "_?", "")
    root = F.col("table_name").isin(P.ACTIVITY, P.ORGANISATION)
    lookup_path = F.when(root, F.col("field")).otherwise(F.concat(stem, F.lit("_"), F.col("field")))
    base_path = F.when(F.col("field").endswith("name"),
                       F.expr("substring(lookup_path, 1, length(lookup_path) - 4)"))
    staged = fields.withColumn("record_kind", kind).withColumn("lookup_path", lookup_path) \
        .withColumn("base_path", base_path)
    d1 = dictionary.select(F.col("record_kind").alias("k1"), F.col("path").alias("p1"),
                           F.col("field_order").alias("o1"), F.col("docs").alias("d1"))
    d2 = dictionary.select(F.col("record_kind").alias("k2"), F.col("path").alias("p2"),
                           F.col("field_order").alias("o2"), F.col("docs").alias("d2"))
    # The dictionary is the standard's fixed node list: a bounded broadcast.
    joined = (
        staged.join(F.broadcast(d1), (F.col("record_kind") == F.col("k1")) & (F.col("lookup_path") == F.col("p1")),
                    "left")
        .join(F.broadcast(d2), (F.col("record_kind") == F.col("k2")) & (F.col("base_path") == F.col("p2")), "left")
    )
    f = F.col("field")
    fixed = (
        F.when(is_key_column(f), F.lit(LINK_ORDER))
        .when(f == "iatiidentifier", F.lit(IDENTIFIER_ORDER))
        .when((f == "reportingorg_ref") & (F.col("table_name") != P.ACTIVITY), F.lit(REPORTING_ORG_ORDER))
    )
    for name, order in DATE_ORDERS.items():
        fixed = fixed.when((f == name) & (F.col("table_name") == P.ACTIVITY), F.lit(order))
    order = F.coalesce(fixed, F.col("o1"), F.col("o2"), F.lit(UNDOCUMENTED_ORDER)).cast("int")
    docs = F.when(fixed.isNull(), F.coalesce(F.col("d1"), F.col("d2")))
    return joined.select("table_name", "field", "type", "count", docs.alias("docs"), order.alias("field_order"))


def table_catalog(catalog: DataFrame, profile: DataFrame) -> DataFrame:
    """The ``_tables`` catalog: least field order and largest count over
    documented fields, plus the true row count."""
    rows = profile.filter((F.col("field") == "_link") & (F.col("value_type") == KEY)).select(
        "table_name", F.col("count").cast("bigint").alias("row_count"))
    return (
        catalog.filter(F.col("field_order") > DICTIONARY_OFFSET)
        .groupBy("table_name").agg(F.min("field_order").cast("int").alias("table_order"),
                                   F.max("count").cast("bigint").alias("rows"))
        .join(rows, "table_name", "left")
        .select("table_name", "table_order", "rows", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    )


def table_hierarchy(tables: DataFrame) -> DataFrame:
    """Top-level table of every catalogued table."""
    name = F.col("table_name")
    return tables.select(
        "table_name",
        F.substring_index(name, "_", 1).alias("top_table"),
        (~name.contains("_")).alias("is_top"),
    )


def table_relationships(cells: DataFrame) -> DataFrame:
    """Foreign keys ``_link_<t>`` → table ``t`` (within the record kind) and
    their orphan counts (values with no ``_link`` row in the target)."""
    links = stage(cells.filter(F.col("field").startswith("_link")).select("table_name", F.col("field").alias("link_column"),
                                                                           F.col("value").alias("ref")), "links")
    kind = table_kind(F.col("table_name"))
    t = F.substring(F.col("link_column"), 7, 1000)
    target = F.when((kind == P.ORGANISATION) & (t != P.ORGANISATION), F.concat(F.lit(P.ORGANISATION + "_"), t)) \
        .otherwise(t)
    fk = links.filter("link_column != '_link'").withColumn("target_table", target).filter(F.col("target_table") != F.col("table_name"))
    parents = links.filter("link_column = '_link'").select(F.col("table_name").alias("target_table"), "ref", F.lit(1).alias("found")).distinct()
    return fk.join(parents, ["target_table", "ref"], "left").groupBy("table_name", "link_column", "target_table").agg(
        F.count(F.lit(1)).alias("child_rows"), (F.count(F.lit(1)) - F.count("found")).alias("orphan_rows"))


# The field dictionary stated in SQL over the element table (DuckDB dialect).
FIELD_DICTIONARY_DUCKDB_SQL = """
WITH RECURSIVE walk (record_kind, element_id, path, sort_key, docs) AS (
  SELECT c.record_kind, c.element_id,
         regexp_replace(regexp_replace(c.name, '^@?[^:]*:', ''), '[@-]', '', 'g'),
         [CASE WHEN c.is_attribute THEN 0 ELSE 1 END, c.position, c.element_id], c.docs
  FROM standard_elements c JOIN standard_elements r ON c.parent_id = r.element_id
  WHERE r.parent_id IS NULL AND c.name <> '$'
  UNION ALL
  SELECT c.record_kind, c.element_id,
         w.path || '_' || regexp_replace(regexp_replace(c.name, '^@?[^:]*:', ''), '[@-]', '', 'g'),
         list_concat(w.sort_key, [CASE WHEN c.is_attribute THEN 0 ELSE 1 END, c.position, c.element_id]), c.docs
  FROM standard_elements c JOIN walk w ON c.parent_id = w.element_id
  WHERE c.name <> '$'),
ordered AS (
  SELECT record_kind, path, docs,
         10 + row_number() OVER (PARTITION BY record_kind ORDER BY sort_key) - 1 AS field_order
  FROM walk)
SELECT record_kind, path, CAST(min(field_order) AS INTEGER) AS field_order, arg_min(docs, field_order) AS docs
FROM ordered GROUP BY record_kind, path
"""
