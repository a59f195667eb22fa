"""Published elements and attributes that the standard's dictionary lacks, as tables and columns of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profile as P
from ..functions.xmlunlisted import unlisted_nodes
from ..operators.split import is_table_node
from ..session import stage
from ..sources.files import spread
from ..sources.records import file_status
from ..sources.standard import Node
from .queries import model


def listed(node: Node) -> dict:
    return {"attributes": [c.name[1:] for c in node.attributes], "table": is_table_node(node),
            "elements": {c.name: listed(c) for c in node.elements}}


def _nodes(m, kind: str) -> DataFrame:
    loaded = m.activities if kind == P.ACTIVITY else m.organisations
    element = P.RECORD_ELEMENT[kind]
    usable = file_status(spread(m.current_of(kind)), F.lit(element)).filter("record_elements > 0")
    found = usable.select("file_path", F.explode(unlisted_nodes("content", element, listed(m.standard.tree(kind)))).alias("node")) \
        .select("file_path", "node.*")
    # The upgrade of version 1 records keeps listed elements only.
    current = loaded.records.filter(~F.col("version").startswith("1")).select("record_id", "file_path", "position")
    return found.join(current, ["file_path", "position"]).withColumn("record_kind", F.lit(kind)).drop("file_path", "position")


def unlisted_elements(spark: SparkSession, base: str) -> DataFrame:
    """Values of all unlisted elements and attributes, with the tables, links and fields that a split would give them.

    An unlisted element that occurs more than once under one parent, in any record, forms a table everywhere;
    others fill fields of the row around them. The links are those of the standard tables, so both join.
    """
    m = model(spark, base)
    nodes = stage(_nodes(m, P.ACTIVITY).unionByName(_nodes(m, P.ORGANISATION)).withColumn("id", F.monotonically_increasing_id()), "unlisted")
    steps = nodes.select("id", "record_kind", F.posexplode(F.arrays_zip("names", "places", "tables")).alias("depth", "step"), "names") \
        .filter("step.tables IS NULL").select("id", "record_kind", "depth", F.slice("names", F.lit(1), F.col("depth") + 1).alias("path"), "step.places")
    repeated = steps.filter("places > 0").select("record_kind", "path").distinct()
    levels = steps.join(repeated, ["record_kind", "path"]).groupBy("id").agg(F.collect_set("depth").alias("repeated"))
    rows = nodes.join(levels, "id", "left").withColumn("levels", F.filter(
        F.transform("names", lambda n, i: F.when(F.coalesce(F.get("tables", i), F.array_contains("repeated", i), F.lit(False)), i)),
        lambda i: i.isNotNull()))
    part = lambda name: F.lower(F.replace(name, F.lit("-"), F.lit("")))
    field = lambda name: F.replace(F.regexp_replace(name, "^[^:]*:", ""), F.lit("-"), F.lit(""))
    last = F.coalesce(F.array_max("levels") + 1, F.lit(0))
    above = F.array_join(F.transform(F.slice("names", F.lit(1), last), part), "_")
    prefix = F.when(F.col("record_kind") == P.ORGANISATION, F.lit(f"{P.ORGANISATION}_")).otherwise(F.lit(""))
    below = F.concat(F.slice("names", last + 1, F.size("names")), F.when(F.col("attribute").isNotNull(), F.array("attribute"))
                     .otherwise(F.array().cast("array<string>")))
    return rows.select(
        F.when(last == 0, F.col("record_kind")).otherwise(F.concat(prefix, above)).alias("table_name"),
        F.array_join(F.concat(F.array(F.col("record_id").cast("string")), F.transform(
            "levels", lambda i: F.concat(part(F.get("names", i)), F.lit("."), F.get("places", i).cast("string")))), ".").alias("_link"),
        F.when(F.size(below) == 0, F.lit("_")).otherwise(F.array_join(F.transform(below, field), "_")).alias("field"), "value")
