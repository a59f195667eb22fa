"""Code-to-name lookup from codelist files and path mappings.

Codelists are a small, fixed dictionary (tens of lists, a few thousand codes),
so decoding is done with map literals built once on the driver: a projection,
no join and no shuffle. The number of entries is checked; a lookup that grows
past the limit is refused rather than silently broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from .. import profile as P

CODELIST_SCHEMA = StructType([
    StructField("attributes", StructType([StructField("name", StringType())])),
    StructField("data", MapType(StringType(), StructType([StructField("name", StringType())]))),
])

# Decoding by map literal is refused above this many lookup entries.
MAX_LOOKUP_ENTRIES = 200_000


def codelist_lookup(codelist_files: DataFrame, codelist_mappings: DataFrame) -> DataFrame:
    """(path, condition, code) → name, codelist.

    Only files with a name and a non-empty data map count; the version list is
    not used; the country list is pinned to the two recipient-country paths. A
    code given by two lists for one path and condition keeps the list of the
    later file name.
    """
    lists = (
        codelist_files.select("file_name", F.from_json("content", CODELIST_SCHEMA).alias("j"))
        .select("file_name", F.col("j.attributes.name").alias("codelist"), F.col("j.data").alias("data"))
        .filter(F.col("codelist").isNotNull() & (F.size("data") > 0) & (F.col("codelist") != P.VERSION_CODELIST))
    )
    entries = lists.select("file_name", "codelist", F.explode("data").alias("code", "entry")).select(
        "file_name", "codelist", "code", F.coalesce(F.col("entry.name"), F.col("code")).alias("name"))
    spark = codelist_files.sparkSession
    country = spark.range(1).select(F.explode(F.array(*[F.lit(p) for p in P.COUNTRY_PATHS])).alias("path")).select(
        "path", F.lit(None).cast("string").alias("condition"), F.lit(P.COUNTRY_CODELIST).alias("codelist"))
    mappings = (
        codelist_mappings.filter(F.col("codelist") != P.COUNTRY_CODELIST)
        .select("path", "condition", "codelist").unionByName(country).dropDuplicates()
    )
    joined = mappings.join(entries, "codelist")
    latest = Window.partitionBy("path", "condition", "code").orderBy(F.col("file_name").desc())
    return (
        joined.withColumn("_r", F.row_number().over(latest)).filter("_r = 1")
        .select("path", "condition", "code", "name", "codelist")
    )


_TERM_EQ = re.compile(r"^@([\w:-]+)\s*=\s*'([^']*)'$")
_TERM_ABSENT = re.compile(r"^not\(\s*@([\w:-]+)\s*\)$")


def condition_column(condition: str | None, attrs: dict[str, Column]) -> Column:
    """Column that is true where a mapping condition holds for a row.

    Conditions are disjunctions of ``@attr = 'value'`` and ``not(@attr)``
    terms over sibling attributes of the code.
    """
    if condition is None or not condition.strip():
        return F.lit(True)
    result = None
    for term in re.split(r"\s+or\s+", condition.strip()):
        term = term.strip()
        m = _TERM_EQ.match(term)
        if m:
            value = attrs.get("@" + m.group(1), F.lit(None).cast("string"))
            col = F.coalesce(value == F.lit(m.group(2)), F.lit(False))
        else:
            m = _TERM_ABSENT.match(term)
            if not m:
                raise ValueError(f"unsupported codelist condition: {condition!r}")
            col = attrs.get("@" + m.group(1), F.lit(None).cast("string")).isNull()
        result = col if result is None else (result | col)
    return result


class Decoder:
    """Decodes codes by their standard path, honouring mapping conditions."""

    def __init__(self, lookup: DataFrame):
        rows = lookup.select("path", "condition", "code", "name").limit(MAX_LOOKUP_ENTRIES + 1).collect()
        if len(rows) > MAX_LOOKUP_ENTRIES:
            raise ValueError(f"codelist lookup has more than {MAX_LOOKUP_ENTRIES} entries")
        self.entries: dict[str, dict[str | None, dict[str, str]]] = {}
        self._maps: dict[tuple[str, str | None], Column] = {}
        for r in rows:
            self.entries.setdefault(r["path"], {}).setdefault(r["condition"], {})[r["code"]] = r["name"]

    def has(self, path: str) -> bool:
        return path in self.entries

    def conditions(self, path: str) -> list[str | None]:
        return sorted(self.entries.get(path, {}), key=lambda c: (c is not None, c or ""))

    def _map(self, path: str, cond: str | None) -> Column:
        key = (path, cond)
        if key not in self._maps:
            entries = self.entries[path][cond]
            if not entries:
                self._maps[key] = F.create_map().cast(MapType(StringType(), StringType()))
            else:
                self._maps[key] = F.create_map(*[F.lit(x) for kv in sorted(entries.items()) for x in kv])
        return self._maps[key]

    def name(self, path: str, code: Column, attrs: dict[str, Column] | None = None) -> Column:
        """Name of ``code`` at ``path``; null when unlisted or no condition applies."""
        attrs = attrs or {}
        out = None
        for cond in self.conditions(path):
            value = F.try_element_at(self._map(path, cond), code)
            guarded = F.when(condition_column(cond, attrs), value)
            out = guarded if out is None else F.coalesce(out, guarded)
        return out if out is not None else F.lit(None).cast("string")

    def applies(self, path: str, attrs: dict[str, Column] | None = None) -> Column:
        """True where some mapping of ``path`` applies to the row."""
        attrs = attrs or {}
        out = None
        for cond in self.conditions(path):
            c = condition_column(cond, attrs)
            out = c if out is None else (out | c)
        return out if out is not None else F.lit(False)


def condition_sql(condition: str | None, attrs: dict[str, str]) -> str:
    """SQL text of a mapping condition (see ``condition_column``)."""
    if condition is None or not condition.strip():
        return "true"
    terms = []
    for term in re.split(r"\s+or\s+", condition.strip()):
        term = term.strip()
        m = _TERM_EQ.match(term)
        if m:
            value = attrs.get("@" + m.group(1), "CAST(NULL AS STRING)")
            escaped = m.group(2).replace("\\", "\\\\").replace("'", "\\'")
            terms.append(f"coalesce({value} = '{escaped}', false)")
            continue
        m = _TERM_ABSENT.match(term)
        if not m:
            raise ValueError(f"unsupported codelist condition: {condition!r}")
        terms.append(f"({attrs.get('@' + m.group(1), 'CAST(NULL AS STRING)')} IS NULL)")
    return "(" + " OR ".join(terms) + ")"


def _decoder_name_sql(self: Decoder, path: str, code: str, attrs: dict[str, str] | None = None) -> str:
    from ..functions.sqltext import map_literal
    attrs = attrs or {}
    if not hasattr(self, "_map_sql"):
        self._map_sql = {}
    parts = []
    for cond in self.conditions(path):
        key = (path, cond)
        if key not in self._map_sql:
            self._map_sql[key] = map_literal(self.entries[path][cond])
        parts.append(f"CASE WHEN {condition_sql(cond, attrs)} THEN try_element_at({self._map_sql[key]}, {code}) END")
    if not parts:
        return "CAST(NULL AS STRING)"
    return parts[0] if len(parts) == 1 else "coalesce(" + ", ".join(parts) + ")"


def _decoder_applies_sql(self: Decoder, path: str, attrs: dict[str, str] | None = None) -> str:
    conds = [condition_sql(c, attrs or {}) for c in self.conditions(path)]
    return "(" + " OR ".join(conds) + ")" if conds else "false"


Decoder.name_sql = _decoder_name_sql
Decoder.applies_sql = _decoder_applies_sql


# The code lookup stated in SQL over the codelist files and mappings (DuckDB dialect).
CODELIST_LOOKUP_SQL = """
WITH lists AS (
  SELECT file_name, json_extract_string(content, '$.attributes.name') AS codelist,
         json_extract(content, '$.data') AS data
  FROM codelist_files),
usable AS (
  SELECT * FROM lists
  WHERE codelist IS NOT NULL AND codelist <> 'Version' AND json_type(data) = 'OBJECT'
    AND len(json_keys(data)) > 0),
entries AS (
  SELECT file_name, codelist, k AS code,
         coalesce(json_extract_string(data -> ('$."' || k || '"'), '$.name'), k) AS name
  FROM usable, unnest(json_keys(data)) AS t(k)),
mappings AS (
  SELECT DISTINCT path, condition, codelist FROM codelist_mappings WHERE codelist <> 'Country'
  UNION
  SELECT p, CAST(NULL AS VARCHAR), 'Country'
  FROM (VALUES ('//iati-activity/recipient-country/@code'),
               ('//iati-activity/transaction/recipient-country/@code')) AS v(p)),
joined AS (
  SELECT m.path, m.condition, e.code, e.name, e.codelist,
         row_number() OVER (PARTITION BY m.path, m.condition, e.code ORDER BY e.file_name DESC) AS rn
  FROM mappings m JOIN entries e ON m.codelist = e.codelist)
SELECT path, condition, code, name, codelist FROM joined WHERE rn = 1
"""
