"""SQL text builders for wide generated projections.

Jobs whose expressions are generated from the schema (one column per field of
every table) are built as SQL text and handed to Spark in one call per
projection, instead of one JVM call per expression node.
"""

from __future__ import annotations


def q(name: str) -> str:
    """Quote an identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(value: str | None) -> str:
    """SQL string literal (or NULL)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def path(base: str, names: tuple[str, ...] | list[str]) -> str:
    return base + "".join("." + q(n) for n in names)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\\\s+|\\\\s+$', '')"


def collapse_narratives(arr: str) -> str:
    """SQL of the narrative collapse (see ``functions.values.collapse_narratives``)."""
    kept = f"filter({arr}, n -> {strip('n.`$`')} <> '')"
    lang = strip("n.`@xml:lang`")
    text = strip("n.`$`")
    parts = (f"transform({kept}, n -> CASE WHEN coalesce({lang}, '') <> '' "
             f"THEN concat(upper({lang}), ': ', {text}) ELSE {text} END)")
    return f"CASE WHEN size({kept}) > 0 THEN array_join({parts}, ', ') END"


def map_literal(entries: dict[str, str]) -> str:
    if not entries:
        return "CAST(map() AS MAP<STRING, STRING>)"
    return "map(" + ", ".join(f"{lit(k)}, {lit(v)}" for k, v in sorted(entries.items())) + ")"
