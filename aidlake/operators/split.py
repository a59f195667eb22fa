"""Split record trees into parent and child tables, as one long table of cells.

The standard's element tree decides the tables: the record root, and every
repeatable element that has attributes or child elements, at any depth. Each
occurrence becomes a row keyed by a path link (``7.result.0.indicator.1``);
its non-repeated descendants become fields named by their path below the row
(``value_currency``), narratives are collapsed, repeated text leaves become
lists and coded attributes gain a decoded ``<field>name``.

Each table reads only its own part of the records. An occurrence is first one
wide row, a column per field, and is then turned into cells by ``UNPIVOT``, so
fields that are absent cost no more than a test for null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import profile as P
from ..functions import sqltext as S
from ..sources.codelists import Decoder
from ..sources.standard import NARRATIVE, TEXT, Node

# Cell kinds: how a field's values are typed later.
LINK, PROVENANCE, LIST = "link", "provenance", "array"
CODE_NAME = "codename"
# A code whose mapping applies but whose value is not in the codelist.
UNLISTED_CODE = "code_unlisted"
CELLS = "table_name string, _link string, field string, value string, kind string, record_id string"


def clean(name: str) -> str:
    """Field-name form of an element or attribute name."""
    name = name.lstrip("@")
    if ":" in name:
        name = name.split(":", 1)[1]
    return name.replace("-", "")


def table_part(name: str) -> str:
    return name.replace("-", "").lower()


def is_table_node(node: Node) -> bool:
    return node.repeatable and node.name != NARRATIVE and bool(node.children)


@dataclass
class FieldSpec:
    name: str
    path: tuple[str, ...]          # element/attribute names below the row element
    kind: str                       # leaf type, 'narrative', 'array'
    code_path: str | None = None    # standard path used for decoding


@dataclass
class TableSpec:
    name: str
    kind: str                        # record kind
    path: tuple[str, ...]            # element names below the record root
    repeated: list[int] = field(default_factory=list)   # indexes in path that repeat
    fields: list[FieldSpec] = field(default_factory=list)
    node: Node | None = None

    @property
    def ancestors(self) -> list[str]:
        """Names of the repeated ancestor tables (without the kind prefix)."""
        return ["_".join(table_part(p) for p in self.path[: i + 1]) for i in self.repeated[:-1]]


def _row_fields(node: Node, record_element: str, elem_path: tuple[str, ...]) -> list[FieldSpec]:
    out: list[FieldSpec] = []

    def walk(n: Node, prefix: list[str], sub: tuple[str, ...]):
        for c in n.children:
            if c.is_attribute:
                code_path = "//" + "/".join((record_element,) + elem_path + sub) + "/" + c.name
                out.append(FieldSpec("_".join(prefix + [clean(c.name)]), sub + (c.name,), c.leaf_type or "string",
                                     code_path))
            elif c.name == TEXT:
                fname = "_".join(prefix) or "_"
                out.append(FieldSpec(fname, sub + (TEXT,), c.leaf_type or "string"))
            elif c.name == NARRATIVE:
                out.append(FieldSpec("_".join(prefix + [NARRATIVE]), sub + (NARRATIVE,), NARRATIVE))
            elif c.repeatable and c.children:
                continue
            elif c.repeatable:
                out.append(FieldSpec("_".join(prefix + [clean(c.name)]), sub + (c.name,), LIST))
            elif c.children:
                walk(c, prefix + [clean(c.name)], sub + (c.name,))
            else:
                out.append(FieldSpec("_".join(prefix + [clean(c.name)]), sub + (c.name,), c.leaf_type or "string"))

    walk(node, [], ())
    return out


def table_specs(root: Node, kind: str) -> list[TableSpec]:
    """Tables of one record kind, root first, in pre-order of the standard."""
    record_element = P.RECORD_ELEMENT[kind]
    specs = [TableSpec(kind, kind, (), [], _row_fields(root, record_element, ()), root)]

    def walk(n: Node, path: tuple[str, ...], repeated: list[int]):
        for c in n.elements:
            p = path + (c.name,)
            rep = repeated + [len(p) - 1] if is_table_node(c) else repeated
            if is_table_node(c):
                base = "_".join(table_part(x) for x in p)
                name = base if kind == P.ACTIVITY else f"{P.ORGANISATION}_{base}"
                specs.append(TableSpec(name, kind, p, rep, _row_fields(c, record_element, p), c))
            if c.children and c.name != NARRATIVE:
                walk(c, p, rep)

    walk(root, (), [])
    return specs


def _pivoted_dates(row: str) -> list[tuple[str, str]]:
    """Activity dates of types 1-4 as root fields: the last non-empty of each type."""
    out = []
    for code, name in P.PIVOTED_DATES.items():
        chosen = (f"filter(coalesce({row}.`activity-date`, array()), d -> {S.strip('d.`@type`')} = '{code}' "
                  f"AND {S.strip('d.`@iso-date`')} <> '')")
        out.append((name, f"try_element_at({chosen}, -1).`@iso-date`"))
    return out


def own_cells(spec: TableSpec, row: str, dec: Decoder | None) -> dict[str, tuple[str, str]]:
    """SQL of the value and kind of every field that the table's rows have of their own, by field name."""
    cells = {}

    def put(name: str, value: str, kind: str) -> None:
        cells.setdefault(name, (f"CAST({value} AS STRING)", kind if kind.startswith("CASE") else S.lit(kind)))

    if spec.kind == P.ACTIVITY and not spec.path:
        for name, value in _pivoted_dates(row):
            put(name, value, "date")
    for f in spec.fields:
        v = S.path(row, f.path)
        if f.kind == NARRATIVE:
            put(f.name, S.collapse_narratives(v), "string")
        elif f.kind == LIST:
            put(f.name, f"CASE WHEN {v} IS NOT NULL THEN to_json({v}) END", LIST)
        elif dec is not None and f.code_path and dec.has(f.code_path):
            siblings = {g.path[-1]: S.path(row, g.path) for g in spec.fields
                        if g.path[:-1] == f.path[:-1] and g.path[-1].startswith("@")}
            name = dec.name_sql(f.code_path, v, siblings)
            unlisted = f"({dec.applies_sql(f.code_path, siblings)} AND ({name}) IS NULL)"
            put(f.name, v, f"CASE WHEN {unlisted} THEN {S.lit(UNLISTED_CODE)} ELSE {S.lit(f.kind)} END")
            put(f.name + "name", name, CODE_NAME)
        else:
            put(f.name, v, f.kind)
    return cells


def exploded_rows(records: DataFrame, spec: TableSpec, carried: dict[str, str]) -> DataFrame:
    """One row per occurrence of the table's element: ``_row`` (the element),
    ``_link`` (path key), ``_anc_<i>`` (links of repeated ancestors)."""
    # Prune to the table's subtree first so later steps carry a small type.
    top = S.path("record", spec.path[:1])
    base = records.selectExpr("record_id", "CAST(record_id AS STRING) AS _link",
                              *[f"{c} AS {S.q(n)}" for n, c in carried.items()], f"{top} AS _row")
    keep = ["record_id", *[S.q(n) for n in carried]]
    ancestors: list[str] = []
    depth = 1 if spec.path else 0
    for k, idx in enumerate(spec.repeated):
        arr = "_row" if idx == 0 else S.path(S.path("_row", spec.path[depth:idx]), [spec.path[idx]])
        part = table_part(spec.path[idx])
        base = base.selectExpr(*keep, *ancestors, "_link AS _parent", f"posexplode({arr}) AS (_pos, _row)")
        last = k == len(spec.repeated) - 1
        cols = [*keep, *ancestors, f"concat(_parent, '.{part}.', CAST(_pos AS STRING)) AS _link", "_row"]
        if not last:
            cols.append(f"concat(_parent, '.{part}.', CAST(_pos AS STRING)) AS _anc_{k}")
            ancestors.append(f"_anc_{k}")
        base = base.selectExpr(*cols)
        depth = idx + 1
    return base


@dataclass
class WideTable:
    """The rows of one table before they become cells, a column per field.

    ``fields`` holds (name, column of the value, column of the kind, SQL of the kind) of every field, the table's
    ``own`` ones first. A row without any of these is no row of the table; readers leave it out.
    """

    name: str
    rows: DataFrame
    fields: list[tuple[str, str, str, str]]
    own: int

    @property
    def present(self) -> str:
        """SQL that is true for rows of the table."""
        return f"coalesce({', '.join(value for _, value, *_ in self.fields[:self.own])}) IS NOT NULL"


def wide_table(records: DataFrame, spec: TableSpec, carried: dict[str, str], dec: Decoder | None) -> WideTable | None:
    """Occurrences of a table's element with their own fields, keys and inherited columns. None if the table has no own fields."""
    own = own_cells(spec, "_row", dec)
    if not own:
        return None
    keys = {"_link": ("_link", LINK), f"_link_{spec.kind}": ("CAST(record_id AS STRING)", LINK)}
    for k, name in enumerate(spec.ancestors):
        keys[f"_link_{name}"] = (f"_anc_{k}", LINK)
    for name in carried:
        if spec.path or name in ("dataset", "prefix"):
            keys[name] = (S.q(name), PROVENANCE if name in ("dataset", "prefix") else "string")
    cells = [(name, *cell) for name, cell in own.items()] + [(name, value, S.lit(kind)) for name, (value, kind) in keys.items()]
    kinds = {kind: f"_kind_{i}" for i, kind in enumerate(dict.fromkeys(kind for *_, kind in cells))}
    rows = exploded_rows(records, spec, carried).selectExpr(
        "record_id", "_link AS _at", *[f"{value} AS _value_{i}" for i, (_, value, _) in enumerate(cells)],
        *[f"{kind} AS {column}" for kind, column in kinds.items()])
    return WideTable(spec.name, rows, [(name, f"_value_{i}", kinds[kind], kind) for i, (name, _, kind) in enumerate(cells)], len(own))


def wide_tables(records: DataFrame, kind: str, root: Node, dec: Decoder | None) -> list[WideTable]:
    """Every table of one record kind.

    Each is one branch over the (persisted) records; nested column pruning
    lets each branch read only its own subtree.
    """
    carried = carried_columns(kind)
    tables = [wide_table(records, spec, carried, dec) for spec in table_specs(root, kind)]
    return [t for t in tables if t is not None]


def carried_columns(kind: str) -> dict[str, str]:
    """SQL of the columns every child row inherits from its record."""
    out = {}
    if kind == P.ACTIVITY:
        ident = S.strip("record.`iati-identifier`")
        out["iatiidentifier"] = f"CASE WHEN {ident} <> '' THEN {ident} END"
        out["reportingorg_ref"] = "record.`reporting-org`.`@ref`"
    out["dataset"] = "dataset"
    out["prefix"] = "prefix"
    return out


def is_link(name: str, kind: str) -> bool:
    """Whether a field holds a row's own key or that of a row above it."""
    return name.startswith("_link")


def is_coded(name: str, kind: str) -> bool:
    """Whether a field holds codes that a codelist may lack."""
    return S.lit(UNLISTED_CODE) in kind


def split_cells(records: DataFrame, kind: str, root: Node, dec: Decoder | None,
                wanted: Callable[[str, str], bool] = lambda name, kind: True) -> DataFrame:
    """Long table of cells of every table of one record kind.

    Columns: table_name, _link, field, value, kind, record_id. Fields that are
    not ``wanted`` (by name and SQL of their kind) are neither read nor made.
    """
    out = None
    for table in wide_tables(records, kind, root, dec):
        fields = ", ".join(f"({value}, {of}) AS {S.q(name)}" for name, value, of, sql in table.fields if wanted(name, sql))
        if fields:
            part = records.sparkSession.sql(
                f"SELECT {S.lit(table.name)} AS table_name, _at AS _link, field, value, kind, record_id FROM {{wide}} "
                f"UNPIVOT ((value, kind) FOR field IN ({fields})) WHERE value IS NOT NULL", wide=table.rows.where(table.present))
            out = part if out is None else out.unionByName(part)
    return records.sparkSession.createDataFrame([], CELLS) if out is None else out


def malformed_cells(records: DataFrame, kind: str, root: Node) -> DataFrame:
    """Occurrences of table elements that carry no attribute and no child element.

    Such an item (plain text, or empty, where the standard expects an object)
    would otherwise vanish from the tables; it is reported with the table name
    and link it would have had.
    """
    out = None
    for spec in table_specs(root, kind):
        if not spec.path:
            continue
        rows = exploded_rows(records, spec, {})
        subs = [S.path("_row", [c.name]) for c in spec.node.children if c.name != TEXT]
        empty = " AND ".join(f"{x} IS NULL" for x in subs) if subs else "true"
        part = rows.where(f"_row IS NULL OR ({empty})").select(
            F.lit(spec.name).alias("table_name"), "_link", F.lit(P.NON_OBJECT_ERROR).alias("error"))
        out = part if out is None else out.unionByName(part)
    return out
