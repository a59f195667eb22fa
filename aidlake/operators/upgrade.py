"""Version upgrade as nested column projections.

Records are parsed once with a *parse type*: the standard's layout plus the
version 1 extras (plain-text names, coordinates, websites, repeated titles).
Both versions are then projected onto the *record type* (the standard's
layout) with one ``select``: version 2 records by a plain field-by-field
projection, version 1 records by the same projection with the upgrade rules
hooked in at their paths. No Python runs per record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from .. import profile as P
from ..functions.values import strip
from ..sources.standard import LANG, NARRATIVE, TEXT, Node, element_type, narrative_type

Hook = Callable[[Column, Column], Column]


# ---------------------------------------------------------------- schemas

def _set_field(st: StructType, path: tuple[str, ...], dtype: DataType) -> StructType:
    """Copy of ``st`` with the field at ``path`` added or replaced."""
    head, rest = path[0], path[1:]
    fields = []
    found = False
    for f in st.fields:
        if f.name != head:
            fields.append(f)
            continue
        found = True
        if not rest:
            fields.append(StructField(head, dtype))
        else:
            inner = f.dataType
            if isinstance(inner, ArrayType):
                fields.append(StructField(head, ArrayType(_set_field(inner.elementType, rest, dtype))))
            else:
                fields.append(StructField(head, _set_field(inner, rest, dtype)))
    if not found:
        if rest:
            raise KeyError(path)
        fields.append(StructField(head, dtype))
    return StructType(fields)


def _get_field(st: StructType, path: tuple[str, ...]) -> DataType:
    t: DataType = st
    for name in path:
        if isinstance(t, ArrayType):
            t = t.elementType
        t = t[name].dataType
    return t


def _has(st: StructType, path: tuple[str, ...]) -> bool:
    t: DataType = st
    for name in path:
        t = t.elementType if isinstance(t, ArrayType) else t
        if name not in _names(t):
            return False
        t = t[name].dataType
    return True


def _ensure(st: StructType, parts: list[str]) -> StructType:
    """Copy of ``st`` that holds the path ``parts`` (see ``profile.REQUIRED_PATHS``)."""
    head, rest = parts[0], parts[1:]
    repeated = head.endswith("[]")
    name = head[:-2] if repeated else head
    existing = st[name].dataType if name in st.names else None
    if not rest:
        if existing is not None:
            return st
        if name == NARRATIVE:
            leaf: DataType = ArrayType(narrative_type())
        else:
            leaf = StringType()
        return StructType(st.fields + [StructField(name, leaf)])
    inner = existing.elementType if isinstance(existing, ArrayType) else existing
    if existing is not None and not isinstance(inner, StructType):
        # A text leaf in the dictionary (its children are missing there): keep its text.
        inner = StructType([StructField(TEXT, StringType())])
    child = _ensure(inner if inner is not None else StructType([]), rest)
    if existing is None:
        new_type: DataType = ArrayType(child) if repeated else child
        return StructType(st.fields + [StructField(name, new_type)])
    new_type = ArrayType(child) if isinstance(existing, ArrayType) else child
    return StructType([StructField(f.name, new_type) if f.name == name else f for f in st.fields])


def with_required(st: StructType, kind: str) -> StructType:
    for path in P.REQUIRED_PATHS[kind]:
        st = _ensure(st, path.split("/"))
    return st


def _kind_of(root: Node) -> str:
    return P.ACTIVITY if root.name == P.RECORD_ELEMENT[P.ACTIVITY] else P.ORGANISATION


def record_type(root: Node) -> StructType:
    """Layout of an upgraded record: the standard's elements, all leaves text,
    plus every path the named tables read."""
    return with_required(element_type(root, legacy_text=False), _kind_of(root))


def parse_type(root: Node, kind: str) -> StructType:
    """Layout used to parse records of both versions."""
    st = with_required(element_type(root, legacy_text=True), kind)
    coords = StructType([StructField(n, StringType()) for n in ("@latitude", "@longitude", "@precision")])
    if kind == P.ACTIVITY:
        st = _set_field(st, ("title",), ArrayType(_get_field(st, ("title",))))
        st = _set_field(st, ("activity-website",), ArrayType(StringType()))
        st = _set_field(st, ("location", "coordinates"), coords)
        for extra in (TEXT, "@owner-ref", "@owner-name"):
            st = _set_field(st, ("other-identifier", extra), StringType())
        if _has(st, P.RENAMED_FLAGS[1]):
            st = _set_field(st, P.RENAMED_FLAGS[0], _get_field(st, P.RENAMED_FLAGS[1]))
    else:
        st = _set_field(st, ("iati-identifier",), StringType())
    return st


# ---------------------------------------------------------------- projection

def _names(t: DataType) -> set[str]:
    return set(t.names) if isinstance(t, StructType) else set()


def project(col: Column, src: DataType, dst: DataType, legacy: bool = False,
            hooks: dict[tuple[str, ...], Hook] | None = None, path: tuple[str, ...] = ()) -> Column:
    """Project a parsed value of type ``src`` onto type ``dst``.

    Fields missing in ``src`` become null; arrays are mapped with ``transform``;
    a null struct stays null. With ``legacy``, an element whose plain text was
    given instead of narratives gets that text as its single narrative.
    ``hooks`` rewrite the value at a path, given the parent and the default.
    """
    hooks = hooks or {}
    if isinstance(dst, ArrayType):
        if isinstance(src, ArrayType):
            return F.transform(col, lambda x: project(x, src.elementType, dst.elementType, legacy, hooks, path))
        inner = project(col, src, dst.elementType, legacy, hooks, path)
        return F.when(col.isNotNull(), F.array(inner))
    if isinstance(dst, StructType):
        if isinstance(src, ArrayType):
            # Parsed as repeatable (for version 1) but single in the layout: the first.
            return project(F.try_element_at(col, F.lit(1)), src.elementType, dst, legacy, hooks, path)
        if not isinstance(src, StructType):
            return F.lit(None).cast(dst)
        src_names = _names(src)
        fields = []
        for f in dst.fields:
            if f.name in src_names:
                value = project(col[f.name], src[f.name].dataType, f.dataType, legacy, hooks, path + (f.name,))
            else:
                value = F.lit(None).cast(f.dataType)
            if legacy and f.name == NARRATIVE and TEXT in src_names:
                plain = F.when(col[TEXT].isNotNull(), F.array(F.struct(
                    strip(col[TEXT]).alias(TEXT),
                    (col[LANG] if LANG in src_names else F.lit(None).cast("string")).alias(LANG))))
                value = F.when(F.size(value) > 0, value).otherwise(plain)
            hook = hooks.get(path + (f.name,))
            if hook is not None:
                value = hook(col, value)
            fields.append(value.cast(f.dataType).alias(f.name))
        return F.when(col.isNotNull(), F.struct(*fields))
    # text leaf
    if isinstance(src, StructType):
        return col[TEXT] if TEXT in _names(src) else F.lit(None).cast("string")
    if isinstance(src, ArrayType):
        return F.lit(None).cast("string")
    return col


def map_code(value: Column, mapping: dict[str, str]) -> Column:
    """Exact lookup of an old code; unlisted values give null."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, value)


def _activity_hooks(rt: StructType) -> dict[tuple[str, ...], Hook]:
    hooks: dict[tuple[str, ...], Hook] = {}
    for path, mapping in P.V1_CODE_PATHS.items():
        hooks[path] = (lambda mp: (lambda parent, value: map_code(value, mp)))(mapping)
    point_t = _get_field(rt, ("location", "point"))

    def point(parent: Column, value: Column) -> Column:
        c = parent["coordinates"]
        built = F.struct(F.lit(P.EPSG_4326).alias("@srsName"),
                         F.concat(c["@latitude"], F.lit(" "), c["@longitude"]).alias("pos")).cast(point_t)
        return F.when(value.isNotNull(), value).when(c.isNotNull(), built)

    hooks[("location", "point")] = point
    hooks[P.RENAMED_FLAGS[1]] = lambda parent, value: parent[P.RENAMED_FLAGS[0][-1]]
    return hooks


def upgrade_v1_activity(rec: Column, src: StructType, rt: StructType) -> Column:
    """Version 1 activity record → record type.

    Word codes become numbers, plain text becomes narratives, repeated titles
    merge into one, coordinates become a point, other identifiers take their
    text as reference and owner attributes as owner organisation, and the first
    activity website becomes an extra document link. Aid-type flags take their
    new name where the standard lists it. Every telephone, email and website of
    a contact stays, not the first one only: dropping them would lose data.
    """
    hooks = _activity_hooks(rt)
    fields = []
    for f in rt.fields:
        name = f.name
        if name == "title":
            title_src = src["title"].dataType.elementType
            per_title = F.transform(rec["title"], lambda t: project(t, title_src, f.dataType, True)[NARRATIVE])
            merged = F.flatten(F.filter(per_title, lambda a: a.isNotNull()))
            value = F.when(F.size(merged) > 0, F.struct(merged.alias(NARRATIVE)).cast(f.dataType))
        elif name == "other-identifier":
            oi_t = f.dataType.elementType
            owner_t = oi_t["owner-org"].dataType

            def convert(o: Column) -> Column:
                owner = F.when(
                    o["@owner-ref"].isNotNull() | o["@owner-name"].isNotNull(),
                    F.struct(o["@owner-ref"].alias("@ref"),
                             F.when(o["@owner-name"].isNotNull(),
                                    F.array(F.struct(strip(o["@owner-name"]).alias(TEXT),
                                                     F.lit(None).cast("string").alias(LANG)))).alias(NARRATIVE),
                             ).cast(owner_t))
                return F.struct(strip(o[TEXT]).alias("@ref"), F.lit(P.V1_OTHER_IDENTIFIER_TYPE).alias("@type"),
                                owner.alias("owner-org")).cast(oi_t)

            value = F.transform(rec["other-identifier"], convert)
        elif name == "document-link":
            value = project(rec[name], src[name].dataType, f.dataType, True, hooks, (name,))
            link_t = f.dataType.elementType
            site = strip(F.try_element_at(rec["activity-website"], F.lit(1)))
            fields_l = []
            for lf in link_t.fields:
                if lf.name == "@url":
                    v = site
                elif lf.name == "@format":
                    v = F.lit(P.WEBSITE_LINK_FORMAT)
                elif lf.name == "title":
                    v = F.struct(F.array(F.struct(F.lit(P.WEBSITE_LINK_TITLE).alias(TEXT),
                                                  F.lit(P.WEBSITE_LINK_LANG).alias(LANG))).alias(NARRATIVE))
                elif lf.name == "category":
                    v = F.array(F.struct(F.lit(P.WEBSITE_LINK_CATEGORY).alias("@code")))
                else:
                    v = F.lit(None)
                fields_l.append(v.cast(lf.dataType).alias(lf.name))
            extra = F.array(F.struct(*fields_l))
            value = F.when(site.isNotNull(), F.concat(F.coalesce(value, F.array().cast(f.dataType)), extra)) \
                .otherwise(value)
        elif name in _names(src):
            value = project(rec[name], src[name].dataType, f.dataType, True, hooks, (name,))
        else:
            value = F.lit(None)
        fields.append(value.cast(f.dataType).alias(name))
    return F.when(rec.isNotNull(), F.struct(*fields))


def upgrade_v1_organisation(rec: Column, src: StructType, rt: StructType) -> Column:
    """Version 1 organisation record → record type.

    ``iati-identifier`` becomes ``organisation-identifier``; plain-text names
    become narratives; budgets are copied; document links keep only their
    first category and language.
    """
    fields = []
    for f in rt.fields:
        name = f.name
        if name == "organisation-identifier":
            value = F.coalesce(rec[name], rec["iati-identifier"]) if name in _names(src) else rec["iati-identifier"]
        elif name == "document-link" and name in _names(src):
            value = project(rec[name], src[name].dataType, f.dataType, True, {}, (name,))
            value = F.transform(value, lambda d: d.withField("category", F.slice(d["category"], 1, 1))
                                .withField("language", F.slice(d["language"], 1, 1)))
        elif name in _names(src):
            value = project(rec[name], src[name].dataType, f.dataType, True, {}, (name,))
        else:
            value = F.lit(None)
        fields.append(value.cast(f.dataType).alias(name))
    return F.when(rec.isNotNull(), F.struct(*fields))


def upgrade_record(rec: Column, version: Column, kind: str, src: StructType, rt: StructType) -> Column:
    """Dispatch on the version: ``1.x`` records are upgraded, others projected."""
    v2 = project(rec, src, rt)
    v1 = upgrade_v1_activity(rec, src, rt) if kind == P.ACTIVITY else upgrade_v1_organisation(rec, src, rt)
    return F.when(version.startswith("1"), v1).otherwise(v2)
