"""The standard's element dictionary as a record schema.

``standard_elements`` lists every element and attribute of a record kind with
its parent, sibling position, whether it repeats and its leaf type. It is a
small, fixed dictionary (a few hundred nodes), so it is collected once on the
driver and turned into:

* the ``StructType`` used to parse records (every leaf is text, so codes keep
  their leading zeros and bad numbers never drop an element), and
* the child tables that repeatable elements become.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

TEXT = "$"
LANG = "@xml:lang"
NARRATIVE = "narrative"


@dataclass
class Node:
    """One element or attribute of the standard."""

    name: str
    is_attribute: bool = False
    repeatable: bool = False
    leaf_type: str | None = None
    docs: str | None = None
    position: int = 0
    children: list["Node"] = field(default_factory=list)

    def child(self, name: str) -> "Node | None":
        for c in self.children:
            if c.name == name:
                return c
        return None

    @property
    def attributes(self) -> list["Node"]:
        return [c for c in self.children if c.is_attribute]

    @property
    def elements(self) -> list["Node"]:
        return [c for c in self.children if not c.is_attribute and c.name != TEXT]

    @property
    def has_text(self) -> bool:
        return any(c.name == TEXT for c in self.children) or (not self.children and self.leaf_type is not None)


def load_tree(rows, record_kind: str) -> Node:
    """Build the element tree of one record kind from dictionary rows."""
    mine = [r for r in rows if r["record_kind"] == record_kind]
    nodes = {
        r["element_id"]: Node(
            name=r["name"], is_attribute=bool(r["is_attribute"]), repeatable=bool(r["repeatable"]),
            leaf_type=r["leaf_type"], docs=r["docs"], position=int(r["position"]),
        )
        for r in mine
    }
    root = None
    for r in sorted(mine, key=lambda r: (r["position"], r["element_id"])):
        node = nodes[r["element_id"]]
        parent = r["parent_id"]
        if parent is None or parent not in nodes:
            if root is None:
                root = node
        else:
            nodes[parent].children.append(node)
    if root is None:
        raise ValueError(f"no root element for record kind {record_kind!r}")
    return root


def collect_dictionary(standard_elements: DataFrame) -> list[dict]:
    """Collect the dictionary table (bounded: the standard's node list)."""
    cols = ["element_id", "parent_id", "record_kind", "position", "name", "is_attribute", "repeatable",
            "leaf_type", "docs"]
    return [r.asDict() for r in standard_elements.select(*cols).collect()]


def narrative_type() -> StructType:
    return StructType([StructField(TEXT, StringType()), StructField(LANG, StringType())])


def element_type(node: Node, legacy_text: bool = False) -> DataType:
    """Spark type of one element occurrence (not wrapped for repetition).

    ``legacy_text`` adds a text field and a language attribute to every element
    that holds narratives, so that version 1 plain-text elements parse too.
    """
    if node.name == NARRATIVE:
        return narrative_type()
    fields = []
    for c in node.children:
        if c.is_attribute:
            fields.append(StructField(c.name, StringType()))
        elif c.name == TEXT:
            fields.append(StructField(TEXT, StringType()))
        else:
            t = element_type(c, legacy_text)
            fields.append(StructField(c.name, ArrayType(t) if c.repeatable else t))
    if not fields:
        return StringType()
    if legacy_text and node.child(NARRATIVE) is not None:
        names = {f.name for f in fields}
        if TEXT not in names:
            fields.append(StructField(TEXT, StringType()))
        if LANG not in names:
            fields.append(StructField(LANG, StringType()))
    return StructType(fields)
