"""Elements and attributes of XML files that a dictionary does not list."""

from __future__ import annotations

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col_of

NODES_TYPE = ("array<struct<position: int, names: array<string>, places: array<int>, tables: array<boolean>, "
              "attribute: string, value: string>>")


def unlisted_nodes(content, element: str, listed: dict) -> Column:
    """What ``content`` (well-formed XML) holds below its ``element`` records beyond ``listed``.

    ``listed`` describes an element: ``attributes`` (names), ``table`` (whether it forms a table) and ``elements``
    (name to the same). One item per attribute, per element with text, and per element with neither text,
    attributes nor children: the record's ``position``, the ``names`` of the elements from below the record, each one's
    0-based place among those of its name, whether it forms a table (null: not listed), and the value.
    """
    kind = pa.list_(pa.struct([("position", pa.int32()), ("names", pa.list_(pa.string())), ("places", pa.list_(pa.int32())),
                               ("tables", pa.list_(pa.bool_())), ("attribute", pa.string()), ("value", pa.string())]))

    def own(attribute):
        return attribute != "xml:lang" and attribute != "xmlns" and not attribute.startswith("xmlns:")

    def scan(text):
        out, stack, records = [], [], 0

        def put(attribute, value):
            steps = stack[2:]
            out.append({"position": records - 1, "names": [s["name"] for s in steps], "places": [s["place"] for s in steps],
                        "tables": [s["known"]["table"] if s["known"] else None for s in steps], "attribute": attribute, "value": value})

        def start(tag, attributes):
            nonlocal records
            depth = len(stack)
            place, known = 0, None
            if depth == 1 and tag == element:
                records += 1
                known = listed
            elif depth > 1:
                counts = stack[-1]["counts"]
                place = counts[tag] = counts.get(tag, -1) + 1
                known = stack[-1]["known"] and stack[-1]["known"]["elements"].get(tag)
            inside = depth > 0 and (stack[-1]["inside"] or (depth == 1 and tag == element))
            stack.append({"name": tag, "place": place, "known": known, "counts": {}, "text": [], "inside": inside,
                          "empty": not any(map(own, attributes))})
            if inside:
                for name, value in attributes.items():
                    if own(name) and not (known and name in known["attributes"]):
                        put(name, value)

        def characters(data):
            if stack[-1]["inside"] and stack[-1]["known"] is None:
                stack[-1]["text"].append(data)

        def end(tag):
            top = stack[-1]
            if top["inside"] and top["known"] is None:
                value = "".join(top["text"]).strip()
                if value or (top["empty"] and not top["counts"]):
                    put(None, value)
            stack.pop()

        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
        parser.Parse(text, True)
        return out

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([None if t.as_py() is None else scan(t.as_py()) for t in texts], kind)

    return F.arrow_udf(scan_batch, NODES_TYPE)(col_of(content))
