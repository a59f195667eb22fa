"""Strict test of XML text.

``from_xml`` is lenient: a bare ``&`` or a misspelt end tag makes it drop the
records around the fault without an error, so it cannot tell a broken file from
a short one. A strict parser reads each file once, whatever its depth, and
lists the records that must come out of it with their children in order. Files
that declare entities of their own, which ``from_xml`` refuses, are written out
with the entities replaced.
"""

from __future__ import annotations

from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col_of

SCAN_TYPE = "struct<children: array<array<string>>, expanded: string>"
# Text with its entities replaced may be so many times as long, beyond a first million characters.
MOST_EXPANSION = 20


def scan_xml(content, name) -> Column:
    """``children``: the names of the child elements of each ``name`` element directly below the root.
    ``expanded``: the text without entity declarations, if it has any. Null when ``content`` is null or not well-formed.
    """
    # A local function travels with the job, so executors need no copy of this package.
    most = MOST_EXPANSION

    def written_out(text):
        out, size = [], 0

        def put(piece):
            nonlocal size
            size += len(piece)
            if size > most * len(text) + 1_000_000:
                raise ValueError("entities expand too far")
            out.append(piece)

        parser = expat.ParserCreate()
        parser.StartElementHandler = lambda tag, attributes: put(
            f"<{tag}{''.join(f' {k}={quoteattr(v)}' for k, v in attributes.items())}>")
        parser.EndElementHandler = lambda tag: put(f"</{tag}>")
        parser.CharacterDataHandler = lambda data: put(escape(data))
        parser.Parse(text, True)
        return "".join(out)

    def scan(text, element):
        if text is None:
            return None
        depth, found, declared = 0, [], []

        def start(tag, attributes):
            nonlocal depth
            if depth == 1:
                found.append([] if tag == element else None)
            elif depth == 2 and found[-1] is not None:
                found[-1].append(tag)
            depth += 1

        def end(tag):
            nonlocal depth
            depth -= 1

        parser = expat.ParserCreate()
        parser.StartElementHandler = start
        parser.EndElementHandler = end
        parser.EntityDeclHandler = lambda *declaration: declared.append(1)
        try:
            parser.Parse(text, True)
            return {"children": [f for f in found if f is not None], "expanded": written_out(text) if declared else None}
        except (expat.ExpatError, UnicodeEncodeError, ValueError):
            return None

    def scan_batch(texts: pa.Array, elements: pa.Array) -> pa.Array:
        kind = pa.struct([("children", pa.list_(pa.list_(pa.string()))), ("expanded", pa.string())])
        return pa.array([scan(t.as_py(), e.as_py()) for t, e in zip(texts, elements, strict=True)], kind)

    return F.arrow_udf(scan_batch, SCAN_TYPE)(col_of(content), col_of(name))
