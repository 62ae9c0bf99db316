"""Extract values from XML records.

Spark's ``xpath`` functions parse a record once per path and fail the task on malformed XML, and
``from_xml`` can neither search at arbitrary depth nor separate mixed content. This module parses
each record once and returns only raw text, leaving further processing to Spark expressions.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


class XmlSelector(NamedTuple):
    """An ElementTree path, a reader applied to each matching element, and its result type."""

    path: str
    read: Callable[[Element], object]
    type: pa.DataType


def leading_text(path: str) -> XmlSelector:
    """Select the text before the element's first child."""
    return XmlSelector(path, lambda element: element.text or "", pa.string())


def whole_text(path: str) -> XmlSelector:
    """Select all text in the element and its descendants."""
    return XmlSelector(path, lambda element: "".join(element.itertext()), pa.string())


def attribute(path: str, name: str) -> XmlSelector:
    return XmlSelector(path, lambda element: element.get(name, ""), pa.string())


def child_count(path: str) -> XmlSelector:
    return XmlSelector(path, len, pa.int32())


def child_texts(path: str, *children: str) -> XmlSelector:
    """Select the leading text of the named children as a struct; missing children are null."""
    return XmlSelector(
        path,
        lambda element: tuple(element.findtext(child) for child in children),
        pa.struct([(child, pa.string()) for child in children]),
    )


def _parse(xml: str) -> Element | None:
    """Parse without namespace processing, as fragments lack the document's prefix declarations."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    return builder.close()


def extract(xml: Column, selectors: Mapping[str, XmlSelector]) -> Column:
    """Return a struct with one array per selector, in document order, or null for malformed XML."""
    result_type = pa.struct(
        [(name, pa.list_(selector.type)) for name, selector in selectors.items()]
    )
    readers = [(selector.path, selector.read) for selector in selectors.values()]

    def parse_record(record: str | None) -> tuple | None:
        root = _parse(record or "")
        if root is None:
            return None
        return tuple(
            [read(element) for element in root.iterfind(path)] for path, read in readers
        )

    @F.arrow_udf(from_arrow_type(result_type))
    def extract_xml(records: pa.Array) -> pa.Array:
        return pa.array(
            [parse_record(record) for record in records.to_pylist()], result_type
        )

    return extract_xml(xml)


def first(texts: Column) -> Column:
    """Return the first extracted text, or ``''`` if there is none."""
    return F.coalesce(F.get(texts, 0), F.lit(""))
