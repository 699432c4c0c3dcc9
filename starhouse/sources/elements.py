"""Elements of landed XML documents at any depth.

``from_xml`` reads elements only where its schema expects them. Here each document is
followed by its start and end tags instead, so a country counts wherever it stands,
also inside another one. One document is one row; its elements are spread over all
executors like the documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import base_name
from .geo import bound_document_batches, without_doctype

ELEMENT_SCHEMA = ("doc_id long, fonte string, position int, tag string, attributes map<string, string>, "
                  "children array<struct<tag: string, text: string, attributes: map<string, string>>>, "
                  "enclosing array<struct<tag: string, name: string>>")
_ROW = pa.schema([
    ("doc_id", pa.int64()), ("fonte", pa.string()), ("position", pa.int32()), ("tag", pa.string()),
    ("attributes", pa.map_(pa.string(), pa.string())),
    ("children", pa.list_(pa.struct([("tag", pa.string()), ("text", pa.string()),
                                     ("attributes", pa.map_(pa.string(), pa.string()))]))),
    ("enclosing", pa.list_(pa.struct([("tag", pa.string()), ("name", pa.string())])))])

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    parent: Element | None
    texts: list[str] = field(default_factory=list)
    children: list[tuple[str, str, dict[str, str]]] = field(default_factory=list)
    name: str | None = None
    is_leaf: bool = True

    def enclosing(self) -> list[Element]:
        """The elements around this one, from the root inwards."""
        return [*self.parent.enclosing(), self.parent] if self.parent else []


def elements_of(text: str, tags: tuple[str, ...]) -> list[Element]:
    """The elements of a document with one of ``tags``, in the order of their start tags,
    each with its children that hold no elements."""
    found: list[Element] = []
    current: Element | None = None

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal current
        if current:
            current.is_leaf = False
            current.texts.clear()
        current = Element(tag, attributes, current)
        if tag in tags:
            found.append(current)

    def end(tag: str) -> None:
        nonlocal current
        done, current = current, current.parent
        if done.is_leaf and current:
            text = "".join(done.texts)
            if current.tag in tags:
                current.children.append((tag, text, done.attributes))
            if tag == "name" and current.name is None:
                current.name = text

    def characters(data: str) -> None:
        if current.is_leaf:
            current.texts.append(data)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    parser.Parse(text, True)  # text is decoded already, so a declared encoding doesn't count
    return found


def find_elements(docs: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    """One row per element of ``tags`` at any depth of each document.

    Returns doc_id, fonte (the file name), position (1-based, by start tag), tag,
    attributes, children (tag, text and attributes of each child without elements of its own) and
    enclosing: the elements around it, root first, with the text of their first name
    child. A malformed document fails the job.
    """
    bound_document_batches(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, fonte, body in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    found = elements_of(body, tags)
                except expat.ExpatError as exc:
                    raise ValueError(f"document {doc_id}: malformed XML: {exc}") from exc
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": doc_id, "fonte": fonte, "position": k, "tag": e.tag, "attributes": list(e.attributes.items()),
                     "children": [{"tag": t, "text": text, "attributes": list(a.items())} for t, text, a in e.children],
                     "enclosing": [{"tag": a.tag, "name": a.name} for a in e.enclosing()]}
                    for k, e in enumerate(found, 1)], _ROW)

    return docs.select("doc_id", base_name("file_path"), without_doctype(F.col("body"))).mapInArrow(scan, ELEMENT_SCHEMA)


def child_texts(tag: str) -> Column:
    """Texts of an element's children of one kind, in document order."""
    return F.transform(F.filter("children", lambda c: c["tag"] == tag), lambda c: c["text"])


def countries_at_any_depth(elements: DataFrame) -> DataFrame:
    """Country elements with what the membership and unemployment reports read."""
    return elements.filter(F.col("tag") == "country").select(
        "doc_id", "position", F.try_element_at("attributes", F.lit("memberships")).alias("memberships"),
        child_texts("name").alias("names"), child_texts("government").alias("governments"),
        F.get(child_texts("unemployment"), F.lit(0)).alias("unemployment"))
