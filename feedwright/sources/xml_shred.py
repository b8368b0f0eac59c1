"""Parse landed XML documents into a nested element tree, one output row per document.

Spark's XML reader needs the row and field tags up front and cannot keep the order between
differently named siblings.  The feeds name neither their root nor their group tags, and a
case's children are routed by attribute whatever their tag, so documents are parsed here with
the standard-library expat parser inside ``mapInArrow``: each task parses whole documents of
its own Arrow batch and returns Arrow arrays, with no per-row Python after the parse.  Every
later step (validation, routing, flattening) is JVM-side: higher-order functions and
``inline`` over the nested columns.

Output per document (the ``body`` is dropped, other input columns are carried through):

* ``well_formed`` -- the body parsed as XML; ``parse_error`` the parser message otherwise.
* ``has_doctype`` -- the document carries a document type declaration.  Internal entities are
  never expanded (a default handler is installed), so entity tricks cannot inflate a parse.
* ``root_tag`` and ``nodes``: the root's children, each with its grandchildren, each of those
  with its own children -- three levels, which is all the feeds use.  Every element records
  its 0-based ``position`` among its siblings, ``tag``, ``attributes`` (map, values unescaped,
  empty values kept), ``text`` (its own character data, NULL when it has none) and the number
  of its child elements.

A document must fit in one task; the case feed is paged, so documents stay bounded as the
docket grows.  Non-200 responses are not parsed.
"""

from __future__ import annotations

import sys
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's parse code to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTRS = T.MapType(T.StringType(), T.StringType())


def _element_type(children: T.DataType | None) -> T.StructType:
    fields = [
        T.StructField("position", T.IntegerType()),
        T.StructField("tag", T.StringType()),
        T.StructField("attributes", _ATTRS),
        T.StructField("text", T.StringType()),
        T.StructField("n_children", T.IntegerType()),
    ]
    if children is not None:
        fields.append(T.StructField("children", T.ArrayType(children)))
    return T.StructType(fields)


LEVEL3 = _element_type(None)
LEVEL2 = _element_type(LEVEL3)
LEVEL1 = _element_type(LEVEL2)

PARSE_FIELDS = [
    T.StructField("well_formed", T.BooleanType()),
    T.StructField("has_doctype", T.BooleanType()),
    T.StructField("parse_error", T.StringType()),
    T.StructField("root_tag", T.StringType()),
    T.StructField("nodes", T.ArrayType(LEVEL1)),
]


def _arrow_element(level: int) -> pa.DataType:
    fields = [
        pa.field("position", pa.int32()),
        pa.field("tag", pa.string()),
        pa.field("attributes", pa.map_(pa.string(), pa.string())),
        pa.field("text", pa.string()),
        pa.field("n_children", pa.int32()),
    ]
    if level < 3:
        fields.append(pa.field("children", pa.list_(_arrow_element(level + 1))))
    return pa.struct(fields)


_ARROW_NODES = pa.list_(_arrow_element(1))


class _TreeBuilder:
    """Streaming expat handlers that keep the first three levels below the root."""

    def __init__(self):
        self.stack: list[dict] = []
        self.root_tag = None
        self.nodes: list[dict] = []
        self.has_doctype = False
        self.depth = 0

    def start(self, tag, attrs):
        depth = self.depth
        self.depth += 1
        if depth == 0:
            self.root_tag = tag
            self.stack.append({"children": self.nodes})
            return
        parent = self.stack[-1] if len(self.stack) == depth else None
        if parent is not None:
            parent["n_children"] = parent.get("n_children", 0) + 1
        if depth > 3 or parent is None:
            return
        siblings = parent["children"]
        node = {
            "position": len(siblings),
            "tag": tag,
            "attributes": list(attrs.items()),
            "text": None,
            "n_children": 0,
        }
        if depth < 3:
            node["children"] = []
        siblings.append(node)
        self.stack.append(node)

    def end(self, tag):
        self.depth -= 1
        if len(self.stack) > self.depth:
            self.stack.pop()

    def chars(self, data):
        if self.depth >= 2 and len(self.stack) == self.depth:
            node = self.stack[-1]
            node["text"] = data if node["text"] is None else node["text"] + data

    def doctype(self, *args):
        self.has_doctype = True


def parse_document(body: str | None) -> dict:
    """Parse one document; returns the parse fields of ``PARSE_FIELDS`` as Python values."""
    builder = _TreeBuilder()
    parser = expat.ParserCreate()
    parser.ordered_attributes = False
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.chars
    parser.StartDoctypeDeclHandler = builder.doctype
    parser.DefaultHandler = lambda data: None  # entity references go here and are not expanded
    parser.SetParamEntityParsing(expat.XML_PARAM_ENTITY_PARSING_NEVER)
    try:
        parser.Parse(body or "", True)
        ok, err = True, None
    except expat.ExpatError as exc:
        ok, err = False, str(exc)
    return {
        "well_formed": ok,
        "has_doctype": builder.has_doctype,
        "parse_error": err,
        "root_tag": builder.root_tag if ok else None,
        "nodes": builder.nodes if ok else [],
    }


DOCUMENTS_AT_ONCE = 16


def _in_groups(batches):
    """Parts of a few documents each: parsed documents take far more memory than their text."""
    for batch in batches:
        yield from (batch.slice(start, DOCUMENTS_AT_ONCE) for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE))


def _parse_batches(batches, carry: list[str], body_col: str, status_col: str | None):
    for batch in _in_groups(batches):
        bodies = batch.column(body_col).to_pylist()
        statuses = batch.column(status_col).to_pylist() if status_col else [None] * len(bodies)
        out = {k: [] for k in ("well_formed", "has_doctype", "parse_error", "root_tag", "nodes")}
        for body, status in zip(bodies, statuses):
            if status_col and status != "200":
                parsed = {"well_formed": None, "has_doctype": None, "parse_error": None,
                          "root_tag": None, "nodes": []}
            else:
                parsed = parse_document(body)
            for k in out:
                out[k].append(parsed[k])
        arrays = [batch.column(c) for c in carry] + [
            pa.array(out["well_formed"], pa.bool_()),
            pa.array(out["has_doctype"], pa.bool_()),
            pa.array(out["parse_error"], pa.string()),
            pa.array(out["root_tag"], pa.string()),
            pa.array(out["nodes"], _ARROW_NODES),
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=carry + list(out))


def shred_documents(docs: DataFrame, body_col: str = "body", status_col: str | None = "status") -> DataFrame:
    """Parse every document once; one row per input row with the parse fields added.

    Rows whose ``status_col`` is not '200' are carried through unparsed.
    """
    carry = [c for c in docs.columns if c != body_col]
    schema = T.StructType([docs.schema[c] for c in carry] + PARSE_FIELDS)
    return docs.mapInArrow(lambda it: _parse_batches(it, carry, body_col, status_col), schema)
