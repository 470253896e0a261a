"""Types of items at all depths, and item values in those types.

``Shape`` gathers what a path holds over all items. From it come the Spark type of the
published column and the conversion of each decoded value, which runs in Arrow-batched tasks.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import types as T

from itemlake.functions.itemjson import at_any_depth, decoded, profile_segment, to_plain_json

SEGMENT = re.compile(r"(\[\]|\{\})|(?:^|\.)(`(?:[^`]|``)*`|[a-z0-9_]*)")
# Path segments for the elements of lists, and for the values of maps whose names are data.
ELEMENT, KEYED = "[]", "{}"
SCALARS = {"string": T.StringType(), "boolean": T.BooleanType(), "binary": T.BinaryType()}


class Shape:
    """What one path holds: its value families, the type of its numbers, and the shapes below
    it by path segment (``[]`` for the elements of lists, ``{}`` for the values of keyed maps)."""

    def __init__(self):
        self.families: set[str] = set()
        self.number = None
        self.below: dict[str, Shape] = defaultdict(Shape)

    def add(self, path: str, kind: str, number: T.DataType | None) -> None:
        """Notes that values of ``kind`` occur at ``path`` below this one."""
        shape = self
        for element, name in SEGMENT.findall(path):
            shape = shape.below[element or name]
        if kind != "null":
            shape.families.add(kind)
        if kind == "number":
            shape.number = number

    def members(self) -> list[str]:
        return sorted(name for name in self.below if name not in (ELEMENT, KEYED))

    def family_type(self, family: str) -> T.DataType:
        if family == "number":
            return self.number
        if family == "list":
            return T.ArrayType(self.below[ELEMENT].type() if ELEMENT in self.below else T.StringType())
        if family == "map" and KEYED in self.below:
            return T.MapType(T.StringType(), self.below[KEYED].type())
        if family == "map":
            # Maps that are always empty have no members to type: they become the text {}.
            return T.StructType([T.StructField(plain_name(m), self.below[m].type()) for m in self.members()]
                                ) if self.members() else T.StringType()
        return SCALARS[family]

    def type(self) -> T.DataType:
        """The Spark type of the path: with several families, a struct with a member for each."""
        families = sorted(self.families)
        if len(families) > 1:
            return T.StructType([T.StructField(f, self.family_type(f)) for f in families])
        return self.family_type(families[0]) if families else T.StringType()

    def type_text(self) -> str:
        """``type`` in words, with members as they are written in paths."""
        def of(family):
            if family == "list":
                return f"array<{self.below[ELEMENT].type_text() if ELEMENT in self.below else 'string'}>"
            if family == "map" and self.members():
                return f"struct<{','.join(f'{m}:{self.below[m].type_text()}' for m in self.members())}>"
            return self.family_type(family).simpleString()
        families = sorted(self.families)
        if len(families) > 1:
            return f"struct<{','.join(f'{f}:{of(f)}' for f in families)}>"
        return of(families[0]) if families else "string"

    def value(self, v):
        """A decoded value as Arrow takes it for ``type``."""
        kind, payload, _ = v
        if kind == "null":
            return None
        if kind == "number":
            out = (int(payload) if isinstance(self.number, T.LongType)
                   else float(payload) if isinstance(self.number, T.DoubleType) else Decimal(payload))
        elif kind == "binary":
            out = base64.b64decode(payload)
        elif kind == "list":
            out = [self.below[ELEMENT].value(x) for x in payload]
        elif kind == "map" and KEYED in self.below:
            out = [(clean_text(name), self.below[KEYED].value(x)) for name, x in payload]
        elif kind == "map":
            out = self.struct(payload) if self.members() else to_plain_json(v)
        elif kind == "string":
            out = clean_text(payload)
        else:
            out = payload
        return {kind: out} if len(self.families) > 1 else out

    def struct(self, members) -> dict:
        """A map's members by column name. Of spellings that differ only by case, the first
        non-null one in code-point order counts."""
        out = {}
        for name, v in sorted(members, key=lambda m: m[0]):
            segment = profile_segment(name)
            column = plain_name(segment)
            if segment in self.below and out.get(column) is None:
                out[column] = self.below[segment].value(v)
        return out


def clean_text(text: str) -> str:
    """``text`` without lone surrogates, which JSON allows but Arrow can't hold."""
    return text.encode("utf-8", "replace").decode()


def plain_name(segment: str) -> str:
    """The name in a path segment, without the backticks of the path form."""
    return segment[1:-1].replace("``", "`") if segment.startswith("`") else segment


def rows_of(shape: Shape, tags: dict[str, str], schema: pa.Schema):
    """A function for ``mapInArrow`` over valid lines (line, tagged): the items as rows of
    ``schema``, one column for each member of ``shape``."""
    def run(batches):
        for batch in batches:
            rows = [at_any_depth(line, lambda deep: shape.struct(decoded(line, tagged, tags, deep)[1]))
                    for line, tagged in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([row.get(f.name) for row in rows], f.type) for f in schema],
                                             schema=schema)
    return run


# The conversion travels with the job, as the parser does.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["rows_of"]))
