"""Typed values from item nodes, as Spark Column expressions.

A node (see ``itemjson``) holds a value's kind and its text. ``cast_node``
turns it into a value of a target Spark type by fixed rules that do not depend
on the session's ANSI setting:

- string: a string as is, a number as its text, a boolean as true/false.
- int, bigint (and the other integral types): a number, or a string of an
  optional ``-`` and digits, in range; fractions truncate toward zero.
- decimal(p,s), double, float: a number, or a numeric string (sign, digits,
  fraction, exponent), rounded half away from zero; NULL when too large; NaN
  and infinities give NULL.
- boolean: true/false, those words as strings in any case, numbers 0 and 1.
- timestamp: text ``YYYY-MM-DD`` then ``T`` or space then ``HH:MM:SS`` with an
  optional ``Z``, read as UTC; or a number of epoch seconds.
- array<T>: a list or set, each element cast to T.
- struct: a map, each member found by its name, ignoring case, and cast to its type.
- anything else: NULL.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemlake.functions.itemjson import XSEP

INTEGER_TEXT = r"^-?[0-9]+\z"
FRACTION_TEXT = r"^-?[0-9]+[.][0-9]+\z"
NUMERIC_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-5][0-9])Z?\z"
# Epoch seconds that give a timestamp between years 1 and 9999.
MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def parse_type(spark: SparkSession, text: str | None) -> T.DataType | None:
    """The Spark type named by ``text`` (trimmed, lower-cased), or None when
    Spark does not know it."""
    if text is None:
        return None
    t = text.strip().lower()
    if not t:
        return None
    try:
        return spark.range(0).select(F.lit(None).cast(t).alias("v")).schema["v"].dataType
    except AnalysisException:
        return None


def family_of_type(dt: T.DataType | None) -> str | None:
    """Value family of a declared type: string, number, boolean, binary,
    struct or array; None for other types."""
    if dt is None:
        return None
    if isinstance(dt, (T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "string"
    if isinstance(dt, _INTEGRAL + (T.DecimalType, T.DoubleType, T.FloatType)):
        return "number"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.BinaryType):
        return "binary"
    if isinstance(dt, T.StructType):
        return "struct"
    if isinstance(dt, T.ArrayType):
        return "array"
    return None


def xpath_of(source_path: str) -> str:
    """The node ``xpath`` of a declared source path whose ``.`` steps into maps."""
    return XSEP.join(source_path.split("."))


def node_at(nodes: Column, source_path: str) -> Column:
    """The node at ``source_path`` (exact names, ``.`` stepping into maps), or
    NULL when the path is absent."""
    xp = xpath_of(source_path)
    return F.try_element_at(F.filter(nodes, lambda n: n["xpath"] == F.lit(xp)), F.lit(1))


def top_node(nodes: Column, name: Column | str) -> Column:
    """The top-level node whose name equals ``name`` exactly, or NULL."""
    nm = F.lit(name) if isinstance(name, str) else name
    return F.try_element_at(
        F.filter(nodes, lambda n: (n["depth"] == 1) & (n["name"] == nm)), F.lit(1))


def member(nodes: Column, parent: Column, name: str) -> Column:
    """The member of the node at position ``parent`` (0 for the item) whose name is ``name``
    ignoring case: of several, the first non-null one in code-point order of spelling. NULL if
    there is none."""
    spelled = F.filter(nodes, lambda c: (c["parent"] == parent) & (F.lower(c["name"]) == F.lit(name.lower())) & (c["kind"] != "null"))
    return F.array_min(F.transform(spelled, lambda c: F.struct(c["name"].alias("name"), c.alias("node"))))["node"]


def cast_member(nodes: Column, parent: Column, name: str, dt: T.DataType) -> Column:
    """``member`` cast to ``dt``. The member is looked up once, however often the cast refers to it."""
    return F.get(F.transform(F.array(member(nodes, parent, name)), lambda n: cast_node(n, dt, nodes)), F.lit(0))


def _kind(n):
    return n["kind"]


def _text(n):
    return n["text"]


def to_string(n: Column) -> Column:
    return F.when(_kind(n).isin("string", "number", "boolean"), _text(n))


def _integer_text(n: Column) -> Column:
    k, t = _kind(n), _text(n)
    return (F.when((k == "number") & t.rlike(INTEGER_TEXT), t)
            .when((k == "number") & t.rlike(FRACTION_TEXT), F.regexp_extract(t, r"^(-?[0-9]+)", 1))
            .when(k == "number", t.try_cast("decimal(38,18)").try_cast("bigint").cast("string"))
            .when((k == "string") & t.rlike(INTEGER_TEXT), t))


def to_integral(n: Column, dt: T.DataType) -> Column:
    return _integer_text(n).try_cast("bigint").try_cast(dt)


def _numeric_text(n: Column) -> Column:
    k, t = _kind(n), _text(n)
    return F.when(k == "number", t).when((k == "string") & t.rlike(NUMERIC_TEXT), t)


def to_fractional(n: Column, dt: T.DataType) -> Column:
    v = _numeric_text(n).try_cast(dt)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        v = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    return v


def to_boolean(n: Column) -> Column:
    k, t = _kind(n), _text(n)
    num = t.try_cast("decimal(38,18)")
    return (F.when(k == "boolean", t == "true")
            .when((k == "string") & F.lower(t).isin("true", "false"), F.lower(t) == "true")
            .when((k == "number") & (num == 0), F.lit(False))
            .when((k == "number") & (num == 1), F.lit(True)))


def to_timestamp(n: Column) -> Column:
    k, t = _kind(n), _text(n)

    def part(i):
        return F.regexp_extract(t, TIMESTAMP_TEXT, i).cast("int")

    text_ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5),
                                   part(6).cast("decimal(16,6)"), F.lit("UTC"))
    secs = t.try_cast("decimal(38,6)")
    epoch_ts = F.timestamp_seconds(
        F.when((secs >= MIN_EPOCH) & (secs <= MAX_EPOCH), secs).cast("decimal(18,6)"))
    return (F.when((k == "string") & t.rlike(TIMESTAMP_TEXT), text_ts)
            .when(k == "number", epoch_ts))


def cast_node(n: Column, dt: T.DataType | None, nodes: Column | None = None) -> Column:
    """``n`` cast to ``dt`` by the rules of this module; a typed NULL for
    types without a rule, and a string NULL when ``dt`` is None (unknown)."""
    if dt is None:
        return F.lit(None).cast("string")
    if isinstance(dt, T.StringType):
        v = to_string(n)
    elif isinstance(dt, _INTEGRAL):
        v = to_integral(n, dt)
    elif isinstance(dt, (T.DecimalType, T.DoubleType, T.FloatType)):
        v = to_fractional(n, dt)
    elif isinstance(dt, T.BooleanType):
        v = to_boolean(n)
    elif isinstance(dt, T.TimestampType):
        v = to_timestamp(n)
    elif isinstance(dt, T.ArrayType) and nodes is not None:
        elem = dt.elementType
        v = F.when(_kind(n) == "list", F.transform(
            F.filter(nodes, lambda c: c["parent"] == n["pos"]),
            lambda c: cast_node(c, elem, nodes)))
    elif isinstance(dt, T.StructType) and nodes is not None:
        v = F.when(_kind(n) == "map", F.struct(*[
            cast_member(nodes, n["pos"], f.name, f.dataType).alias(f.name) for f in dt.fields]))
    else:
        v = F.lit(None)
    return v.cast(dt)


def json_text(n: Column) -> Column:
    """A top-level node's value as JSON text: containers from their plain
    JSON, strings and binaries quoted, NULL for absent values."""
    k, t = _kind(n), _text(n)
    q =F.regexp_replace(F.to_json(F.array(t)), r"^\[|\]$", "")
    return (F.when(k.isin("map", "list"), n["jtext"])
            .when(k.isin("string", "binary"), q)
            .when(k.isin("number", "boolean"), t)
            .when(k == "null", F.lit("null")))
