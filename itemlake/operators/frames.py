"""Transforms of a wide frame, one column per attribute, such as the source
view a crawl registers: keep usable columns, merge case-variant columns,
project/rename/cast, keep listed fields, resolve semi-structured (VARIANT)
columns to a target schema, and split the remaining mixed columns by kind.

They compose with ``DataFrame.transform`` and use built-in expressions only;
a mixed-type attribute is a VARIANT column until it is resolved.
"""

from __future__ import annotations

import re
from collections import OrderedDict

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemlake.functions import names
from itemlake.operators import nested_mapping

# Python forms of the name policies (``\\z`` is Java's end of text).
_POLICY_RE = {k: re.compile(v.replace("\\z", "\\Z")) for k, v in names.POLICIES.items()}

# Value families of a VARIANT value by the type name schema_of_variant gives.
_FAMILY_OF_VARIANT = [
    ("number", r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"),
    ("string", r"^STRING$"),
    ("boolean", r"^BOOLEAN$"),
    ("binary", r"^BINARY$"),
    ("struct", r"^OBJECT.*$"),
    ("array", r"^ARRAY.*$"),
]
# Member type of each family in a split column.
_MEMBER_TYPE = {"array": "string", "binary": "binary", "boolean": "boolean", "number": "double",
                "string": "string", "struct": "string"}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _col(path: str) -> Column:
    return F.col(".".join(_q(p) for p in path.split(".")))


def read_catalog_table(spark: SparkSession, db: str, table: str) -> DataFrame:
    """A source by its catalog name: a crawled source view or any table. A
    missing table raises."""
    return spark.table(f"{_q(db)}.{_q(table)}") if db else spark.table(_q(table))


def has_items(df: DataFrame) -> bool:
    """Whether the frame has at least one row; reads at most one."""
    return not df.isEmpty()


def filter_columns(df: DataFrame, policy: str = "identifier") -> DataFrame:
    """Keeps, in order, the columns whose names pass ``policy``: ``strict``
    allows ASCII letters and digits, ``identifier`` also ``_``. Keeping no
    column raises."""
    rx = _POLICY_RE[policy]
    kept = [c for c in df.columns if rx.match(c)]
    if not kept:
        raise ValueError(f"no column passes the {policy} policy")
    return df.select(*[F.col(_q(c)) for c in kept])


def dedupe_columns(df: DataFrame, how: str = "first") -> DataFrame:
    """Keeps one column per name ignoring case, at the place of its first
    occurrence: ``first`` keeps that column and its type, ``coalesce`` takes
    the first non-null value among the group's columns, cast to its type."""
    positional = df.toDF(*[f"__c{i}" for i in range(len(df.columns))])
    groups: OrderedDict[str, list[int]] = OrderedDict()
    for i, c in enumerate(df.columns):
        groups.setdefault(c.lower(), []).append(i)
    types = [f.dataType for f in df.schema.fields]
    cols = []
    for idxs in groups.values():
        first = idxs[0]
        if how == "first" or len(idxs) == 1:
            v = F.col(f"__c{first}")
        else:
            v = F.coalesce(*[F.col(f"__c{i}").cast(types[first]) for i in idxs])
        cols.append(v.alias(df.columns[first]))
    return positional.select(*cols)


def _type_at(df: DataFrame, path: str) -> T.DataType | None:
    """The type of the column or field at ``path``, or None if there is none."""
    try:
        return df.select(_col(path)).schema.fields[0].dataType
    except AnalysisException:
        return None


def apply_mapping(df: DataFrame, mappings: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """Projects, renames and casts by (source path, source type, target path, target type)
    tuples, in list order; other columns are dropped. The default is the identity mapping of the
    top-level columns. Dotted source paths read nested fields, dotted targets build them; a
    built struct without any value is NULL. An absent source gives a typed NULL and a failed cast
    NULL; a VARIANT source is read at any depth of its target type (see ``fitted``), unless the
    source and target types are equal, which leaves the choice for later steps. A target given
    twice or inside another one raises, as does a source type that a typed column contradicts."""
    if mappings is None:
        if len({c.lower() for c in df.columns}) < len(df.columns):
            raise ValueError("duplicate column names")
        return df
    nested_mapping.check([nested_mapping.Field(*m) for m in mappings], {})
    tree: dict = {}
    for src, src_type, dst, dst_type in mappings:
        found, target = _type_at(df, src), T.DataType.fromDDL(dst_type)
        if found is None:
            value = F.lit(None).cast(target)
        elif not isinstance(found, T.VariantType):
            if T.DataType.fromDDL(src_type) != T.DataType.fromDDL(found.simpleString()):
                raise ValueError(f"{src} is {found.simpleString()}, not {src_type}")
            value = fitted(_col(src), found, target)
        else:
            value = _col(src) if src_type.lower() == dst_type.lower() else fitted(_col(src), found, target)
        *parents, name = dst.split(".")
        place = tree
        for parent in parents:
            place = place.setdefault(parent, {})
        place[name] = value

    def built(node) -> Column:
        if isinstance(node, Column):
            return node
        members = {name: built(below) for name, below in node.items()}
        return F.when(F.coalesce(*[F.when(m.isNotNull(), True) for m in members.values()]),
                      F.struct(*[m.alias(name) for name, m in members.items()]))

    return df.select(*[built(node).alias(name) for name, node in tree.items()])


def select_fields(df: DataFrame, paths: list[str]) -> DataFrame:
    """Keeps the listed field paths in list order, ignoring unknown ones. A nested path keeps all
    its parents, with the listed members alone; lists on the way are stepped through, with or
    without ``[]`` in the path (``a.b[].c``). NULL parents and elements stay NULL. Rows are never
    dropped."""
    tree: dict = {}
    for path in paths:
        names_, types_, dt = [], df.schema, None
        for name in path.replace("[]", "").split("."):
            while isinstance(types_, T.ArrayType):
                types_ = types_.elementType
            dt = next((f for f in types_.fields if f.name.lower() == name.lower()), None) if isinstance(types_, T.StructType) else None
            if dt is None:
                break
            names_.append(dt.name)
            types_ = dt.dataType
        if dt is None:
            continue
        place = tree
        for name in names_[:-1]:
            place = place.setdefault(name, {})
            if place is None:
                break
        else:
            place[names_[-1]] = None        # the whole field, also where members of it were listed

    def kept(value: Column, dt: T.DataType, below: dict | None) -> Column:
        if below is None:
            return value
        if isinstance(dt, T.ArrayType):
            return F.transform(value, lambda x: kept(x, dt.elementType, below))
        return F.when(value.isNotNull(), F.struct(*[kept(value[name], dt[name].dataType, b).alias(name) for name, b in below.items()]))

    return df.select(*[kept(F.col(_q(name)), df.schema[name].dataType, below).alias(name) for name, below in tree.items()])


def fitted(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """``value`` of type ``source`` as ``target``, at every depth: members of structs are found by
    name, ignoring case, lists are converted element by element, and what can't be cast is NULL in
    its place. In a VARIANT, which can hold several spellings of a name, the first non-null
    one in code-point order counts."""
    mixed = isinstance(source, T.VariantType)
    if isinstance(target, T.VariantType) and mixed:
        return value
    if isinstance(target, T.ArrayType) and (mixed or isinstance(source, T.ArrayType)):
        elements = F.try_variant_get(value, "$", "array<variant>") if mixed else value
        return F.transform(elements, lambda x: fitted(x, T.VariantType() if mixed else source.elementType, target.elementType))
    if isinstance(target, T.StructType) and mixed:
        members = F.try_variant_get(value, "$", "map<string,variant>")

        def found(name: str) -> Column:
            spelled = F.map_filter(members, lambda k, v: (F.lower(k) == F.lit(name.lower())) & ~F.is_variant_null(v))
            return F.try_element_at(members, F.array_min(F.map_keys(spelled)))

        return F.when(members.isNotNull(), F.struct(*[fitted(found(f.name), source, f.dataType).alias(f.name) for f in target.fields]))
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        have = {f.name.lower(): f for f in reversed(source.fields)}
        fields = [(f, have.get(f.name.lower())) for f in target.fields]
        return F.when(value.isNotNull(), F.struct(*[
            (fitted(value[own.name], own.dataType, f.dataType) if own else F.lit(None).cast(f.dataType)).alias(f.name) for f, own in fields]))
    return F.try_variant_get(value, "$", target.simpleString()) if mixed else value.try_cast(target)


def match_catalog(df: DataFrame, target: str | T.StructType, keep_choices=()) -> DataFrame:
    """Exactly the target's columns, in its order (``target`` is a table name or a schema): frame
    columns matched by name ignoring case and converted to the target types at every depth (see
    ``fitted``); target columns missing from the frame are NULL, and those named in
    ``keep_choices`` stay VARIANT."""
    schema = df.sparkSession.table(target).schema if isinstance(target, str) else target
    have = {f.name.lower(): f for f in df.schema.fields}
    keep = {k.lower() for k in keep_choices}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            v = F.lit(None).cast(f.dataType)
        elif f.name.lower() in keep and isinstance(src.dataType, T.VariantType):
            v = F.col(_q(src.name))
        else:
            v = fitted(F.col(_q(src.name)), src.dataType, f.dataType)
        cols.append(v.alias(f.name))
    return df.select(*cols)


def variant_family(v: Column) -> Column:
    """The value family of a VARIANT value: number, string, boolean, binary,
    struct or array; NULL for a JSON null or an absent value."""
    t = F.schema_of_variant(v)
    out = None
    for fam, rx in _FAMILY_OF_VARIANT:
        out = F.when(t.rlike(rx), F.lit(fam)) if out is None else out.when(t.rlike(rx), F.lit(fam))
    return F.when(v.isNotNull() & ~F.is_variant_null(v), out)


def variant_kinds(df: DataFrame) -> dict[str, dict[str, str]]:
    """The families held by each VARIANT column and the type that keeps their values, from one
    aggregation pass. Numbers get the narrowest of bigint, decimal and double that holds all digits."""
    vcols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.VariantType)]
    if not vcols:
        return {}
    seen = []
    for c in vcols:
        v = F.col(_q(c))
        number = F.schema_of_variant(v)
        scale = F.when(number.startswith("DECIMAL"), F.regexp_extract(number, r",\s*(\d+)\)", 1).cast("int")).otherwise(0)
        digits = F.length(F.regexp_replace(F.try_variant_get(v, "$", "string"), r"\..*|-", ""))
        whole = variant_family(v) == "number"
        seen.append(F.struct(F.array_sort(F.collect_set(variant_family(v))).alias("families"), F.max(F.when(whole, digits)).alias("digits"),
                             F.max(F.when(whole, scale)).alias("scale"),
                             F.bool_or(whole & number.isin("DOUBLE", "FLOAT")).alias("floating")).alias(c))
    row, out = df.agg(*seen).first(), {}
    for c in vcols:
        r = row[c]
        out[c] = {family: _MEMBER_TYPE[family] for family in r["families"]}
        if "number" in out[c] and not r["floating"] and r["digits"] + r["scale"] <= 38:
            out[c]["number"] = "bigint" if not r["scale"] and r["digits"] <= 18 else f"decimal({r['digits'] + r['scale']},{r['scale']})"
    return out


def make_struct(df: DataFrame, kinds: dict[str, dict[str, str]] | dict[str, list[str]] | None = None) -> DataFrame:
    """Turns each remaining VARIANT column into a struct with one member per family it holds,
    named by family in alphabetical order; exactly one member is set, and a null or absent value
    gives a NULL struct. Numbers share one ``number`` member, whose type keeps all their digits;
    objects and arrays are kept as JSON text, with numbers as written. ``kinds`` gives the families,
    or families with member types, of each column; without it, the frame is profiled first.
    Other columns pass."""
    kinds = variant_kinds(df) if kinds is None else kinds
    cols = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        if f.name not in kinds or not isinstance(f.dataType, T.VariantType):
            cols.append(c)
            continue
        fam = variant_family(c)
        types_ = kinds[f.name] if isinstance(kinds[f.name], dict) else {k: _MEMBER_TYPE[k] for k in kinds[f.name]}
        members = [F.when(fam == k, F.to_json(c) if k in ("struct", "array") else F.try_variant_get(c, "$", t)).cast(t).alias(k)
                   for k, t in sorted(types_.items())]
        # A column holding only nulls has no member; it stays a NULL string.
        cols.append(F.when(fam.isNotNull(), F.struct(*members)).alias(f.name) if members
                    else F.lit(None).cast("string").alias(f.name))
    return df.select(*cols)
