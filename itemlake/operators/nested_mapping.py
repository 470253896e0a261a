"""Mapping attributes to nested target columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.functions import casts, itemjson
from itemlake.operators import profile, scan


class Field(NamedTuple):
    source: str                 # attribute path, `.` stepping into maps
    source_type: str | None     # the type the attribute is taken to have; None if not stated
    target: str                 # column path, `.` stepping into structs
    target_type: str


USER_PROFILE = [
    Field("userId", "string", "id", "string"),
    Field("userName", None, "profile.name", "string"),
    Field("age", None, "profile.age", "int"),
    Field("premium", None, "profile.premium", "boolean"),
    Field("address.city", None, "home.city", "string"),
    Field("address.geo.lat", None, "home.geo.lat", "double"),
    Field("address.geo.lon", None, "home.geo.lon", "double"),
]
USER_FIELDS = ["id", "profile", "home.city", "home.geo.lat"]


def check(mapping: list[Field], found: dict[str, str]) -> None:
    """Raises ValueError for a target given twice, or inside another one, and for a stated source
    type that differs from the type ``found`` at the path. Paths of mixed type aren't in
    ``found``."""
    targets = sorted(tuple(f.target.lower().split(".")) for f in mapping)
    for one, following in zip(targets, targets[1:]):
        if following[:len(one)] == one:
            raise ValueError(f"target {'.'.join(one)} is given twice or holds {'.'.join(following)}")
    for f in mapping:
        path = ".".join(itemjson.profile_segment(name) for name in f.source.split("."))
        if f.source_type and found.get(path, f.source_type) != f.source_type:
            raise ValueError(f"{f.source} is {found[path]}, not {f.source_type}")


def nested_columns(mapping: list[Field], keep: list[str]) -> list[Column]:
    """The mapped columns, with only the fields listed in ``keep`` and those below them. A
    struct without any value is NULL."""
    def kept(target):
        return any(target == k or target.startswith(k + ".") for k in keep)

    tree: dict = {}
    for f in mapping:
        if kept(f.target):
            *parents, name = f.target.split(".")
            place = tree
            for parent in parents:
                place = place.setdefault(parent, {})
            place[name] = f

    def column(node) -> Column:
        if isinstance(node, Field):
            nodes = F.col("nodes")
            return casts.cast_node(casts.node_at(nodes, node.source), casts.T.DataType.fromDDL(node.target_type), nodes)
        members = {name: column(below) for name, below in node.items()}
        return F.when(F.coalesce(*[F.when(m.isNotNull(), True) for m in members.values()]),
                      F.struct(*[m.alias(name) for name, m in members.items()]))

    return [column(node).alias(name) for name, node in tree.items()]


def map_nested_targets(spark: SparkSession, root: str, table_id: int = 103, mapping: list[Field] | None = None,
                       keep: list[str] | None = None) -> DataFrame:
    """One table's snapshot items mapped to nested columns, one row per item; by default users
    with their profile and home. A mapping that contradicts the data's types fails first."""
    mapping, keep = mapping or USER_PROFILE, keep or USER_FIELDS
    items = scan.valid_snapshot_items(spark, root, [table_id], canon=False, staged=True,
                                      attributes={f.source.split(".")[0] for f in mapping})
    found = profile.infer(profile.profile(items)).where("NOT is_choice").select("path", "type").collect()
    check(mapping, dict(map(tuple, found)))
    return items.select("line_id", *nested_columns(mapping, keep))
