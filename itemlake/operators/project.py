"""Projections of items onto declared target columns: mapping, field
selection, resolving to declared types, splitting mixed-type attributes, and
checks of the declarations themselves."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemlake.functions import casts, itemjson
from itemlake.operators import profile, scan
from itemlake.sources import store


@dataclass(frozen=True)
class Declaration:
    column_id: int
    table_id: int
    ordinal: int
    source_path: str
    target_name: str
    target_type: str          # trimmed and lower-cased
    data_type: T.DataType | None  # None when Spark does not know the type

    @property
    def profile_path(self) -> str:
        """The source path in profile form: lower-cased, ``.``-joined."""
        return ".".join(itemjson.profile_segment(s) for s in self.source_path.split("."))


def declarations(spark: SparkSession, root: str, table_id: int | None = None) -> list[Declaration]:
    """Declared target columns, in (table_id, ordinal) order."""
    df = store.target_columns(spark, root)
    if table_id is not None:
        df = df.where(F.col("table_id") == F.lit(table_id))
    rows = df.collect()
    types: dict[str, T.DataType | None] = {}
    out = []
    for r in sorted(rows, key=lambda r: (r["table_id"], r["ordinal"], r["column_id"])):
        t = (r["target_type"] or "").strip().lower()
        if t not in types:
            types[t] = casts.parse_type(spark, t)
        out.append(Declaration(r["column_id"], r["table_id"], r["ordinal"], r["source_path"],
                               r["target_name"], t, types[t]))
    return out


def mapped_columns(decls: list[Declaration], nodes: Column | None = None) -> list[Column]:
    """One Column per declaration: the value at its source path cast to its
    type, named by its target name."""
    nodes = F.col("nodes") if nodes is None else nodes
    return [casts.cast_node(casts.node_at(nodes, d.source_path), d.data_type, nodes)
            .alias(d.target_name) for d in decls]


def apply_mapping_frame(items: DataFrame, decls: list[Declaration], keep=("line_id",)) -> DataFrame:
    """Projects, renames and casts items by ``decls``: one row per item."""
    return items.select(*keep, *mapped_columns(decls))


def table_items(spark: SparkSession, root: str, table_id: int, paths: list[str]) -> DataFrame:
    """One table's snapshot items, parsed for the values at ``paths`` alone."""
    return scan.valid_snapshot_items(spark, root, [table_id], canon=False,
                                     attributes={path.split(".")[0] for path in paths})


def apply_mapping(spark: SparkSession, root: str, table_id: int = 109) -> DataFrame:
    """One table's snapshot items projected by its declared mapping."""
    decls = declarations(spark, root, table_id)
    return apply_mapping_frame(table_items(spark, root, table_id, [d.source_path for d in decls]), decls)


def match_catalog(spark: SparkSession, root: str, table_id: int = 104) -> DataFrame:
    """Each declared column of one table resolved to its declared type, values
    of every kind cast by the fixed rules of ``casts``."""
    return apply_mapping(spark, root, table_id)


def select_fields(spark: SparkSession, root: str, table_id: int = 103) -> DataFrame:
    """Only the listed attribute paths of a table's items, including nested
    members; no item is dropped."""
    nodes = F.col("nodes")
    user = casts.node_at(nodes, "userId")
    city = casts.node_at(nodes, "address.city")
    lat = casts.node_at(nodes, "address.geo.lat")
    return table_items(spark, root, table_id, ["userId", "address"]).select(
        "line_id",
        F.when(user["kind"] == "string", user["text"]).alias("user_id"),
        F.when(city["kind"] == "string", city["text"]).alias("address_city"),
        F.when(lat["kind"] == "number", lat["text"].try_cast("double")).alias("address_geo_lat"))


def choice_values(items: DataFrame, choices: DataFrame) -> DataFrame:
    """Per item and top-level choice path (``choices``: table_id, path): the
    value of the first non-null spelling in code-point order, as ``n``."""
    top = F.filter("nodes", lambda x: (x["depth"] == 1) & (x["kind"] != "null"))
    first = F.filter(top, lambda x: ~F.exists(
        top, lambda y: (y["ppath"] == x["ppath"]) & (y["name"] < x["name"])))
    return (items.select("table_id", "line_id", F.explode(first).alias("n"))
            .withColumn("path", F.col("n.ppath"))
            # One row per mixed attribute: broadcast, so that the values of one aren't gathered in one task.
            .join(F.broadcast(choices), ["table_id", "path"], "left_semi"))


def make_struct(spark: SparkSession, root: str) -> DataFrame:
    """Every value of each top-level mixed-type path, split by kind into one
    member per kind, so that no value is lost."""
    items = scan.valid_snapshot_items(spark, root, canon=False, staged=True)
    inf = profile.infer(profile.profile(items))
    choices = (inf.where(F.col("is_choice") & (F.col("depth") == 1)
                         & ~F.col("path").contains(".") & ~F.col("path").contains("[]"))
               .select("table_id", "path"))
    v = choice_values(items, choices)
    k, t = F.col("n.kind"), F.col("n.text")
    return v.select(
        "table_id", "line_id", "path", k.alias("kind"),
        F.when(k == "number", t.try_cast("double")).alias("number_value"),
        F.when(k == "string", t).alias("string_value"),
        F.when(k == "boolean", t == "true").alias("boolean_value"))


def _per_declaration(items: DataFrame, decls: list[Declaration], fields) -> DataFrame:
    """One row per (item, declaration of its table) in a single pass over the
    items: ``fields(d, node)`` gives the struct members for declaration ``d``."""
    by_table: dict[int, list[Declaration]] = {}
    for d in decls:
        by_table.setdefault(d.table_id, []).append(d)
    nodes = F.col("nodes")
    pick = None
    for tid, ds in by_table.items():
        arr = F.array(*[F.struct(F.lit(d.column_id).alias("column_id"),
                                 *fields(d, casts.node_at(nodes, d.source_path)))
                        for d in ds])
        pick = (F.when(F.col("table_id") == F.lit(tid), arr) if pick is None
                else pick.when(F.col("table_id") == F.lit(tid), arr))
    return (items.where(F.col("table_id").isin(list(by_table)))
            .select("table_id", "line_id", F.explode(pick).alias("d")))


def _present(n: Column) -> Column:
    return n.isNotNull() & (n["kind"] != "null")


def target_cast_losses(spark: SparkSession, root: str) -> DataFrame:
    """For every declared column: source values present, kept by its type's
    cast, and lost."""
    decls = declarations(spark, root)
    items = scan.valid_snapshot_items(spark, root, canon=False)
    nodes = F.col("nodes")

    def fields(d, n):
        kept = casts.cast_node(n, d.data_type, nodes).isNotNull() if d.data_type else F.lit(False)
        return [_present(n).alias("present"), (_present(n) & kept).alias("kept")]

    rows = _per_declaration(items, decls, fields)
    agg = rows.groupBy(F.col("d.column_id").alias("column_id")).agg(
        F.count_if("d.present").alias("n_present"), F.count_if("d.kept").alias("n_kept"))
    dd = declarations_frame(spark, decls)
    return (dd.join(agg, "column_id", "left")
            .select("column_id", "table_id", "target_name",
                    F.coalesce("n_present", F.lit(0)).alias("n_present"),
                    F.coalesce("n_kept", F.lit(0)).alias("n_kept"))
            .withColumn("n_lost", F.col("n_present") - F.col("n_kept")))


def published_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and distinct counts of every declared column of the typed
    tables built from the declarations."""
    decls = declarations(spark, root)
    items = scan.valid_snapshot_items(spark, root, canon=False, staged=True)
    nodes = F.col("nodes")
    # One member for each declared type, so that values are compared as that type. Types
    # outside the casts' families have no values.
    types = {d.data_type.simpleString(): d.data_type for d in decls if casts.family_of_type(d.data_type)}

    def fields(d, n):
        own = d.data_type.simpleString() if d.data_type else None
        v = casts.cast_node(n, d.data_type, nodes) if own in types else F.lit(None)
        typed = [(v if name == own else F.lit(None)).cast(t).alias(f"v{i}") for i, (name, t) in enumerate(types.items())]
        return [F.struct(v.isNull().alias("null"), *typed).alias("value"), v.isNull().alias("is_null")]

    rows = _per_declaration(items, decls, fields)
    agg = rows.groupBy(F.col("d.column_id").alias("column_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("d.is_null").alias("n_null"),
        F.count_distinct(F.when(~F.col("d.is_null"), F.col("d.value"))).alias("n_distinct"))
    per_table = items.groupBy("table_id").agg(F.count(F.lit(1)).alias("items"))
    dd = declarations_frame(spark, decls)
    return (dd.join(agg, "column_id", "left").join(per_table, "table_id", "left")
            .select("column_id", "table_id", "target_name",
                    F.coalesce("n_rows", F.col("items"), F.lit(0)).alias("n_rows"),
                    F.coalesce("n_null", F.col("items"), F.lit(0)).alias("n_null"),
                    F.coalesce("n_distinct", F.lit(0)).alias("n_distinct")))


def declarations_frame(spark: SparkSession, decls: list[Declaration]) -> DataFrame:
    schema = ("column_id long, table_id long, ordinal int, source_path string, "
              "target_name string, target_type string, known boolean, profile_path string, "
              "family string")
    return spark.createDataFrame(
        [(d.column_id, d.table_id, d.ordinal, d.source_path, d.target_name, d.target_type,
          d.data_type is not None, d.profile_path, casts.family_of_type(d.data_type))
         for d in decls], schema)


def validate_target_declarations(spark: SparkSession, root: str) -> DataFrame:
    """Issues of declared target columns: unknown types, names clashing by
    case, paths no item fills, and ordinals that are not exactly 1..n."""
    decls = declarations(spark, root)
    dd = declarations_frame(spark, decls)
    unknown = dd.where(~F.col("known")).select("column_id", "table_id", F.lit("unknown_type").alias("issue"))
    names_ = dd.groupBy("table_id", F.lower("target_name").alias("ln")).agg(F.count(F.lit(1)).alias("n"))
    dup = (dd.withColumn("ln", F.lower("target_name")).join(names_.where("n > 1"), ["table_id", "ln"])
           .select("column_id", "table_id", F.lit("duplicate_name").alias("issue")))
    ords = dd.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("ordinal").alias("nd"),
        F.min("ordinal").alias("lo"), F.max("ordinal").alias("hi"))
    bad_tables = ords.where(~((F.col("nd") == F.col("n")) & (F.col("lo") == 1) & (F.col("hi") == F.col("n"))))
    bad_ord = (dd.join(bad_tables.select("table_id"), "table_id")
               .select("column_id", "table_id", F.lit("bad_ordinal").alias("issue")))
    items = scan.valid_snapshot_items(spark, root, canon=False)
    rows = _per_declaration(items, decls, lambda d, n: [_present(n).alias("present")])
    seen = rows.where("d.present").select(F.col("d.column_id").alias("column_id")).distinct()
    absent = (dd.join(seen, "column_id", "left_anti")
              .select("column_id", "table_id", F.lit("path_never_present").alias("issue")))
    return unknown.unionByName(dup).unionByName(absent).unionByName(bad_ord)


def _inferred_family(t: Column) -> Column:
    return (F.when(t.isin("bigint", "double") | t.startswith("decimal"), F.lit("number"))
            .when(t.isin("string", "boolean", "binary", "struct", "array"), t))


def declared_vs_inferred_types(spark: SparkSession, root: str) -> DataFrame:
    """Each declared type against the type inferred from the data at the
    same path, and whether both fall in one value family."""
    decls = declarations(spark, root)
    dd = declarations_frame(spark, decls)
    inf = profile.infer(profile.profile(scan.valid_snapshot_items(spark, root, canon=False)))
    inf = inf.select("table_id", F.col("path").alias("profile_path"), F.col("type").alias("inferred_type"))
    j = dd.join(inf, ["table_id", "profile_path"], "left")
    fam = _inferred_family(F.col("inferred_type"))
    same = F.when(F.col("family").isNotNull() & fam.isNotNull(), F.col("family") == fam)
    return j.select("column_id", "table_id", F.col("target_type").alias("declared_type"),
                    "inferred_type", same.alias("same_family"))


def name_token(name: Column) -> Column:
    """The last word of a camelCase or snake_case name, lower-cased:
    createdAt and shipped_at both give ``at``."""
    return F.lower(F.regexp_extract(name, r"([A-Z][a-z0-9]*|[a-z0-9]+)$", 1))


def default_target_type(inferred: Column) -> Column:
    """The declared type an inferred type maps to when nothing is learned:
    itself, with maps published as JSON text and lists as string arrays."""
    return (F.when(inferred == "struct", F.lit("string"))
            .when(inferred == "array", F.lit("array<string>"))
            .otherwise(inferred))


def type_class(inferred: Column) -> Column:
    """An inferred type without its parameters: decimal(7,2) gives decimal."""
    return F.regexp_replace(inferred, r"\(.*\)$", "")


def learn_target_types(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From declared examples (inferred_type, token, declared_type): the most
    frequent declared type per (inferred type class, name token), and per
    class alone; ties go to the smaller type text."""
    examples = examples.withColumn("inferred_type", type_class(F.col("inferred_type")))
    counts = examples.groupBy("inferred_type", "token", "declared_type").agg(F.count(F.lit(1)).alias("n"))
    pick = F.min_by(F.struct("declared_type", "n"), F.struct((-F.col("n")).alias("neg"), "declared_type"))
    by_both = counts.groupBy("inferred_type", "token").agg(pick.alias("b"))
    per_type = (counts.groupBy("inferred_type", "declared_type").agg(F.sum("n").alias("n"))
                .groupBy("inferred_type").agg(pick.alias("t")))
    return by_both, per_type


def suggest_for(targets: DataFrame, examples: DataFrame) -> DataFrame:
    """Suggested declared types for ``targets`` (rows with inferred_type and
    token) learned from ``examples``: by type and name token, else by type,
    else the default mapping. Adds suggested_type, basis and support."""
    by_both, per_type = learn_target_types(examples)
    t = targets.withColumn("__class", type_class(F.col("inferred_type")))
    j = (t.join(by_both.withColumnRenamed("inferred_type", "__class"), ["__class", "token"], "left")
         .join(per_type.withColumnRenamed("inferred_type", "__class"), "__class", "left"))
    return j.select(
        *targets.columns,
        F.coalesce("b.declared_type", "t.declared_type", default_target_type(F.col("inferred_type")))
        .alias("suggested_type"),
        F.when(F.col("b").isNotNull(), F.lit("type_and_name"))
        .when(F.col("t").isNotNull(), F.lit("type")).otherwise(F.lit("default")).alias("basis"),
        F.coalesce("b.n", "t.n", F.lit(0)).alias("support"))


def declared_examples(spark: SparkSession, root: str, inf: DataFrame) -> DataFrame:
    """Declared columns with a known type joined to the inferred type of their
    source path: table_id, inferred_type, token, declared_type."""
    dd = declarations_frame(spark, declarations(spark, root)).where("known")
    last = F.element_at(F.split("source_path", r"\."), -1)
    return (dd.join(inf.select("table_id", F.col("path").alias("profile_path"), F.col("type")
                               .alias("inferred_type")), ["table_id", "profile_path"])
            .select("table_id", "inferred_type", name_token(last).alias("token"),
                    F.col("target_type").alias("declared_type")))


def suggest_target_types(spark: SparkSession, root: str) -> DataFrame:
    """Proposed declared types for the top-level attributes of tables that
    have no declarations, learned from the tables that do: the declared type
    most often given to attributes of the same inferred type and the same
    last name word."""
    items = scan.valid_snapshot_items(spark, root, canon=False, staged=True)
    inf = profile.infer(profile.profile(items))
    examples = declared_examples(spark, root, inf)
    declared_tables = store.target_columns(spark, root).select("table_id").distinct()
    spelling = (profile.top_level_names(items).groupBy("table_id", "path")
                .agg(F.array_min(F.collect_list("name")).alias("name")))
    targets = (inf.where(F.col("depth") == 1)
               .join(declared_tables, "table_id", "left_anti")
               .join(spelling, ["table_id", "path"])
               .select("table_id", "path", F.col("type").alias("inferred_type"),
                       name_token(F.col("name")).alias("token")))
    return suggest_for(targets, examples.drop("table_id")).select(
        "table_id", "path", "inferred_type", "suggested_type", "basis", "support")
