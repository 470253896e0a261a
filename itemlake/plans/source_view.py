"""Registering a table's snapshot as a source view with one column per
top-level attribute path, as a crawler would."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemlake.functions import names
from itemlake.operators import profile
from itemlake.sources import store


def default_view_name(spark: SparkSession, root: str, table_id: int) -> str:
    row = (store.source_tables(spark, root).where(F.col("table_id") == F.lit(table_id))
           .select(names.target_table_name(F.col("table_name")).alias("t")).first())
    return "src_" + (row["t"] if row else str(table_id))


def top_value(nodes: Column, path: str) -> Column:
    """The value node of a top-level path: among its spellings, the first
    non-null one in code-point order of spelling, else any null one."""
    cands = F.filter(nodes, lambda x: (x["depth"] == 1) & (x["ppath"] == F.lit(path)))
    ordered = F.array_sort(cands, lambda a, b: F.when(
        (a["kind"] == "null") != (b["kind"] == "null"),
        F.when(a["kind"] == "null", F.lit(1)).otherwise(F.lit(-1)))
        .when(a["name"] < b["name"], F.lit(-1))
        .when(a["name"] > b["name"], F.lit(1)).otherwise(F.lit(0)))
    return F.try_element_at(ordered, F.lit(1))


def column_name(path: str) -> str:
    """Column name of a top-level path: the lower-cased name, without the
    backticks of the path form."""
    if path.startswith("`") and path.endswith("`"):
        return path[1:-1].replace("``", "`")
    return path


def scalar_value(n: Column, type_text: str) -> Column:
    """A non-choice top-level value in its inferred type; containers as
    semi-structured values."""
    k, t = n["kind"], n["text"]
    if type_text in ("struct", "array"):
        return F.try_parse_json(n["jtext"])
    if type_text == "string":
        return F.when(k == "string", t)
    if type_text == "boolean":
        return F.when(k == "boolean", t == "true")
    if type_text == "binary":
        return F.when(k == "binary", F.unbase64(t))
    return F.when(k == "number", t.try_cast(type_text))


def variant_value(n: Column) -> Column:
    """Any top-level value as a semi-structured (VARIANT) value."""
    from itemlake.functions.casts import json_text
    return F.try_parse_json(json_text(n))


def source_columns(top_rows) -> list[Column]:
    """One column per top-level path; choices stay VARIANT."""
    cols = []
    for r in sorted(top_rows, key=lambda r: r["path"]):
        n = top_value(F.col("nodes"), r["path"])
        v = variant_value(n) if r["is_choice"] else scalar_value(n, r["type"])
        cols.append(v.alias(column_name(r["path"])))
    return cols


def register(items: DataFrame, top_rows, view_name: str) -> DataFrame:
    """Registers ``items`` (one row per valid line) as the view ``view_name``."""
    view = items.select(*source_columns(top_rows))
    view.createOrReplaceTempView(view_name)
    return view


def crawl_table(spark: SparkSession, root: str, table_id: int = 103,
                view_name: str | None = None) -> DataFrame:
    """Discovers one table's schema over all valid items of its snapshot and
    registers the snapshot as a source view (``src_<published name>`` unless
    named), replacing an earlier view of the table. Returns one row per path
    at any depth: path, type, is_choice and its ordinal in code-point order.
    An empty snapshot registers nothing.

    The snapshot is parsed once into a staged table; discovery, the schema
    and the view both read the staged rows. The driver gets the top-level paths
    only, which are the view's columns.
    """
    from itemlake.plans import export
    exports = store.snapshot_exports(spark, root).where(F.col("table_id") == F.lit(table_id))
    items = export.stage_lines(spark, root, exports).where(F.col("status") == "ok")
    inf = profile.infer(profile.profile(items))
    rows = inf.select("path", "type", "is_choice", "depth").where("depth = 1").collect()
    if rows:
        register(items, rows,
                 view_name or default_view_name(spark, root, table_id))
    return inf.select("path", "type", "is_choice",
                      F.row_number().over(Window.orderBy("path")).cast("int").alias("ordinal"))


def crawl_all_tables(spark: SparkSession, root: str, db: str = "sources") -> DataFrame:
    """Registers every store table's snapshot as a table of the catalog database ``db``, apart
    from published tables, so that any job reads it by database and name. Crawling again replaces
    the sources. Tables without items, and tables whose name another one has taken, are left
    out; the report tells which."""
    from itemlake.plans import catalog, export
    parsed = export.stage_lines(spark, root, store.snapshot_exports(spark, root))
    valid = parsed.where(F.col("status") == "ok")
    schemas = export.discovered_schemas(valid)
    plan = export.plan_all(spark, root, parsed).select("table_id", "target_name", "status").collect()

    def crawl(row) -> tuple:
        tid, name, status = row
        if status != "exported":
            return tid, name, status, 0, 0, 0
        columns = schemas.get(tid, [])
        items = valid.where(F.col("table_id") == F.lit(tid))
        # Items without any attribute still are rows, which Parquet keeps with one column.
        source = catalog.full_refresh(
            items.select(*(source_columns(columns) or [F.lit(True).alias(export.PLACEHOLDER)])), name, db=db,
            properties={catalog.SOURCE_TABLE: str(tid)})
        return tid, name, "registered", source.count(), len(columns), sum(c["is_choice"] for c in columns)

    with ThreadPoolExecutor(export.EXPORT_THREADS) as pool:
        report = list(pool.map(crawl, plan))
    return spark.createDataFrame(report, "table_id long, source_name string, status string, n_rows long, "
                                         "n_columns int, n_choices int")
