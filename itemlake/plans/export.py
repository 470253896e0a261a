"""Exporting store tables to typed, published Parquet tables.

The flow for one table: pick its snapshot (latest COMPLETED export), parse
the dump lines once into a staged table in the checkpoint folder, count and
quarantine corrupt lines, discover the schema over all valid items, project
the items (by the table's declarations or by the discovered schema), and
publish with a write-then-switch refresh. Counts come from aggregations and
from observations on the write pass, never from collecting rows.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from itemlake.functions import casts, names
from itemlake.operators import profile, project, scan
from itemlake.plans import catalog, source_view
from itemlake.sources import staging, store

# Concurrent table writes of one all-tables export.
EXPORT_THREADS = 8


@dataclass
class ExportResult:
    table_id: int
    target_name: str
    status: str
    items_read: int = 0
    corrupt_lines: int = 0
    rows_written: int = 0
    columns: list = field(default_factory=list)
    schema: list = field(default_factory=list)
    table: DataFrame | None = None
    quarantine_path: str | None = None


def target_names(spark: SparkSession, root: str) -> DataFrame:
    return store.source_tables(spark, root).select(
        "table_id", "table_name", "pk_attr", "sk_attr", "reported_items",
        names.target_table_name(F.col("table_name")).alias("target_name"))


def target_name_of(spark: SparkSession, root: str, table_id: int) -> str:
    row = target_names(spark, root).where(F.col("table_id") == F.lit(table_id)).first()
    if row is None:
        raise ValueError(f"no store table {table_id}")
    return row["target_name"]


def stage_lines(spark: SparkSession, root: str, exports: DataFrame, *, canon: bool = False,
                valid_text: bool = False) -> DataFrame:
    """Parses the dump lines of ``exports`` once and writes them to a staged
    table in the checkpoint folder, partitioned by table, so that counting,
    discovery and projection all read the parsed rows instead of parsing
    again, and a lost executor recomputes from the staged files. The text of
    valid lines is left out unless ``valid_text`` asks for it."""
    parsed = scan.parsed_lines(spark, root, exports, canon=canon, keep_line=True, even=True).drop("plain")
    if not valid_text:
        parsed = scan.corrupt_text_only(parsed)
    return staging.stage(parsed, "parsed", ["table_id"])


def line_counts(parsed: DataFrame) -> DataFrame:
    """Per table: lines read, corrupt lines and valid lines."""
    return parsed.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("items_read"),
        F.count_if(F.col("status") != "ok").alias("corrupt_lines"),
        F.count_if(F.col("status") == "ok").alias("valid_lines"))


def write_quarantine(parsed: DataFrame, target: str) -> str:
    """Writes the corrupt lines of ``parsed`` with their reasons and text."""
    spark = parsed.sparkSession
    path = f"{catalog.publish_root(spark)}/_quarantine/{target}/run-{catalog.new_run_id()}"
    scan.quarantine(parsed).write.parquet(path)
    return path


def write_quarantine_all(parsed: DataFrame) -> str:
    """Writes the corrupt lines of every table in one pass, one folder per
    table (``table_id=N``), with their reasons and text."""
    spark = parsed.sparkSession
    path = f"{catalog.publish_root(spark)}/_quarantine/all/run-{catalog.new_run_id()}"
    scan.quarantine(parsed).write.partitionBy("table_id").parquet(path)
    return path


def discovered_schemas(valid: DataFrame, key: str = "table_id") -> dict[object, list[dict]]:
    """Inferred schema rows per table, or other ``key`` (path, type, is_choice, families,
    depth, spellings) from one aggregation pass over ``valid``; the driver gets the
    top-level paths, which are the columns to publish."""
    inf = profile.infer(profile.profile(valid, (key,)), (key,))
    spell = (profile.top_level_names(valid, key)
             .groupBy(key, "path").agg(F.array_sort(F.collect_list("name")).alias("spellings")))
    rows = (inf.join(spell, [key, "path"], "left")
            .select(key, "path", "type", "is_choice", "families", "depth", "spellings")
            .where("depth = 1").collect())
    out: dict[object, list[dict]] = {}
    for r in rows:
        out.setdefault(r[key], []).append(r.asDict())
    return out


def discovered_schema(valid: DataFrame) -> list[dict]:
    """Inferred schema rows of one table's valid items."""
    schemas = discovered_schemas(valid)
    return next(iter(schemas.values()), [])


def _top_candidates(path: str, policy: str) -> Column:
    return F.filter("nodes", lambda x: (x["depth"] == 1) & (x["ppath"] == F.lit(path))
                    & names.passes(x["name"], policy))


def _first_non_null(cands: Column) -> Column:
    nn = F.filter(cands, lambda x: x["kind"] != "null")
    return F.try_element_at(F.array_sort(nn, lambda a, b: F.when(a["name"] < b["name"], F.lit(-1))
                                         .when(a["name"] > b["name"], F.lit(1)).otherwise(F.lit(0))),
                            F.lit(1))


def _typed(n: Column, type_text: str) -> Column:
    k, t = n["kind"], n["text"]
    if type_text in ("struct", "array"):
        return F.when(k.isin("map", "list"), n["jtext"])
    if type_text == "string":
        return F.when(k == "string", t)
    if type_text == "boolean":
        return F.when(k == "boolean", t == "true")
    if type_text == "binary":
        return F.when(k == "binary", F.unbase64(t))
    return F.when(k == "number", t.try_cast(type_text))


def _choice_struct(n: Column, families: list[str]) -> Column:
    k, t = n["kind"], n["text"]
    members = []
    for fam in sorted(families):
        if fam == "boolean":
            v = F.when(k == "boolean", t == "true")
        elif fam == "number":
            v = F.when(k == "number", t.try_cast("double"))
        elif fam == "string":
            v = F.when(k == "string", t)
        elif fam == "binary":
            v = F.when(k == "binary", F.unbase64(t))
        else:
            v = F.when(k == fam, n["jtext"])
        members.append(v.alias(fam))
    return F.when(n.isNotNull() & (k != "null"), F.struct(*members))


def discovered_columns(schema: list[dict], policy: str = "identifier", how: str = "coalesce"
                       ) -> list[tuple[str, Column, Column, str]]:
    """(column name, value, source present, path) per top-level path kept by
    ``policy``. Spellings differing by case are merged: ``coalesce`` takes the
    first non-null value in code-point order of spelling, ``first`` always
    reads the first passing spelling. Choices become structs with one member
    per family; containers are published as JSON text."""
    pattern = names.POLICIES[policy]
    import re
    rx = re.compile(pattern.replace("\\z", "\\Z"))
    out = []
    for r in sorted((r for r in schema if r["depth"] == 1), key=lambda r: r["path"]):
        kept = [s for s in (r["spellings"] or []) if rx.match(s)]
        if not kept:
            continue
        cands = _top_candidates(r["path"], policy)
        if how == "first":
            first = sorted(kept)[0]
            n = F.try_element_at(F.filter(cands, lambda x: (x["name"] == F.lit(first))
                                          & (x["kind"] != "null")), F.lit(1))
        else:
            n = _first_non_null(cands)
        value = (_choice_struct(n, r["families"]) if r["is_choice"]
                 else _typed(n, r["type"]))
        any_src = F.exists(F.filter("nodes", lambda x: (x["depth"] == 1) & (x["ppath"] == F.lit(r["path"]))),
                           lambda x: x["kind"] != "null")
        out.append((source_view.column_name(r["path"]), value, any_src, r["path"]))
    return out


def export_declared(spark: SparkSession, root: str, table_id: int, export_id: int | None = None,
                    *, target: str | None = None, db: str | None = None,
                    extra: dict[str, Column] | None = None,
                    partition_by: list[str] | None = None,
                    remove_previous: bool = False) -> ExportResult:
    """Exports one table typed by its declared target columns.

    ``export_id`` picks an export other than the snapshot; ``extra`` adds
    derived columns (such as a partition date) to the published rows.
    """
    target = target or target_name_of(spark, root, table_id)
    owner = catalog.table_source(spark, target, db).get(catalog.SOURCE_TABLE, table_id)
    if owner != table_id:
        raise ValueError(f"{target} holds the rows of store table {owner}; name another target for {table_id}")
    if export_id is None:
        exports = store.snapshot_exports(spark, root).where(F.col("table_id") == F.lit(table_id))
    else:
        exports = store.export_runs(spark, root).where(F.col("export_id") == F.lit(export_id))
    parsed = stage_lines(spark, root, exports)
    c = line_counts(parsed).first()
    if c is None or c["valid_lines"] == 0:
        return ExportResult(table_id, target, "skipped_empty",
                            c["items_read"] if c else 0, c["corrupt_lines"] if c else 0)
    qpath = write_quarantine(parsed, target)
    valid = parsed.where(F.col("status") == "ok")
    schema = discovered_schema(valid)
    decls = publishable(project.declarations(spark, root, table_id))
    nodes = F.col("nodes")
    flags = []
    for d in decls:
        n = casts.node_at(nodes, d.source_path)
        flags.append((n.isNotNull() & (n["kind"] != "null")).alias(present(d.target_name)))
    extra_cols = [v.alias(k) for k, v in (extra or {}).items()]
    out = valid.select(*project.mapped_columns(decls), *extra_cols, *flags)
    table, rows, colstats = _publish_with_flags(
        out, [d.target_name for d in decls] + list(extra or {}), [d.target_name for d in decls], target, db,
        partition_by, remove_previous, {catalog.SOURCE_TABLE: str(table_id)})
    result = ExportResult(table_id, target, "exported", c["items_read"], c["corrupt_lines"], rows,
                          colstats, schema, table, qpath)
    write_report(spark, result)
    return result


def write_report(spark: SparkSession, res: ExportResult) -> str:
    """Writes an export's load report, one row per published column with the
    table's counts, as JSON below ``_reports/<target>``; returns its folder."""
    path = f"{catalog.publish_root(spark)}/_reports/{res.target_name}/run-{catalog.new_run_id()}"
    rows = [(res.table_id, res.target_name, res.status, res.items_read, res.corrupt_lines,
             res.rows_written, c["name"], c["n_published"], c["n_lost"]) for c in res.columns]
    spark.createDataFrame(rows, "table_id long, target_name string, status string, items_read long, "
                                "corrupt_lines long, rows_written long, column string, "
                                "n_published long, n_lost long").coalesce(1).write.json(path)
    return path


PLACEHOLDER = "item"


def publishable(decls: list[project.Declaration]) -> list[project.Declaration]:
    """The declarations with target names that differ by more than case, as columns of one
    table must. The first by ordinal keeps its name; a later one gets the first free name of
    ``<name>_2``, ``<name>_3`` and so on."""
    declared, taken, out = {d.target_name.lower() for d in decls}, set(), []
    for d in decls:
        name, n = d.target_name, 2
        while name.lower() in taken or (n > 2 and name.lower() in declared):
            name, n = f"{d.target_name}_{n}", n + 1
        taken.add(name.lower())
        out.append(replace(d, target_name=name))
    return out


def present(name: str) -> str:
    """Column that tells whether an item has the attribute of column ``name``. No attribute
    has such a name: published names hold no spaces."""
    return f"{name} present"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _publish_with_flags(df: DataFrame, data_cols: list[str], flags: list[str], target: str, db, partition_by,
                        remove_previous: bool = False, properties: dict[str, str] | None = None):
    """Writes ``df`` as the new snapshot of ``target``, observing on the write
    pass the rows written and, per column in ``flags``, the values published
    and the values lost: present in the source (the column ``present(name)`` of ``df``) but NULL when published."""
    spark = df.sparkSession
    obs = Observation(f"load_{target}_{catalog.new_run_id()}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    for name in flags:
        metrics.append(F.count_if(F.col(quoted(name)).isNotNull()).alias(f"nn_{name}"))
        metrics.append(F.count_if(F.col(quoted(present(name))) & F.col(quoted(name)).isNull()).alias(f"lost_{name}"))
    observed = df.observe(obs, *metrics).select(*[F.col(quoted(c)) for c in data_cols])
    table = catalog.full_refresh(observed, target, db=db, partition_by=partition_by,
                                 remove_previous=remove_previous, properties=properties)
    m = obs.get
    cols = [{"name": n, "n_published": m.get(f"nn_{n}", 0), "n_lost": m.get(f"lost_{n}", 0)}
            for n in flags]
    return table, int(m["rows"]), cols


def export_discovered(valid: DataFrame, target: str, schema: list[dict], *, policy: str = "identifier",
                      how: str = "coalesce", db: str | None = None, properties: dict[str, str] | None = None):
    """Publishes one table's valid items with columns from the discovered
    schema."""
    cols = discovered_columns(schema, policy, how)
    if not cols:
        # Parquet needs a column: without any name to publish, the rows are kept with this one.
        cols = [(PLACEHOLDER, F.lit(True), F.lit(False), None)]
    df = valid.select(*[v.alias(name) for name, v, _, _ in cols],
                      *[p.alias(present(name)) for name, _, p, _ in cols])
    table, rows, stats = _publish_with_flags(df, [name for name, _, _, _ in cols],
                                             [name for name, _, _, path in cols if path], target, db, None,
                                             properties=properties)
    path_of = {name: path for name, _, _, path in cols}
    for st in stats:
        st["path"] = path_of[st["name"]]
    return table, rows, stats


# --- queries over one table ------------------------------------------------

def export_table(spark: SparkSession, root: str, table_id: int = 101) -> DataFrame:
    """The published rows of one table exported by its declarations."""
    res = export_declared(spark, root, table_id)
    if res.table is None:
        return spark.table(catalog.qualified(spark, res.target_name)) \
            if catalog.table_exists(spark, res.target_name) else _empty_declared(spark, root, table_id)
    return res.table


def _empty_declared(spark, root, table_id) -> DataFrame:
    decls = publishable(project.declarations(spark, root, table_id))
    return spark.range(0).select(*[casts.cast_node(F.lit(None), d.data_type).alias(d.target_name)
                                   for d in decls])


def query_table(spark: SparkSession, root: str, table_id: int = 101) -> DataFrame:
    """Order counts and totals by status over the published orders table."""
    target = export_declared(spark, root, table_id).target_name
    return catalog.query_table(spark, f"""
        SELECT status, count(*) AS n_orders, count(total) AS n_with_total,
               sum(total) AS sum_total
        FROM {catalog.qualified(spark, target)} GROUP BY status""")


def _two_completed(spark, root, table_id):
    ex = (store.completed_exports(spark, root).where(F.col("table_id") == F.lit(table_id))
          .where(F.col("recency") <= 2).orderBy(F.col("recency").desc()).collect())
    return [r["export_id"] for r in ex]


def refresh_published_table(spark: SparkSession, root: str, table_id: int = 119) -> DataFrame:
    """Publishes a table's earlier COMPLETED export, then refreshes it from the
    latest one: the table ends with exactly the latest export's items. The
    new snapshot is written before the switch, and the earlier snapshot,
    written by this run, is removed after it."""
    exports = _two_completed(spark, root, table_id)
    target = target_name_of(spark, root, table_id) + "_refreshed"
    res = None
    for i, export_id in enumerate(exports):
        res = export_declared(spark, root, table_id, export_id, target=target, remove_previous=i > 0)
    return res.table if res and res.table is not None else _empty_declared(spark, root, table_id)


def append_to_catalog_table(spark: SparkSession, root: str, table_id: int = 101) -> DataFrame:
    """Publishes a table's earlier COMPLETED export, then appends its later
    export's rows converted the same way, matching columns by name."""
    exports = _two_completed(spark, root, table_id)
    target = target_name_of(spark, root, table_id) + "_appended"
    first = export_declared(spark, root, table_id, exports[0], target=target)
    if len(exports) > 1:
        decls = publishable(project.declarations(spark, root, table_id))
        later = store.export_runs(spark, root).where(F.col("export_id") == F.lit(exports[1]))
        valid = stage_lines(spark, root, later).where(F.col("status") == "ok")
        rows = valid.select(*project.mapped_columns(decls))
        # Columns in a different order on purpose of the by-name match.
        rows = rows.select(*sorted(rows.columns))
        if first.table is None:
            catalog.full_refresh(rows.select(*[d.target_name for d in decls]), target)
        else:
            catalog.write_catalog_table(rows, target)
    return spark.table(catalog.qualified(spark, target))


def export_partitioned_by_date(spark: SparkSession, root: str, table_id: int = 101,
                               date_column: str = "created_at") -> DataFrame:
    """Publishes a table partitioned by the UTC date of ``date_column``, one
    folder per date, and returns the row count of each partition."""
    from itemlake.operators.changes import utc_day
    decls = project.declarations(spark, root, table_id)
    src = next(d for d in decls if d.target_name == date_column)
    day = utc_day(casts.cast_node(casts.node_at(F.col("nodes"), src.source_path), src.data_type))
    target = target_name_of(spark, root, table_id) + "_by_date"
    res = export_declared(spark, root, table_id, target=target,
                          extra={"created_date": day}, partition_by=["created_date"])
    if res.table is None:
        return spark.range(0).select(F.lit(None).cast("date").alias("created_date"),
                                     F.lit(0).cast("long").alias("n_rows"))
    return res.table.groupBy("created_date").agg(F.count(F.lit(1)).alias("n_rows"))


# --- all tables ------------------------------------------------------------

def plan_all(spark: SparkSession, root: str, parsed: DataFrame) -> DataFrame:
    """Outcome of exporting every store table: skipped_empty, name_collision
    or exported, with line counts. One row per store table."""
    counts = line_counts(parsed)
    t = target_names(spark, root).join(counts, "table_id", "left").select(
        "table_id", "target_name",
        F.coalesce("items_read", F.lit(0)).alias("items_read"),
        F.coalesce("corrupt_lines", F.lit(0)).alias("corrupt_lines"),
        F.coalesce("valid_lines", F.lit(0)).alias("valid_lines"))
    skipped = F.col("valid_lines") == 0
    w = Window.partitionBy("target_name").orderBy("table_id")
    earlier = F.sum(F.when(~skipped, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    status = (F.when(skipped, F.lit("skipped_empty"))
              .when(F.coalesce(earlier, F.lit(0)) > 0, F.lit("name_collision"))
              .otherwise(F.lit("exported")))
    return t.select("table_id", "target_name", status.alias("status"), "items_read",
                    "corrupt_lines",
                    F.when(status == "exported", F.col("valid_lines")).otherwise(F.lit(0))
                    .cast("long").alias("rows_written"))


def run_key(spark: SparkSession, root: str, policy: str, how: str) -> str:
    """Identifies one all-tables export: the same snapshots under the same
    rules give the same key, so a restarted run finds its progress."""
    ex = sorted(r["export_id"] for r in store.snapshot_exports(spark, root).select("export_id").collect())
    h = hashlib.sha256(json.dumps([root, ex, policy, how]).encode()).hexdigest()[:16]
    return f"run-{h}"


def _progress_path(spark, key):
    return f"{catalog.publish_root(spark)}/_progress/{key}"


def _finished(spark: SparkSession, key: str) -> dict[int, dict]:
    path = _progress_path(spark, key)
    if not catalog.path_exists(spark, path):
        return {}
    return {r["table_id"]: r.asDict() for r in spark.read.json(path).collect()}


def _mark_finished(spark: SparkSession, key: str, table_id: int, target: str, location: str,
                   rows: int) -> None:
    rec = spark.createDataFrame([(table_id, target, location, rows)],
                                "table_id long, target_name string, location string, rows_written long")
    path = f"{_progress_path(spark, key)}/table_id={table_id}"
    if not catalog.path_exists(spark, path + "/_SUCCESS"):
        rec.coalesce(1).write.mode("overwrite").json(path)


def export_all(spark: SparkSession, root: str, *, policy: str = "identifier", how: str = "coalesce",
               resume: bool = False, db: str | None = None, stop_after: int | None = None,
               column_stats: dict | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """Exports every store table with valid items to its own published table
    and returns each table's outcome.

    With ``resume``, finished tables are recorded under the publish root and a
    restarted run skips them; an unfinished table is rewritten whole into a
    new snapshot folder, so no reader sees a half-written table. ``stop_after``
    stops the run after that many tables (for restarts). ``column_stats``, a
    dict, receives per table the counts observed on each write pass.
    ``parsed`` passes snapshot lines the caller has already staged.
    """
    db = db or catalog.database(spark)
    if parsed is None:
        parsed = stage_lines(spark, root, store.snapshot_exports(spark, root))
    outcome = plan_all(spark, root, parsed)
    write_quarantine_all(parsed)
    todo = outcome.where(F.col("status") == "exported").select("table_id", "target_name").collect()
    key = run_key(spark, root, policy, how) if resume else None
    done = _finished(spark, key) if resume else {}
    for tid, rec in done.items():
        # Another export may have switched the table since: back to this run's snapshot.
        if (not catalog.table_exists(spark, rec["target_name"], db)
                or catalog.table_location(spark, rec["target_name"], db) != rec["location"]):
            cols = spark.read.parquet(rec["location"]).schema
            catalog.switch_location(spark, db, rec["target_name"], cols, rec["location"],
                                    properties={catalog.SOURCE_TABLE: str(tid)})

    pending = [r for r in todo if r["table_id"] not in done]
    # Discovery of every pending table in one aggregation pass.
    ids = [r["table_id"] for r in pending]
    schemas = discovered_schemas(parsed.where((F.col("status") == "ok") & F.col("table_id").isin(ids))) if ids else {}

    def one(row):
        valid = parsed.where((F.col("table_id") == F.lit(row["table_id"])) & (F.col("status") == "ok"))
        table, rows, stats = export_discovered(valid, row["target_name"], schemas[row["table_id"]],
                                               policy=policy, how=how, db=db,
                                               properties={catalog.SOURCE_TABLE: str(row["table_id"])})
        if column_stats is not None:
            column_stats[row["table_id"]] = stats
        if resume:
            _mark_finished(spark, key, row["table_id"], row["target_name"],
                           catalog.table_location(spark, row["target_name"], db), rows)
        return rows

    if stop_after is not None:
        pending = pending[:stop_after]
        for r in pending:
            one(r)
        raise InterruptedError(f"stopped after {len(pending)} tables")
    with ThreadPoolExecutor(max_workers=EXPORT_THREADS) as pool:
        list(pool.map(one, pending))
    return outcome


def export_all_tables(spark: SparkSession, root: str) -> DataFrame:
    return export_all(spark, root)


def resume_export_all(spark: SparkSession, root: str) -> DataFrame:
    return export_all(spark, root, resume=True)
