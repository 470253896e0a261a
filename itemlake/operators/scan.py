"""Scanning dump lines: validity, quarantine, tagged decoding and re-encoding.

``parsed_lines`` is the entry to everything item-shaped in the library: it
parses each line once, in a narrow Arrow-batched stage, and every other
operator reads the resulting columns with Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.sources import staging, store


def parsed_lines(spark: SparkSession, root: str, exports: DataFrame | None = None, *,
                 nodes: bool = True, plain: bool = False, canon: bool = True,
                 keep_line: bool = False, attributes: set[str] | None = None,
                 even: bool = False) -> DataFrame:
    """Dump lines of ``exports`` (all exports when None), parsed. Jobs that stage the
    items by table or export ask for ``even`` tasks, which bound the memory of that write.

    Columns: line_id, export_id, table_id, encoding, line_bytes (UTF-8 length
    of the line), the line itself with ``keep_line``, then scan_status,
    status, n_attributes, canon, plain and nodes, those of ``attributes`` alone when given.
    """
    tags = store.tag_table(spark, root)
    lines = (store.lines_with_encoding(spark, root, even=even) if exports is None
             else store.lines_of(spark, root, exports, even=even))
    lines = lines.select("line_id", "export_id", "table_id", "encoding",
                         F.octet_length("line").cast("long").alias("line_bytes"), "line")
    return store.parse_text(lines, tags, nodes=nodes, plain=plain, canon=canon, keep_text=keep_line,
                            attributes=attributes)


def corrupt_text_only(parsed: DataFrame, status: str = "status") -> DataFrame:
    """``parsed`` with the text of corrupt lines alone: staging it doesn't copy the dump."""
    return parsed.withColumn("line", F.when(F.col(status) != "ok", F.col("line")))


def snapshot_items(spark: SparkSession, root: str, tables: list[int] | None = None,
                   **kw) -> DataFrame:
    """Parsed lines of each table's snapshot (its latest COMPLETED export),
    valid or not; only of ``tables`` when given, which are selected before
    the dump is read, so other tables' lines are neither read nor parsed."""
    exports = store.snapshot_exports(spark, root)
    if tables is not None:
        exports = exports.where(F.col("table_id").isin(list(tables)))
    return parsed_lines(spark, root, exports, **kw)


def valid_snapshot_items(spark: SparkSession, root: str, tables: list[int] | None = None, *,
                         staged: bool = False, **kw) -> DataFrame:
    """Valid, decoded items of each table's snapshot: one row per line. With
    ``staged`` the parsed items are written once to the checkpoint folder, for
    jobs that read them more than once."""
    items = snapshot_items(spark, root, tables, even=staged, **kw).where(F.col("status") == "ok")
    return staging.stage(items, "items", ["table_id"]) if staged else items


def scan_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per dump line: whether it is one JSON object with no repeated
    member name, its number of top-level members, and its text when corrupt.
    The typed encoding is not checked here. Corrupt lines are also written,
    with their reasons, to a quarantine folder (one folder per export)."""
    p = staging.stage(corrupt_text_only(parsed_lines(spark, root, nodes=False, canon=False, keep_line=True),
                                        "scan_status"), "scanned", ["export_id"])
    (p.where(F.col("scan_status") != "ok")
     .select("line_id", "table_id", "export_id", F.col("scan_status").alias("reason"), "line")
     .write.partitionBy("export_id").parquet(staging.quarantine_folder(spark, "scan")))
    valid = F.col("scan_status") == "ok"
    return p.select(
        "line_id", "table_id", "export_id",
        valid.alias("valid"),
        F.col("n_attributes").cast("int").alias("n_attributes"),
        F.when(~valid, F.col("line")).alias("corrupt_text"))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines of ``parsed`` that cannot become items, with the first reason:
    blank, not_json, not_object, repeated_name or bad_tag."""
    return (parsed.where(F.col("status") != "ok")
            .select("line_id", "table_id", "export_id",
                    F.col("status").alias("reason"), "line"))


def quarantine_corrupt_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every dump line that cannot become an item, with its reason and text."""
    return quarantine(parsed_lines(spark, root, nodes=False, canon=False, keep_line=True))


def corrupt_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and corrupt lines per export run, and the corrupt share."""
    p = parsed_lines(spark, root, nodes=False, canon=False)
    per_export = p.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") != "ok").alias("n_corrupt"))
    runs = store.export_runs(spark, root).select("export_id", "table_id")
    return (runs.join(per_export, "export_id", "left")
            .select("export_id", "table_id",
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("n_corrupt", F.lit(0)).alias("n_corrupt"))
            .withColumn("corrupt_share",
                        F.when(F.col("n_lines") > 0,
                               F.col("n_corrupt") / F.col("n_lines"))))


def tagged_exports(spark: SparkSession, root: str) -> DataFrame:
    return store.export_runs(spark, root).where(F.col("encoding") == "tagged")


def top_level(parsed: DataFrame, *cols) -> DataFrame:
    """One row per top-level attribute of each item: ``parsed``'s ``cols`` and
    the node's fields as ``n.*``."""
    return (parsed.select(*cols, F.explode(F.filter("nodes", lambda n: n["depth"] == 1)).alias("n")))


def decode_tagged_items(spark: SparkSession, root: str) -> DataFrame:
    """Plain values of typed-encoding items: one row per top-level attribute of
    each decodable line of a ``tagged`` export. Lines that fail the JSON check
    or decoding are written, with their reasons, to a quarantine folder."""
    parsed = staging.stage(corrupt_text_only(parsed_lines(spark, root, tagged_exports(spark, root), canon=False,
                                                          keep_line=True, even=True)), "decoded", ["export_id"])
    quarantine(parsed).write.partitionBy("export_id").parquet(staging.quarantine_folder(spark, "decode"))
    t = top_level(parsed.where(F.col("status") == "ok"), "line_id")
    return t.select(
        "line_id", F.col("n.name").alias("attribute"),
        F.coalesce("n.set_kind", "n.kind").alias("kind"), F.col("n.text").alias("value"),
        F.col("n.n_elem").alias("n_elements"))


def item_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Item sizes per table: count, total, average and largest UTF-8 byte
    length of the valid snapshot lines, and how many exceed 16 KiB."""
    items = valid_snapshot_items(spark, root, nodes=False, canon=False)
    size = F.col("line_bytes")
    return (items.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("max_bytes"),
        F.count_if(size > 16384).alias("n_over_16k"))
        .select("table_id", "n_items", "total_bytes",
                (F.col("total_bytes") / F.col("n_items")).alias("avg_bytes"),
                "max_bytes", "n_over_16k"))


def reencoded_lines(spark: SparkSession, root: str) -> DataFrame:
    """Decodable lines of ``tagged`` exports rewritten as compact plain JSON."""
    p = parsed_lines(spark, root, tagged_exports(spark, root), nodes=False, plain=True,
                     canon=False)
    return p.where(F.col("status") == "ok").select(
        "line_id", "table_id", "export_id", F.col("plain").alias("line"))


def write_plain_json_lines(lines: DataFrame, path: str) -> None:
    """Writes plain JSON-lines files to a new folder ``path``, one folder per
    export below it; an existing ``path`` is an error, never replaced."""
    lines.select("export_id", "line").write.partitionBy("export_id").text(path)
