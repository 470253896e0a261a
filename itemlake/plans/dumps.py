"""Loading folders of raw dump files: JSON lines, plain or compressed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemlake.plans import catalog
from itemlake.sources import staging, store


def numbered_lines(files: DataFrame) -> DataFrame:
    """``files``, a frame read from text files, with ``file`` (path) and ``line_no``, counted from 1 within
    the uncompressed file.

    A large file is read in blocks by several tasks. Within a block lines are numbered as they are read;
    the lines of the blocks before it, one row per block, are added."""
    block = ["file", "block"]
    lines = staging.stage(files.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                       F.monotonically_increasing_id().alias("place")), "dump")
    blocks = lines.groupBy(*block).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (lines.join(blocks.select(*block, "first", before.alias("before")), block)
            .select(*files.columns, "file", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no")))


def load_dump_files(spark: SparkSession, folders: list[str], table: str = "dump_items", db: str | None = None) -> DataFrame:
    """Loads dump files below ``folders``, laid out as ``export_id=<id>/file_name=<name>/<file>``, into the item
    table ``db.table`` (export_id, file_name, line_no, n_attributes, item), and sets corrupt lines aside with
    their place and reason.

    Only a line feed ends a line. Returns each file's health: its lines, valid lines, the top-level members of
    these, and the number of its first corrupt line. Files without lines have no row."""
    parts = [spark.read.schema("value string, export_id long, file_name string").option("basePath", f).text(f, lineSep="\n") for f in folders]
    lines = reduce(DataFrame.unionByName, map(numbered_lines, parts))
    place = ["export_id", "file_name", "line_no"]
    parsed = staging.stage(store.parse_text(lines.select(*place, "value"), {}, "value", False, nodes=False, canon=False), "dump-items")
    valid = F.col("scan_status") == "ok"
    catalog.full_refresh(parsed.where(valid).select(*place, "n_attributes", F.col("value").alias("item")), table, db=db)
    (parsed.where(~valid).select(*place, F.col("scan_status").alias("reason"), F.col("value").alias("line"))
     .write.parquet(staging.quarantine_folder(spark, table)))
    return parsed.groupBy("export_id", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(valid).alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("n_attributes"))), F.lit(0)).alias("n_attributes"),
        F.min(F.when(~valid, F.col("line_no"))).alias("first_corrupt"))
