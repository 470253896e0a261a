"""Reading a key-value store's exports: tables, export runs, dump lines and
change feed, and turning dump lines into parsed items.

All readers take the folder that holds the store's Parquet tables. Only
metadata reaches the driver, with checked sizes: the tag table and the ids of
the exports a job reads.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemlake.functions import itemjson

# The parser travels with the job, so Python workers need only PySpark and
# PyArrow, not this package.
cloudpickle.register_pickle_by_value(itemjson)

STORE_TABLES = ("source_tables", "export_runs", "item_lines", "item_changes",
                "tag_codes", "target_columns")

# Bytes of dump text that one task parses when the parsed items are staged by table or export:
# such a write sorts the task's items in memory, where they take about 20 times their text.
TASK_TEXT = 8 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one store table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_tables(spark, root):
    return read_table(spark, root, "source_tables")


def export_runs(spark, root):
    return read_table(spark, root, "export_runs")


def item_lines(spark, root):
    return read_table(spark, root, "item_lines")


def item_changes(spark, root):
    return read_table(spark, root, "item_changes")


def target_columns(spark, root):
    return read_table(spark, root, "target_columns")


def tag_table(spark: SparkSession, root: str) -> dict[str, str]:
    """The tag-to-kind table of the typed encoding, as a small dict that ships
    with the parsing tasks."""
    rows = read_table(spark, root, "tag_codes").select("tag", "kind").collect()
    return {r["tag"]: r["kind"] for r in rows if r["tag"] is not None}


def completed_exports(spark, root) -> DataFrame:
    """COMPLETED exports with their rank per table, 1 for the latest by
    started_at (then export_id)."""
    w = Window.partitionBy("table_id").orderBy(F.col("started_at").desc(), F.col("export_id").desc())
    return (export_runs(spark, root)
            .where(F.col("status") == "COMPLETED")
            .withColumn("recency", F.row_number().over(w)))


def snapshot_exports(spark, root) -> DataFrame:
    """One row per table with a COMPLETED export: the latest one, its snapshot."""
    return (completed_exports(spark, root).where(F.col("recency") == 1)
            .select("table_id", "export_id", "started_at", "encoding"))


def previous_exports(spark, root) -> DataFrame:
    """For tables with two or more COMPLETED exports, the one before the latest."""
    return (completed_exports(spark, root).where(F.col("recency") == 2)
            .select("table_id", "export_id", "started_at", "encoding"))


def evenly(lines: DataFrame, key: str = "export_id") -> DataFrame:
    """``lines`` (line_id, line, ``key``) dealt to tasks of about ``TASK_TEXT`` bytes of text,
    however few and large the files are that hold them. Lines of one ``key`` lie in
    neighbouring tasks, so writing them by ``key`` gives few files. The driver gets one
    row per ``key``."""
    spark = lines.sparkSession
    sizes = lines.groupBy(key).agg(F.coalesce(F.sum(F.octet_length("line")), F.lit(0))).orderBy(key).collect()
    ends = list(accumulate(size for _, size in sizes))
    total = ends[-1] if ends else 0
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_TEXT + 1)
    places = spark.createDataFrame([(k, end - size, size) for (k, size), end in zip(sizes, ends)],
                                   f"{key} long, __start long, __size long")
    share = F.pmod(F.xxhash64("line_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    task = F.floor((F.col("__start") + F.col("__size") * share) * tasks / (total + 1)).cast("int")
    return lines.join(F.broadcast(places), key).repartitionById(tasks, task).drop("__start", "__size")


def lines_of(spark, root, exports: DataFrame, *, even: bool = False) -> DataFrame:
    """Dump lines of the given exports, with the export's encoding; dealt to
    tasks of bounded size with ``even``.

    The export ids go into the scan as a literal filter, which Parquet uses
    to skip row groups (and a dump partitioned by export to skip folders);
    the encoding comes from a join with the one-row-per-export frame.
    """
    ex = exports.select("export_id", "encoding")
    ids = [r[0] for r in ex.select("export_id").distinct().collect()]
    lines = item_lines(spark, root)
    out = lines.where(F.col("export_id").isin(ids)).join(ex, "export_id")
    if even:
        return evenly(out.select("line_id", "export_id", "table_id", "encoding", "line"))
    # Parsing is CPU-bound Python: when the dump has fewer splits than the
    # cluster has cores (a few large files), spread the selected lines first.
    # Large dumps already have far more splits than cores and are not shuffled.
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        out = out.repartition(cores)
    return out


def lines_with_encoding(spark, root, *, even: bool = False) -> DataFrame:
    """Every dump line with its export's encoding."""
    return lines_of(spark, root, export_runs(spark, root), even=even)


def parsed_schema(extra: T.StructType) -> T.StructType:
    node = T.StructType([
        T.StructField("pos", T.IntegerType()), T.StructField("parent", T.IntegerType()),
        T.StructField("depth", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("idx", T.IntegerType()), T.StructField("xpath", T.StringType()),
        T.StructField("ppath", T.StringType()), T.StructField("spath", T.StringType()),
        T.StructField("fpath", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("is_set", T.BooleanType()), T.StructField("set_kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("n_elem", T.IntegerType()), T.StructField("int_digits", T.IntegerType()),
        T.StructField("scale", T.IntegerType()), T.StructField("has_exp", T.BooleanType()),
        T.StructField("first_kind", T.BooleanType()), T.StructField("first_path", T.BooleanType()),
        T.StructField("first_nn", T.BooleanType()), T.StructField("jtext", T.StringType()),
        T.StructField("equal", T.StringType()),
    ])
    return T.StructType(list(extra.fields) + [
        T.StructField("scan_status", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_attributes", T.IntegerType()),
        T.StructField("canon", T.StringType()),
        T.StructField("plain", T.StringType()),
        T.StructField("nodes", T.ArrayType(node)),
    ])


def parse_text(df: DataFrame, tags: dict[str, str], text_col: str = "line",
               tagged: Column | bool | None = None, *, nodes: bool = True,
               plain: bool = False, canon: bool = True, keep_text: bool = True,
               attributes: set[str] | None = None, equal: bool = False) -> DataFrame:
    """Adds the parse result of ``text_col`` to every row of ``df``.

    ``tagged`` says which rows use the typed encoding: a boolean Column, a
    constant, or None to use ``encoding == 'tagged'``. The other columns pass
    through unchanged, and the text itself only with ``keep_text``: a Python
    stage is opaque to column pruning, so callers select what they need
    before it. With ``attributes`` only the values of these top-level attributes
    become nodes; ``equal`` adds to each a text that is the same for equal values. Runs as an Arrow-batched map over partitions: narrow, no
    shuffle.
    """
    if tagged is None:
        tagged = F.col("encoding") == F.lit("tagged")
    elif isinstance(tagged, bool):
        tagged = F.lit(tagged)
    src = df.withColumn("__tagged", tagged.cast("boolean"))
    keep = [f for f in src.schema.fields
            if f.name != "__tagged" and (keep_text or f.name != text_col)]
    out_schema = parsed_schema(T.StructType(keep))
    keep_names = [f.name for f in keep]
    parsed_arrow_fields = itemjson.PARSED_FIELDS
    parse_batch = itemjson.parse_batch

    def run(batches):
        for b in batches:
            arrays = parse_batch(b.column(text_col).to_pylist(), b.column("__tagged").to_pylist(),
                                 tags, nodes, plain, canon, attributes, equal)
            cols = [b.column(n) for n in keep_names] + arrays
            fields = [b.schema.field(n) for n in keep_names] + \
                [pa.field(name, typ) for name, typ in parsed_arrow_fields]
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(fields))

    return src.mapInArrow(run, out_schema)
