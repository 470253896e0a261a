"""Publishing items with their discovered types at all depths."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from itemlake.functions import nested
from itemlake.operators import profile
from itemlake.plans import catalog, export
from itemlake.sources import store


def discovered_shapes(valid: DataFrame) -> dict[int, nested.Shape]:
    """Each table's shape over all its valid items. The driver gets one row per path and kind."""
    number = profile.number_type(F.col("has_exp"), F.col("max_int_digits"), F.col("max_scale"))
    shapes: dict[int, nested.Shape] = defaultdict(nested.Shape)
    for table_id, path, kind, text in profile.profile(valid).select(
            "table_id", "path", "kind", F.when(F.col("kind") == "number", number)).collect():
        shapes[table_id].add(path, kind, T.DataType.fromDDL(text) if text else None)
    return shapes


def publish_shape(lines: DataFrame, shape: nested.Shape, tags: dict[str, str], target: str, db: str,
                  table_id: int) -> dict[str, int]:
    """Publishes valid ``lines`` (text, whether tagged) as ``db.target``, with a column for each
    member of ``shape``. Returns how many rows hold a value, by column."""
    # Names outside a-z, 0-9 and _ aren't published, as in the flat export.
    for name in [n for n in shape.members() if not n or n.startswith("`")]:
        del shape.below[name]
    columns, counts = shape.members(), {}
    if columns:
        schema = T.StructType([T.StructField(c, shape.below[c].type()) for c in columns])
        seen = Observation()
        rows = lines.mapInArrow(nested.rows_of(shape, tags, to_arrow_schema(schema)), schema).observe(
            seen, *[F.count(F.col(f"`{c}`")).alias(c) for c in columns])
    else:
        rows = lines.select(F.lit(True).alias(export.PLACEHOLDER))
    catalog.full_refresh(rows, target, db=db, properties={catalog.SOURCE_TABLE: str(table_id)})
    if columns:
        counts = seen.get
    return {c: counts[c] for c in columns}


def export_nested_tables(spark: SparkSession, root: str, db: str = "published_nested") -> DataFrame:
    """Publishes every store table that has items with typed nested columns in the database
    ``db``: maps as structs, lists as arrays, and values of several kinds as structs with a
    member per kind. Tables, rows and names are those of the flat export. Returns one row per
    published column with its type and how many rows hold a value."""
    parsed = export.stage_lines(spark, root, store.snapshot_exports(spark, root), valid_text=True)
    export.write_quarantine_all(parsed)
    valid = parsed.where(F.col("status") == "ok")
    shapes = discovered_shapes(valid)
    tags = store.tag_table(spark, root)
    todo = export.plan_all(spark, root, parsed).where("status = 'exported'").select("table_id", "target_name").collect()

    def publish(row) -> list[tuple]:
        table_id, target = row
        shape = shapes[table_id]
        lines = valid.where(F.col("table_id") == F.lit(table_id)).select("line", F.col("encoding") == "tagged")
        counts = publish_shape(lines, shape, tags, target, db, table_id)
        return [(table_id, c, shape.below[c].type_text(), n) for c, n in counts.items()]

    with ThreadPoolExecutor(export.EXPORT_THREADS) as pool:
        report = [row for part in pool.map(publish, todo) for row in part]
    return spark.createDataFrame(report, "table_id long, column string, type string, n_non_null long")
