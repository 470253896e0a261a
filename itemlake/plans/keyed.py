"""Publishing documents whose maps use data as member names."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from itemlake.functions import keyedmaps, nested
from itemlake.operators import profile
from itemlake.plans import export
from itemlake.plans.nested import publish_shape
from itemlake.sources import staging, store

# A map is keyed if its maps have more than so many times as many names as members on average.
NAMES_PER_MEMBER = 10
TABLE = ["table_id", "path"]


def keyed_profile(lines: DataFrame, tags: dict[str, str]) -> tuple[DataFrame, dict[int, frozenset[str]]]:
    """The attribute profile of valid ``lines`` (table_id, line, tagged), with ``n_names`` for maps,
    and the paths of the keyed maps of each table.

    Keyed maps are found from the outside in: once one is known, its values are profiled
    together, as one path. So there is a pass for each level of keyed maps within each other,
    and the driver gets the paths of keyed maps alone, never their names."""
    schema, keyed = from_arrow_schema(keyedmaps.COUNTS), {}
    while True:
        counts = staging.stage(lines.mapInArrow(keyedmaps.counted(tags, keyed), schema), "keyed")
        names = counts.where("name IS NOT NULL").select(*TABLE, "name").distinct().groupBy(*TABLE).agg(F.count(F.lit(1)).alias("n_names"))
        kinds = counts.where("kind IS NOT NULL").groupBy(*TABLE, "kind").agg(
            *(F.sum(c).alias(c) for c in ("n_items", "n_maps", "n_members")),
            *(F.max(c).alias(c) for c in ("max_int_digits", "max_scale", "has_exp", "depth")))
        # Maps without any member have no names.
        prof = staging.stage(kinds.join(names, TABLE, "left").withColumn(
            "n_names", F.when(F.col("kind") == "map", F.coalesce("n_names", F.lit(0)))), "profile")
        # Below a keyed map that isn't known yet, paths still hold names: only the outermost count.
        known = lines.sparkSession.createDataFrame([(t, p) for t, paths in keyed.items() for p in paths], "table_id long, path string")
        new = (prof.where((F.col("kind") == "map") & (F.col("n_names") * F.col("n_maps") > NAMES_PER_MEMBER * F.col("n_members")))
               .join(F.broadcast(known), TABLE, "left_anti"))
        outermost = new.groupBy("table_id").agg(F.min("depth").alias("depth"))
        found = new.join(outermost, ["table_id", "depth"]).select(*TABLE).collect()
        if not found:
            return prof, keyed
        for table_id, path in found:
            keyed[table_id] = keyed.get(table_id, frozenset()) | {path}


def publish_documents(spark: SparkSession, root: str, lines: DataFrame, db: str = "documents") -> DataFrame:
    """Publishes documents with the types they have at all depths, keyed maps as SQL maps from name
    to typed value.

    ``lines`` has valid documents: table_id, line, and whether it is tagged with the store's tags.
    The documents of each table_id become the table ``documents_<table_id>`` of the database
    ``db``. Returns one row per path: its type (``map`` for keyed maps), whether it has values of
    several kinds, and the distinct member names of its maps, ignoring case."""
    lines, tags = lines.select("table_id", "line", "tagged"), store.tag_table(spark, root)
    prof, keyed = keyed_profile(lines, tags)
    number = profile.number_type(F.col("has_exp"), F.col("max_int_digits"), F.col("max_scale"))
    shapes: dict[int, nested.Shape] = defaultdict(nested.Shape)
    for table_id, path, kind, text in prof.select(*TABLE, "kind", F.when(F.col("kind") == "number", number)).collect():
        shapes[table_id].add(path, kind, T.DataType.fromDDL(text) if text else None)
    with ThreadPoolExecutor(export.EXPORT_THREADS) as pool:
        list(pool.map(lambda t: publish_shape(lines.where(F.col("table_id") == t).select("line", "tagged"), shapes[t], tags,
                                              f"documents_{t}", db, t), list(shapes)))
    known = spark.createDataFrame([(t, p, True) for t, paths in keyed.items() for p in paths], "table_id long, path string, keyed boolean")
    return (profile.infer(prof).join(prof.groupBy(*TABLE).agg(F.max("n_names").alias("n_names")), TABLE)
            .join(F.broadcast(known), TABLE, "left")
            .select(*TABLE, F.when((F.col("type") == "struct") & F.col("keyed"), "map").otherwise(F.col("type")).alias("type"),
                    "is_choice", "n_names"))
