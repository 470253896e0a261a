"""Publishing Parquet tables in the session catalog.

A published name is a view of one version: an external Parquet table whose location is a
snapshot folder, in a database of its own beside that of the view. A load writes a new
folder, defines a version for it and only then replaces the view, in one statement. So a failed
write leaves the previous rows readable, and a reader always finds the name, with the old
rows or the new ones, also while columns or partitions change. Folders are only ever removed
by the process that created them.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from itemlake.sources import staging

# Settings read from the session, with defaults below the warehouse folder.
DATABASE_CONF = "itemlake.publish.database"
ROOT_CONF = staging.OUTPUT_ROOT
DEFAULT_DATABASE = "published"

# Snapshot folders this process created, which it may remove again.
_CREATED: set[str] = set()
_LOCK = threading.Lock()


def database(spark: SparkSession) -> str:
    return spark.conf.get(DATABASE_CONF, DEFAULT_DATABASE)


def publish_root(spark: SparkSession) -> str:
    """Where published tables keep their snapshot folders: the session setting
    ``itemlake.publish.root``, else a folder below the warehouse."""
    return staging.output_root(spark)


checkpoint_root = staging.checkpoint_root
new_run_id = staging.new_run_id


def qualified(spark: SparkSession, table: str, db: str | None = None) -> str:
    return f"`{db or database(spark)}`.`{table}`"


def ensure_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def table_exists(spark: SparkSession, table: str, db: str | None = None) -> bool:
    return spark.catalog.tableExists(f"`{db or database(spark)}`.`{table}`")


def versions(db: str) -> str:
    """The database that holds the versions of the tables published in ``db``."""
    return f"{db}_versions"


def _properties(spark: SparkSession, table: str, db: str | None) -> dict[str, str]:
    if not table_exists(spark, table, db):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(spark, table, db)}").collect()}


def stored_table(spark: SparkSession, table: str, db: str | None = None) -> str:
    """The qualified name of the table that holds the rows of ``db.table``: its current version, or
    itself if it isn't a published view."""
    version = _properties(spark, table, db).get(VERSION)
    return qualified(spark, version, versions(db or database(spark))) if version else qualified(spark, table, db)


def table_location(spark: SparkSession, table: str, db: str | None = None) -> str | None:
    if not table_exists(spark, table, db):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {stored_table(spark, table, db)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


# Table properties that tell whose rows a published table holds.
SOURCE_TABLE, SOURCE_EXPORT = "itemlake.source.table", "itemlake.source.export"
# The version that a published view shows.
VERSION = "itemlake.version"


def table_source(spark: SparkSession, table: str, db: str | None = None) -> dict[str, int]:
    """The store table and the export whose rows a published table holds, as far as recorded."""
    return {k: int(v) for k, v in _properties(spark, table, db).items() if k in (SOURCE_TABLE, SOURCE_EXPORT)}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def qualify_path(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, for comparing locations."""
    p, fs = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def remove_created(spark: SparkSession, path: str) -> bool:
    """Removes a folder this process created; any other path is left alone."""
    norm = qualify_path(spark, path)
    with _LOCK:
        if norm not in _CREATED:
            return False
        _CREATED.discard(norm)
    p, fs = _hadoop_path(spark, norm)
    return fs.delete(p, True)


def new_snapshot_folder(spark: SparkSession, table: str, root: str | None = None) -> str:
    folder = f"{root or publish_root(spark)}/{table}/snapshot-{new_run_id()}"
    with _LOCK:
        _CREATED.add(qualify_path(spark, folder))
    return folder


def replace_external_table(spark: SparkSession, db: str, table: str, schema: T.StructType,
                           location: str, partition_by: list[str] | None = None,
                           properties: dict[str, str] | None = None) -> None:
    """Defines ``db.table`` as a Parquet table at ``location``, replacing any
    earlier definition. Never touches files."""
    ensure_database(spark, db)
    name = qualified(spark, table, db)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet{part} LOCATION '{location}'{_with(properties)}")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def _with(properties: dict[str, str] | None) -> str:
    listed = ", ".join(f"'{k}' = '{v.replace(chr(39), '')}'" for k, v in (properties or {}).items())
    return f" TBLPROPERTIES ({listed})" if listed else ""


def switch_location(spark: SparkSession, db: str, table: str, schema: T.StructType,
                    location: str, partition_by: list[str] | None = None,
                    properties: dict[str, str] | None = None) -> str | None:
    """Makes ``db.table`` show the rows at ``location``: defines a new version and replaces the view in
    one statement, whatever its columns were. Returns the previous location, if any."""
    previous = table_location(spark, table, db)
    version = f"{table}_{new_run_id().replace('-', '_')}"
    replace_external_table(spark, versions(db), version, schema, location, partition_by)
    ensure_database(spark, db)
    name = qualified(spark, table, db)
    if previous is not None and VERSION not in _properties(spark, table, db):
        # A plain table of that name can't become a view in one step.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name}{_with({**(properties or {}), VERSION: version})} "
              f"AS SELECT * FROM {qualified(spark, version, versions(db))}")
    return previous


def full_refresh(df: DataFrame, table: str, *, db: str | None = None, root: str | None = None,
                 partition_by: list[str] | None = None,
                 properties: dict[str, str] | None = None,
                 remove_previous: bool = False) -> DataFrame:
    """Replaces the contents of ``db.table`` with ``df``: writes a new snapshot
    folder and switches the table to it. With ``remove_previous`` the previous
    snapshot is then removed, if this process created it; by default it is
    kept, since frames read from the table earlier in the session still read
    it. Returns the published table."""
    spark = df.sparkSession
    db = db or database(spark)
    folder = new_snapshot_folder(spark, table, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    previous = switch_location(spark, db, table, df.schema, folder, partition_by, properties)
    if remove_previous and previous and qualify_path(spark, previous) != qualify_path(spark, folder):
        remove_created(spark, previous)
    return spark.table(qualified(spark, table, db))


def write_catalog_table(df: DataFrame, table: str, db: str | None = None) -> None:
    """Appends ``df`` to ``db.table``, matching columns by name: columns the
    table lacks are an error, columns ``df`` lacks are written as NULL. New
    files are added next to the existing ones, which are never rewritten."""
    spark = df.sparkSession
    name = stored_table(spark, table, db)
    target = spark.table(name).schema
    extra = {c.lower() for c in df.columns} - {f.name.lower() for f in target.fields}
    if extra:
        raise ValueError(f"columns not in {name}: {sorted(extra)}")
    from pyspark.sql import functions as F
    have = {c.lower(): c for c in df.columns}
    cols = [(F.col(f"`{have[f.name.lower()]}`") if f.name.lower() in have else F.lit(None))
            .cast(f.dataType).alias(f.name) for f in target.fields]
    df.select(*cols).write.insertInto(name)


def query_table(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Spark SQL over published tables, as it is."""
    return spark.sql(sql, args or None)
