"""Staged intermediate tables in the shared checkpoint folder.

A frame read several times by one job (parsed items, above all) is written
once as Parquet below ``spark.checkpoint.dir`` and read back: later reads
skip the parse, and the written files cut the lineage, so a lost executor
recomputes from them instead of from the dump.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import re
import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT = "itemlake.publish.root"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Writes under way, and the setting before the first of them.
_INSIDE: list[int] = []
_BEFORE: list[str] = []
_LOCK = threading.Lock()


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def output_root(spark: SparkSession) -> str:
    """Where outputs live: the ``itemlake.publish.root`` setting, else a
    folder below the warehouse."""
    root = spark.conf.get(OUTPUT_ROOT, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/itemlake"


def quarantine_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's quarantined lines."""
    return f"{output_root(spark)}/_quarantine/{job}/run-{new_run_id()}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir`` when
    the cluster names one, otherwise a folder below the output root. Executors
    on other machines can't read a local folder, so there the fallback raises
    unless it lies in a shared store."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    d = output_root(spark) + "/_checkpoints"
    one_machine = re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master)
    if not one_machine and spark._jvm.org.apache.hadoop.fs.Path(d).getFileSystem(
            spark._jsc.hadoopConfiguration()).getScheme() == "file":
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {d} is local")
    return d


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the checkpoint root. The folder goes when the
    application ends: frames that read it can live that long."""
    path = f"{checkpoint_root(spark)}/{name}-{new_run_id()}"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(place)
    fs.deleteOnExit(place)
    return path


@contextlib.contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark removes a query's shuffle files when the query ends, not when the
    driver happens to collect its garbage. Its setting is put back afterwards."""
    with _LOCK:
        if not _INSIDE:
            _BEFORE.append(spark.conf.get(FREE_SHUFFLES, "false"))
            spark.conf.set(FREE_SHUFFLES, "true")
        _INSIDE.append(1)
    try:
        yield
    finally:
        with _LOCK:
            _INSIDE.pop()
            if not _INSIDE:
                spark.conf.set(FREE_SHUFFLES, _BEFORE.pop())


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to a new folder below the checkpoint root and returns the
    written table."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with freed_shuffles(spark):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
