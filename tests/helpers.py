"""Stores built by tests, and query results compared with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

STORE_TABLES = ("source_tables", "export_runs", "item_lines", "item_changes", "tag_codes",
                "target_columns")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1000000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(root: str, sql: str) -> list[tuple]:
    return rows_of(duck(root).execute(sql).fetchall())


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
TAGS = {"Str": "string", "Num": "number", "Bool": "boolean", "Nul": "null", "Map": "map", "Lst": "list", "NumSet": "number_set"}
RUNS = ("export_id long, table_id long, started_at timestamp, finished_at timestamp, status string, encoding string")


def write_store(spark, root, exports, declared=(), encoding="plain"):
    """A store of one table with ``exports``: lists of dump lines, one each day."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    write("source_tables", [(1, "Things", "id", None, 0, T0)], "table_id long, table_name string, pk_attr string, "
          "sk_attr string, reported_items long, created_at timestamp")
    write("export_runs", [(10 + i, 1, T0 + dt.timedelta(days=i), T0, "COMPLETED", encoding) for i in range(len(exports))], RUNS)
    write("item_lines", [(100 * i + j, 10 + i, 1, "f", j, line) for i, lines in enumerate(exports)
                         for j, line in enumerate(lines)],
          "line_id long, export_id long, table_id long, file_name string, line_no int, line string")
    write("tag_codes", list(TAGS.items()), "tag string, kind string")
    write("target_columns", [(i, 1, i, *d) for i, d in enumerate(declared, 1)], "column_id long, table_id long, "
          "ordinal int, source_path string, target_name string, target_type string")
