"""A small store built by the test, with odd rows, run through the jobs."""

import datetime as dt

import pytest

from itemlake.operators import profile, scan
from itemlake.plans import export

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made-up dump lines: mixed types, case-variant names, corrupt lines.
OLD = ['{"id":"a","v":1,"w":1}', '{"id":"b","v":2.5,"w":true}', '{"id":"c","V":null,"t":[1,2,"x"]}',
       '{bad', '{"id":"d","v":1,"v":2}', '  {"id":"e","n":null,"e":[],"o":{}}\t']
NEW = ['{"id":"a","v":"x","w":1}', '{"id":"b","v":"y"}', '{"id":"f","v":1,"extra":{"k":1}}',
       '{"id":"f","v":1,"extra":{"k":1}} x', '']


@pytest.fixture(scope="module")
def store_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    spark.createDataFrame([(1, "Odd.Table", "id", None, 0, T0)],
                          "table_id long, table_name string, pk_attr string, sk_attr string, "
                          "reported_items long, created_at timestamp").write.parquet(f"{root}/source_tables.parquet")
    spark.createDataFrame(
        [(10, 1, T0, T0, "COMPLETED", "plain"), (11, 1, T0 + dt.timedelta(days=60), T0, "COMPLETED", "plain"),
         (12, 1, T0 + dt.timedelta(days=90), None, "FAILED", "plain")],
        "export_id long, table_id long, started_at timestamp, finished_at timestamp, status string, "
        "encoding string").write.parquet(f"{root}/export_runs.parquet")
    lines = [(i, 10, 1, "f", i, line) for i, line in enumerate(OLD)]
    lines += [(100 + i, 11, 1, "f", i, line) for i, line in enumerate(NEW)]
    lines += [(200, 12, 1, "f", 1, '{"id":"z"}')]
    spark.createDataFrame(lines, "line_id long, export_id long, table_id long, file_name string, "
                                 "line_no int, line string").write.parquet(f"{root}/item_lines.parquet")
    spark.createDataFrame([("Str", "string")], "tag string, kind string").write.parquet(f"{root}/tag_codes.parquet")
    spark.createDataFrame([], "column_id long, table_id long, ordinal int, source_path string, "
                              "target_name string, target_type string").write.parquet(f"{root}/target_columns.parquet")
    return root


def test_drift_between_exports(spark, store_root):
    got = {(r["path"], r["old_type"], r["new_type"], r["drift"])
           for r in profile.schema_drift_between_exports(spark, store_root).collect()}
    assert got == {("v", "decimal(2,1)", "string", "type_changed"), ("extra", None, "struct", "added"),
                   ("extra.k", None, "bigint", "added"), ("t", "array", None, "removed"),
                   ("t[]", "string", None, "removed"), ("e", "array", None, "removed"),
                   ("n", "string", None, "removed"), ("o", "struct", None, "removed")}


def test_old_export_schema(spark, store_root):
    rows = {(r["path"]): (r["type"], r["is_choice"])
            for r in profile.schema_by_export(spark, store_root).where("export_id = 10").collect()}
    # Numbers widen without making a choice; a tie between families goes to
    # the earlier family (number before boolean); nulls do not vote.
    assert rows["v"] == ("decimal(2,1)", False)
    assert rows["w"] == ("bigint", True)
    assert rows["t[]"] == ("string", True)
    assert rows["n"] == ("string", False)
    assert rows["e"] == ("array", False)
    assert rows["o"] == ("struct", False)


def test_scan_reasons(spark, store_root):
    q = {r["line_id"]: r["reason"] for r in scan.quarantine_corrupt_lines(spark, store_root).collect()}
    assert q == {3: "not_json", 4: "repeated_name", 103: "not_json", 104: "blank"}


def test_export_all_on_small_store(spark, store_root):
    out = {r["table_id"]: tuple(r)[2:] for r in export.export_all(spark, store_root, db="small").collect()}
    assert out == {1: ("exported", 5, 2, 3)}
    from itemlake.plans import catalog
    import glob
    q = glob.glob(catalog.publish_root(spark).replace("file:", "") + "/_quarantine/all/run-*/table_id=1")
    assert q and sum(spark.read.parquet(d).count() for d in q[-1:]) == 2
    t = spark.table("small.odd_table")
    assert t.count() == 3
    assert t.schema["v"].dataType.simpleString() == "struct<number:double,string:string>"
