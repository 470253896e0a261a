"""Loading items into a table that exists already, on a small store that the test builds."""

import datetime as dt
import glob
import json
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from itemlake.plans import catalog, loading

T0 = dt.datetime(2026, 3, 1)
# Made-up dump lines.
LINES = ['{"ID":"a","Total":"1.005","at":0,"To":{"CITY":null,"city":"x","Zip":"12"},"list":[1,"2","x",null,[3]],"other":{"a":1}}',
         '{"id":null,"Id":"b","total":"n/a","at":"2026-01-02T03:04:05Z","to":{},"list":"1"}', '{"id":"c","to":[1],"list":[]}', '{bad', '{}']


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    tables = {"source_tables": ([(1, "T", "id", None, 0, T0)], "table_id long, table_name string, pk_attr string, sk_attr string, reported_items long, created_at timestamp"),
              "export_runs": ([(10, 1, T0, T0, "COMPLETED", "plain")], "export_id long, table_id long, started_at timestamp, finished_at timestamp, status string, encoding string"),
              "item_lines": ([(i, 10, 1, "f", i, line) for i, line in enumerate(LINES)], "line_id long, export_id long, table_id long, file_name string, line_no int, line string"),
              "tag_codes": ([("Str", "string")], "tag string, kind string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_items_take_the_types_of_the_table(spark, root):
    schema = T.StructType.fromDDL("line_id long, id string, total decimal(5,2), at timestamp, to struct<city:string,zip:int>, list array<int>, none string")
    catalog.replace_external_table(spark, "loads", "t", schema, catalog.new_snapshot_folder(spark, "t"))
    got = {r.line_id: r for r in loading.load_catalog_table(spark, root, 1, "t", "loads").collect()}
    utc = {0: dt.datetime(1970, 1, 1), 1: dt.datetime(2026, 1, 2, 3, 4, 5)}
    assert tuple(got[0]) == (0, "a", Decimal("1.01"), got[0].at, ("x", 12), [1, 2, None, None, None], None)
    assert tuple(got[1]) == (1, "b", None, got[1].at, (None, None), None, None)
    assert tuple(got[2]) == (2, "c", None, None, None, [], None) and tuple(got[4]) == (4, *[None] * 6) and len(got) == 4
    assert {i: got[i].at.astimezone(dt.timezone.utc).replace(tzinfo=None) for i in utc} == utc
    assert spark.table("loads.t").schema.simpleString() == schema.simpleString()
    report = {}
    for file in glob.glob(f"{catalog.publish_root(spark).removeprefix('file:')}/_reports/t/*/*.json"):
        report |= {r["path"]: (r["n_values"], r["n_lost"]) for r in map(json.loads, open(file))}
    assert report["total"] == (2, 1) and report["to"] == (3, 1) and report["to.zip"] == (1, 0) and report["list[]"] == (4, 2)
    # Loading appends.
    assert loading.load_catalog_table(spark, root, 1, "t", "loads").count() == 8


def test_a_table_without_items_stays_as_it_is(spark, root):
    catalog.replace_external_table(spark, "loads", "u", T.StructType.fromDDL("id string"), catalog.new_snapshot_folder(spark, "u"))
    assert loading.load_catalog_table(spark, root, 2, "u", "loads").count() == 0
