"""Documents with maps keyed by data."""

import json

from itemlake.functions import nested
from itemlake.plans import keyed


def published(spark, sf, documents, db):
    lines = spark.createDataFrame([(t, json.dumps(d, ensure_ascii=False), False) for t, d in documents], "table_id long, line string, tagged boolean")
    report = keyed.publish_documents(spark, sf, lines, db)
    return {(r.table_id, r.path): (r.type, r.is_choice, r.n_names) for r in report.collect()}


def test_maps_with_ids_as_names_become_maps(spark, sf):
    users = [(1, {"id": i, "Entries": {f"U-{i}": {"body": "x" if i % 2 else i, "tags": {f"t{i}.{k}": k for k in range(2)}},
                                       f"u-{i}": {"Body": 9007199254740993}}}) for i in range(60)]
    records = [(2, {"entries": {"a": 1, "b": {}}, "list": [{"n": 1}, {"n": None}]})] * 30
    got = published(spark, sf, users + records, "keyed_one")
    assert got == {
        (1, "id"): ("bigint", False, None), (1, "entries"): ("map", False, 60), (1, "entries{}"): ("struct", False, 2),
        # A document counts once for each kind that it holds.
        (1, "entries{}.body"): ("bigint", True, None), (1, "entries{}.tags"): ("map", False, 120), (1, "entries{}.tags{}"): ("bigint", False, None),
        (2, "entries"): ("struct", False, 2), (2, "entries.a"): ("bigint", False, None), (2, "entries.b"): ("struct", False, 0),
        (2, "list"): ("array", False, None), (2, "list[]"): ("struct", False, 1), (2, "list[].n"): ("bigint", False, None)}
    table = spark.table("keyed_one.documents_1")
    assert dict(table.dtypes)["entries"] == "map<string,struct<body:struct<number:bigint,string:string>,tags:map<string,bigint>>>"
    row = table.where("id = 3").first()
    assert set(row.entries) == {"U-3", "u-3"} and row.entries["U-3"].tags == {"t3.0": 0, "t3.1": 1}
    assert row.entries["U-3"].body.string == "x" and row.entries["u-3"].body.number == 9007199254740993
    assert spark.table("keyed_one.documents_2").count() == 30


def test_a_map_with_very_many_names_has_a_small_schema(spark, sf):
    documents = [(1, {"m": {f"k{i}-{k}": k for k in range(50)}}) for i in range(2000)]
    assert published(spark, sf, documents, "keyed_two") == {(1, "m"): ("map", False, 100000), (1, "m{}"): ("bigint", False, None)}


def test_ten_times_as_many_names_are_still_a_record(spark, sf):
    assert published(spark, sf, [(1, {"m": {f"k{i}": 1}}) for i in range(10)], "keyed_three")[1, "m"] == ("struct", False, 10)
    assert published(spark, sf, [(1, {"m": {f"k{i}": 1}}) for i in range(11)], "keyed_four")[1, "m"] == ("map", False, 11)


def test_no_documents(spark, sf):
    assert published(spark, sf, [], "keyed_five") == {}


def test_paths_of_keyed_maps():
    assert [a or b for a, b in nested.SEGMENT.findall("a{}[].`b{}`{}")] == ["a", "{}", "[]", "`b{}`", "{}"]
