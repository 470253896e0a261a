"""Jobs over a small store built by the test, with results written out by hand."""

import datetime as dt

import pytest

from itemlake.operators import audit, nested_mapping, references
from itemlake.operators.nested_mapping import Field
from itemlake.plans import catalog, export, nested, runs, source_view
from itemlake.sources import staging

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Made-up dump lines: users, orders that refer to them, and a table whose name collides.
USERS = ['{"id":"u1","Tag":"x","home":{"City":"a","n":1},"mix":1}', '{"id":"u2","tag":null,"home":{"city":"b"},"mix":"t"}',
         '{"id":"u2","home":{},"list":[1,2.5],"none":{}}', '{broken']
ORDERS = ['{"no":"o1","by":["u1","u9"],"a-b":1}', '{"no":"o2","by":["u1"]}', '{"no":"u1"}']
OTHER = ['{"no":"o1"}']


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("jobs"))

    def write(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    write("source_tables", "table_id long, table_name string, pk_attr string, sk_attr string, reported_items long",
          [(1, "users", "id", None, 0), (2, "My.Orders", "no", None, 0), (3, "my-orders", "no", None, 0),
           (4, "empty", "id", None, 9)])
    runs_of = [(10, 1, 0), (20, 2, 1), (21, 2, 3), (30, 3, 2), (40, 4, 4)]
    write("export_runs", "export_id long, table_id long, started_at timestamp, status string, encoding string",
          [(e, t, T0 + dt.timedelta(days=d), "COMPLETED", "plain") for e, t, d in runs_of]
          + [(11, 1, T0 + dt.timedelta(days=9), "FAILED", "plain")])
    lines = [(e, t, line) for e, t, ls in [(10, 1, USERS), (11, 1, USERS[:1]), (20, 2, ORDERS[:1]), (21, 2, ORDERS),
                                           (30, 3, OTHER)] for line in ls]
    write("item_lines", "line_id long, export_id long, table_id long, line string",
          [(i, *line) for i, line in enumerate(lines)])
    write("tag_codes", "tag string, kind string", [("S", "string"), ("N", "number"), ("M", "map"), ("Z", "null")])
    images = [(5, 3, "MODIFY", '{"a":{"N":"1.0"},"b":{"S":"y"},"m":{"M":{"q":{"N":"2"}}}}'),
              (4, 1, "INSERT", '{"a":{"N":"1"},"b":{"S":"x"},"z":{"Z":true}}'),
              (6, 2, "MODIFY", "not an image"), (7, 4, "REMOVE", None), (8, 5, "INSERT", '{"a":{"N":"3"}}')]
    feed = [(c, 1, s, op, "k", None, T0 + dt.timedelta(hours=s), T0, image) for c, s, op, image in images]
    write("item_changes", "change_id long, table_id long, seq long, op string, pk string, sk string, "
                          "changed_at timestamp, arrived_at timestamp, new_image string", feed + feed[:2])
    spark.conf.set(staging.OUTPUT_ROOT, f"{root}/published")
    yield root
    spark.conf.unset(staging.OUTPUT_ROOT)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_attribute_changes(spark, root):
    log = audit.attribute_change_log(spark, root)
    assert log.count() == 7
    assert rows(log.select("change_id", "attribute", "change", "old_value", "new_value")) == {
        (5, "b", "changed", "x", "y"), (5, "z", "removed", None, None), (5, "m", "added", None, None),
        (7, "a", "removed", "1.0", None), (7, "b", "removed", "y", None), (7, "m", "removed", None, None),
        (8, "a", "added", None, "3")}


def test_references(spark, root):
    assert rows(references.discover_references(spark, root)) == {
        (1, "id", 2, 2, 1, 0.5), (2, "by[]", 1, 2, 1, 0.5), (2, "by[]", 2, 2, 1, 0.5), (2, "no", 1, 3, 1, 1 / 3),
        (2, "no", 3, 3, 1, 1 / 3), (3, "no", 2, 1, 1, 1.0)}


def test_crawled_sources(spark, root):
    for _ in range(2):
        assert rows(source_view.crawl_all_tables(spark, root, "crawled")) == {
            (1, "users", "registered", 3, 6, 1), (2, "my_orders", "registered", 3, 3, 0),
            (3, "my_orders", "name_collision", 0, 0, 0), (4, "empty", "skipped_empty", 0, 0, 0)}
    assert rows(spark.table("crawled.users").select("id", "tag")) == {("u1", "x"), ("u2", None)}
    assert spark.table("crawled.my_orders").columns == ["a-b", "by", "no"]


def test_runs_in_order(spark, root):
    assert rows(runs.publish_export_runs(spark, root, "ordered")) == {
        (10, 1, "users", "published", 3, None, True), (20, 2, "my_orders", "published", 1, None, False),
        (30, 3, "my_orders", "name_taken", 0, None, False), (21, 2, "my_orders", "published", 3, 20, True),
        (40, 4, "empty", "empty", 0, None, False), (11, 1, "users", "failed", 0, None, False)}
    assert spark.table("ordered.my_orders").count() == 3
    with pytest.raises(ValueError, match="holds the rows of store table 2"):
        export.export_declared(spark, root, 3, db="ordered")


def test_nested_export(spark, root):
    assert rows(nested.export_nested_tables(spark, root, "deep").where("table_id = 1")) == {
        (1, "id", "string", 3), (1, "tag", "string", 1), (1, "home", "struct<city:string,n:bigint>", 3),
        (1, "mix", "struct<number:bigint,string:string>", 2), (1, "list", "array<decimal(2,1)>", 1),
        (1, "none", "string", 1)}
    assert rows(spark.sql("SELECT id, home.city, home.n, mix.number, mix.string, none FROM deep.users")) == {
        ("u1", "a", 1, 1, None, None), ("u2", "b", None, None, "t", None), ("u2", None, None, None, None, "{}")}
    assert spark.table("deep.my_orders").columns == ["by", "no"]
    assert catalog.table_source(spark, "my_orders", "deep") == {catalog.SOURCE_TABLE: 2}


def test_nested_mapping(spark, root):
    mapping = [Field("id", "string", "who.id", "string"), Field("home.n", "bigint", "home.n", "int"),
               Field("home.city", None, "home.city", "string"), Field("Tag", None, "who.tag", "string")]
    got = nested_mapping.map_nested_targets(spark, root, 1, mapping, ["who", "home.n"])
    assert got.schema.simpleString() == "struct<line_id:bigint,who:struct<id:string,tag:string>,home:struct<n:int>>"
    assert rows(got) == {(0, ("u1", "x"), (1,)), (1, ("u2", None), None), (2, ("u2", None), None)}
    with pytest.raises(ValueError, match="home.n is bigint"):
        nested_mapping.map_nested_targets(spark, root, 1, [Field("home.n", "string", "n", "string")], ["n"])
    with pytest.raises(ValueError, match="given twice"):
        nested_mapping.map_nested_targets(spark, root, 1, mapping + mapping[:1], ["who"])


def test_kinds_of_record(spark, tmp_path):
    # Made-up items of two kinds, one of them with a name in two spellings.
    lines = ['{"PK":"1","SK":"a","name":"n","Mail":"m"}', '{"PK":"2","SK":"a","name":5,"mail":null}',
             '{"PK":"1","SK":"b","sum":1,"open":true,"lines":[1],"at":"x"}', '{}', '{"PK":']
    spark.createDataFrame([(i, 9, line) for i, line in enumerate(lines)], "item_id long, table_id long, line string"
                          ).write.parquet(f"{tmp_path}/mixed_items.parquet")
    people, orders = "mail,name,pk,sk", "at,lines,open,pk,sk,sum"
    assert rows(runs.publish_entity_tables(spark, str(tmp_path), "kinds")) == {
        (9, people, "pk", "string", False, 2, 2), (9, people, "sk", "string", False, 2, 2),
        (9, people, "name", "string", True, 2, 2), (9, people, "mail", "string", False, 2, 1),
        (9, orders, "pk", "string", False, 1, 1), (9, orders, "sk", "string", False, 1, 1),
        (9, orders, "sum", "bigint", False, 1, 1), (9, orders, "open", "boolean", False, 1, 1),
        (9, orders, "lines", "array", False, 1, 1), (9, orders, "at", "string", False, 1, 1)}
