"""Wide-frame transforms on frames the tests build, and on a crawled view."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemlake.operators import frames
from itemlake.plans import source_view


def test_filter_columns_policies(spark):
    cols = ["abc", "9a", "a_b", "a-b", "a.b", "é", "abc\n"]
    df = spark.createDataFrame([tuple(range(len(cols)))], ", ".join(f"c{i} int" for i in range(len(cols))))
    df = df.toDF(*cols)
    assert frames.filter_columns(df, "strict").columns == ["abc", "9a"]
    assert frames.filter_columns(df, "identifier").columns == ["abc", "9a", "a_b"]
    with pytest.raises(ValueError):
        frames.filter_columns(df.select("`a-b`"), "strict")


def test_dedupe_columns(spark):
    df = spark.createDataFrame([(None, 2, 3)], "a int, x int, b int").toDF("a", "A", "b")
    first = frames.dedupe_columns(df, "first")
    assert first.columns == ["a", "b"] and tuple(first.first()) == (None, 3)
    assert tuple(frames.dedupe_columns(df, "coalesce").first()) == (2, 3)


def test_apply_mapping_and_select_fields(spark):
    df = spark.createDataFrame([("7", ("x", 1.5)), ("y", None)], "n string, s struct<k:string,v:double>")
    out = frames.apply_mapping(df, [("n", "string", "num", "bigint"), ("s.v", "double", "v", "int"),
                                    ("missing", "string", "m", "string")])
    assert out.columns == ["num", "v", "m"]
    assert [tuple(r) for r in out.collect()] == [(7, 1, None), (None, None, None)]
    with pytest.raises(ValueError):
        frames.apply_mapping(df, [("n", "string", "a", "string"), ("s.k", "string", "A", "string")])
    sel = frames.select_fields(df, ["s.k", "nope", "n"])
    assert sel.columns == ["s", "n"]
    assert [tuple(r) for r in sel.collect()] == [(("x",), "7"), (None, "y")]


def test_match_catalog_and_make_struct_on_variants(spark):
    df = spark.sql("""SELECT id, try_parse_json(v) AS v FROM VALUES
        (1, '7'), (2, '"7"'), (3, '"x"'), (4, '1.9'), (5, 'true'), (6, 'null'), (7, NULL) AS t(id, v)""")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType()),
                           T.StructField("w", T.StringType())])
    m = {r["id"]: (r["v"], r["w"]) for r in frames.match_catalog(df, target).collect()}
    assert m == {1: (7, None), 2: (7, None), 3: (None, None), 4: (1, None), 5: (1, None),
                 6: (None, None), 7: (None, None)}
    kept = frames.match_catalog(df, target, keep_choices=["v"])
    assert isinstance(kept.schema["v"].dataType, T.VariantType)
    ms = frames.make_struct(df)
    assert ms.schema["v"].dataType.simpleString() == "struct<boolean:boolean,number:decimal(2,1),string:string>"
    got = {r["id"]: r["v"] for r in ms.collect()}
    assert tuple(got[1]) == (None, 7.0, None) and tuple(got[3]) == (None, None, "x")
    assert tuple(got[5]) == (True, None, None) and got[6] is None and got[7] is None


def test_reference_flow_over_a_crawled_view(spark, sf):
    source_view.crawl_table(spark, sf, 101, view_name="src_orders_flow")
    df = frames.read_catalog_table(spark, "", "src_orders_flow")
    assert frames.has_items(df)
    flow = (df.transform(frames.filter_columns, "strict")
              .transform(frames.dedupe_columns, "first")
              .transform(frames.apply_mapping)
              .transform(frames.select_fields, ["orderid", "total", "createdat"])
              .transform(frames.make_struct))
    assert flow.columns == ["orderid", "total", "createdat"]
    assert flow.count() == df.count()
    assert flow.schema["createdat"].dataType.simpleString().startswith("struct<")
    assert flow.where(F.col("orderid").isNull()).count() == 0


def variants(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string").select("id", F.try_parse_json("t").alias("v"))


def test_mixed_values_are_matched_at_every_depth(spark):
    df = variants(spark, '{"C":1,"list":[{"X":"7"},{"x":null,"X":2},3,null]}', '{"c":null,"C":"2","b":5,"LIST":{}}', '[1]', 'null', '{}')
    target = T.StructType.fromDDL("V struct<c:int,list:array<struct<x:bigint>>>, id bigint")
    got = {r.id: r.V for r in frames.match_catalog(df, target).collect()}
    assert got[0].c == 1 and [x and x.x for x in got[0].list] == [7, 2, None, None]
    assert tuple(got[1]) == (2, None) and got[2] is None and got[3] is None and tuple(got[4]) == (None, None)


def test_typed_structs_are_matched_by_name(spark):
    df = spark.sql("SELECT named_struct('b', 1, 'A', array(named_struct('y', '2', 'x', '3'))) AS s")
    got = frames.match_catalog(df, T.StructType.fromDDL("s struct<a:array<struct<x:int>>,b:string,c:date>")).first().s
    assert got.a[0].x == 3 and got.b == "1" and got.c is None


def test_exact_numbers_survive(spark):
    exact = frames.make_struct(variants(spark, "9007199254740993", '"x"', "[9007199254740993]", '{"a":0.10000000000000000001}'))
    assert exact.schema["v"].dataType.simpleString() == "struct<array:string,number:bigint,string:string,struct:string>"
    got = {r.id: r.v for r in exact.collect()}
    assert got[0].number == 9007199254740993 and got[2].array == "[9007199254740993]" and "0.10000000000000000001" in got[3].struct
    mixed = frames.make_struct(variants(spark, "9007199254740993", "0.25", '"x"')).orderBy("id").collect()
    assert [str(r.v.number) for r in mixed] == ["9007199254740993.00", "0.25", "None"]


def test_selected_fields_keep_their_parents(spark):
    df = spark.sql("SELECT named_struct('b', named_struct('c', 1, 'd', 2), 'l', array(named_struct('x', 1, 'y', 2), NULL)) AS a, 5 AS k")
    got = frames.select_fields(df, ["a.b.c", "a.l[].y", "a.zz", "k.x", "K"])
    assert got.schema.simpleString() == "struct<a:struct<b:struct<c:int>,l:array<struct<y:int>>>,k:int>"
    row = got.first()
    assert row.a.b.c == 1 and row.a.l[0].y == 2 and row.a.l[1] is None and row.k == 5
    assert frames.select_fields(df, ["a.b.c", "a.b"]).first().a.b.d == 2 == frames.select_fields(df, ["a.b", "a.b.c"]).first().a.b.d


def test_mapping_builds_nested_targets(spark):
    df = spark.createDataFrame([("7", ("x", 1.5)), (None, None)], "n string, s struct<k:string,v:double>")
    got = frames.apply_mapping(df, [("n", "string", "out.n", "int"), ("s.v", "double", "out.deep.v", "string"), ("s.k", "string", "k", "string")])
    assert got.schema.simpleString() == "struct<out:struct<n:int,deep:struct<v:string>>,k:string>"
    first, second = got.collect()
    assert first.out.n == 7 and first.out.deep.v == "1.5" and second.out is None
    for wrong in ([("n", "bigint", "n", "int")], [("n", "string", "a", "int"), ("n", "string", "a.b", "int")]):
        with pytest.raises(ValueError):
            frames.apply_mapping(df, wrong)
