"""Cast rules from item values to declared Spark types."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from itemlake.functions import casts
from itemlake.sources import store

# Made-up one-attribute items covering every kind of value.
VALUES = ['7', '"7"', '"x"', '1.9', '"1.9"', '-1.9', 'true', 'null', '{"a":1}', '[1,"b",true,null]',
          '9223372036854775808', '"NaN"', '1e400', '"TRUE"', '0', '1.0', '"2026-03-04T05:06:07Z"',
          '"2026-03-04 05:06:07"', '"2026-02-30T00:00:00Z"', '1772514960', '" 12"', '"-12"',
          '2.345', '"1e2"', '-0.5']

EXPECTED = {
    "string": ['7', '7', 'x', '1.9', '1.9', '-1.9', 'true', None, None, None, '9223372036854775808',
               'NaN', '1e400', 'TRUE', '0', '1.0', '2026-03-04T05:06:07Z', '2026-03-04 05:06:07',
               '2026-02-30T00:00:00Z', '1772514960', ' 12', '-12', '2.345', '1e2', '-0.5'],
    "bigint": [7, 7, None, 1, None, -1, None, None, None, None, None, None, None, None, 0, 1, None,
               None, None, 1772514960, None, -12, 2, None, 0],
    "int": [7, 7, None, 1, None, -1, None, None, None, None, None, None, None, None, 0, 1, None,
            None, None, 1772514960, None, -12, 2, None, 0],
    "decimal(10,2)": [Decimal("7.00"), Decimal("7.00"), None, Decimal("1.90"), Decimal("1.90"),
                      Decimal("-1.90"), None, None, None, None, None, None, None, None, Decimal("0.00"),
                      Decimal("1.00"), None, None, None, None, None, Decimal("-12.00"), Decimal("2.35"),
                      Decimal("100.00"), Decimal("-0.50")],
    "double": [7.0, 7.0, None, 1.9, 1.9, -1.9, None, None, None, None, 9.223372036854776e18, None,
               None, None, 0.0, 1.0, None, None, None, 1772514960.0, None, -12.0, 2.345, 100.0, -0.5],
    "boolean": [None, None, None, None, None, None, True, None, None, None, None, None, None, True,
                False, True, None, None, None, None, None, None, None, None, None],
}


@pytest.fixture(scope="module")
def nodes(spark):
    lines = spark.createDataFrame([(i, '{"v":' + v + '}') for i, v in enumerate(VALUES)],
                                  "line_id long, line string")
    return store.parse_text(lines, {}, tagged=False).select("line_id", "nodes").cache()


@pytest.mark.parametrize("type_text", sorted(EXPECTED))
def test_cast_matrix(spark, nodes, type_text):
    dt_ = casts.parse_type(spark, type_text)
    col = casts.cast_node(casts.node_at(F.col("nodes"), "v"), dt_, F.col("nodes"))
    got = [r[0] for r in nodes.orderBy("line_id").select(col).collect()]
    assert got == EXPECTED[type_text]


def test_timestamps_are_utc(spark, nodes):
    dt_ = casts.parse_type(spark, "timestamp")
    col = casts.cast_node(casts.node_at(F.col("nodes"), "v"), dt_, F.col("nodes"))
    got = {r[0]: r[1] for r in nodes.select("line_id", F.unix_seconds(col)).collect()}
    assert got[16] == int(dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc).timestamp())
    assert got[17] == got[16]
    assert got[18] is None and got[1] is None and got[2] is None
    assert got[19] == 1772514960


def test_array_of_strings(spark, nodes):
    dt_ = casts.parse_type(spark, "array<string>")
    col = casts.cast_node(casts.node_at(F.col("nodes"), "v"), dt_, F.col("nodes"))
    got = {r[0]: r[1] for r in nodes.select("line_id", col).collect()}
    assert got[9] == ["1", "b", "true", None]
    assert got[0] is None and got[8] is None


def test_unknown_and_odd_type_texts(spark):
    assert casts.parse_type(spark, "number") is None
    assert casts.parse_type(spark, " INT ").simpleString() == "int"
    assert casts.parse_type(spark, "BIGINT").simpleString() == "bigint"
    assert casts.family_of_type(casts.parse_type(spark, "timestamp")) == "string"
