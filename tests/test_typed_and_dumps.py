"""Publishing typed frames, and loading raw dump files that the test writes."""

import gzip
import os

from pyspark.sql import functions as F

from itemlake.plans import catalog, dumps, typed


def test_typed_frames_keep_names_and_types(spark):
    df = spark.sql("""SELECT id, IF(id = 1, NULL, '{"a": 1}') AS text, TIMESTAMP_MICROS(1700000000123456) AS user_at, array(id) AS `list` FROM VALUES (1), (2), (2) AS t(id)""")
    for _ in range(2):
        report = {r.column: tuple(r)[1:] for r in typed.export_typed(df, "typed_one").collect()}
        assert report == {"id": (True, 3, 3, 0), "text": (True, 3, 2, 0), "user_at": (False, 3, 3, 3), "list": (True, 3, 3, 0)}
        table = spark.table(catalog.qualified(spark, "typed_one"))
        assert table.dtypes == df.dtypes and table.where("user_at IS NOT NULL").isEmpty()
        assert sorted(r.text or "" for r in table.collect()) == ["", '{"a": 1}', '{"a": 1}']
    assert typed.export_typed(df.limit(0), "typed_one").count() == 0
    assert spark.table(catalog.qualified(spark, "typed_one")).count() == 3


# Made-up lines: valid, corrupt and blank ones, and control characters that end no line.
LINES = ['{"a":1,"b":2}', "", '{"a":\r1}', "{bad", '{"c":"x"}', " ", '{"d":{}}'] * 300


def written(folder, compressed):
    for export_id, lines in ((1, LINES), (2, LINES[:1]), (3, LINES[2:4])):
        place = f"{folder}/export_id={export_id}/file_name=f.json"
        os.makedirs(place)
        with (gzip.open(f"{place}/a.txt.gz", "wb") if compressed else open(f"{place}/a.txt", "wb")) as f:
            f.write("".join(line + "\n" for line in lines).encode())
    return folder


def test_dump_files_are_loaded_with_line_numbers(spark, scratch):
    want = {(1, "f.json", 2100, 1200, 1500, 2), (2, "f.json", 1, 1, 2, None), (3, "f.json", 2, 1, 1, 2)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for compressed in (True, False):
            folder = written(f"{scratch}/{compressed}", compressed)
            assert {tuple(r) for r in dumps.load_dump_files(spark, [folder]).collect()} == want
            items = spark.table(catalog.qualified(spark, "dump_items")).where("export_id = 1")
            assert items.count() == 1200 and all(LINES[r.line_no - 1] == r.item for r in items.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert items.where(F.col("file_name") != "f.json").isEmpty()
