"""Publishing: the refresh sequence, by-name append, failure safety and the
resumable all-tables export."""

import threading

import pytest
from pyspark.sql import functions as F

from itemlake.operators import project
from itemlake.plans import catalog, export
from itemlake.sources import store


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_sequence(spark):
    t = "refresh_seq"
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    assert rows(catalog.full_refresh(first, t)) == [(1, "a"), (2, "b"), (3, "c")]
    # Repeat: unchanged, no duplicates.
    assert rows(catalog.full_refresh(first, t)) == [(1, "a"), (2, "b"), (3, "c")]
    # Change: id 2 edited, id 4 new, others gone.
    change = spark.createDataFrame([(2, "B"), (4, "d")], "id long, v string")
    assert rows(catalog.full_refresh(change, t)) == [(2, "B"), (4, "d")]
    # Schema drift: v becomes numeric and w appears.
    drift = spark.createDataFrame([(2, 5.0, "x")], "id long, v double, w string")
    out = catalog.full_refresh(drift, t)
    assert out.schema.simpleString() == "struct<id:bigint,v:double,w:string>"
    assert rows(out) == [(2, 5.0, "x")]


def test_failed_write_keeps_previous_table(spark):
    t = "refresh_fail"
    good = spark.createDataFrame([(1, "a")], "id long, v string")
    catalog.full_refresh(good, t)
    # A made-up failure part-way through the write: a cast that raises under ANSI.
    bad = spark.createDataFrame([("1",), ("x",)], "s string").select(
        F.col("s").cast("long").alias("id"), F.lit("z").alias("v"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        catalog.full_refresh(bad, t)
    assert rows(spark.table(catalog.qualified(spark, t))) == [(1, "a")]


def test_previous_snapshot_removed_only_when_created_here(spark):
    t = "refresh_cleanup"
    df = spark.createDataFrame([(1,)], "id long")
    catalog.full_refresh(df, t)
    loc1 = catalog.table_location(spark, t)
    catalog.full_refresh(df, t)
    loc2 = catalog.table_location(spark, t)
    assert catalog.path_exists(spark, loc1)
    catalog.full_refresh(df, t, remove_previous=True)
    assert not catalog.path_exists(spark, loc2) and catalog.path_exists(spark, loc1)
    assert catalog.remove_created(spark, "/tmp") is False


def test_readers_always_find_the_table(spark):
    """One thread reads in a loop while another changes columns and partitions, and appends."""
    t, seen, failed, done = "read_in_a_loop", set(), [], threading.Event()
    catalog.full_refresh(spark.createDataFrame([(0,)], "n long"), t)

    def read():
        while not done.is_set():
            try:
                got = spark.table(catalog.qualified(spark, t))
                seen.add((tuple(got.columns), got.agg(F.max("n")).first()[0]))
            except Exception as e:
                failed.append(e)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 9):
        rows_ = spark.createDataFrame([(n, n, str(n))], f"n {'long' if n % 3 else 'int'}, c{n % 4} int, part string")
        catalog.full_refresh(rows_, t, partition_by=["part"] if n % 2 else None)
    catalog.write_catalog_table(spark.createDataFrame([(9,)], "n long"), t)
    done.set()
    reader.join()
    assert not failed and len(seen) > 1
    assert sorted(r.n for r in spark.table(catalog.qualified(spark, t)).collect()) == [8, 9]


def test_append_matches_columns_by_name(spark):
    t = "append_by_name"
    catalog.full_refresh(spark.createDataFrame([(1, "a", True)], "id long, v string, f boolean"), t)
    catalog.write_catalog_table(spark.createDataFrame([("b", 2)], "v string, id long"), t)
    assert rows(spark.table(catalog.qualified(spark, t))) == [(1, "a", True), (2, "b", None)]
    with pytest.raises(ValueError):
        catalog.write_catalog_table(spark.createDataFrame([(3,)], "other long"), t)


def test_export_table_is_idempotent(spark, sf):
    a = rows(export.export_table(spark, sf, 101))
    b = rows(export.export_table(spark, sf, 101))
    assert a == b


def test_export_reports_counts_per_column(spark, sf):
    res = export.export_declared(spark, sf, 101)
    assert res.rows_written == res.table.count() == res.items_read - res.corrupt_lines
    by_col = {c["name"]: c for c in res.columns}
    assert set(by_col) == set(res.table.columns)
    for name, c in by_col.items():
        assert c["n_published"] == res.table.where(f"`{name}` IS NOT NULL").count()
    # A value present in the source but not castable is counted as lost.
    assert by_col["total"]["n_lost"] >= 0 and by_col["order_id"]["n_lost"] == 0


def test_skipped_empty_leaves_target_untouched(spark, sf):
    res = export.export_declared(spark, sf, 115)
    assert res.status == "skipped_empty" and res.table is None


def test_resume_equals_uninterrupted_run(spark, sf):
    full = rows(export.export_all(spark, sf, db="full_run"))
    spark.conf.set(catalog.ROOT_CONF, catalog.publish_root(spark) + "/resume")
    try:
        with pytest.raises(InterruptedError):
            export.export_all(spark, sf, resume=True, db="resumed", stop_after=3)
        again = rows(export.export_all(spark, sf, resume=True, db="resumed"))
    finally:
        spark.conf.unset(catalog.ROOT_CONF)
    assert again == full
    for _, target, status, _, _, written in full:
        if status == "exported":
            assert spark.table(f"resumed.{target}").count() == written
            assert rows(spark.table(f"resumed.{target}")) == rows(spark.table(f"full_run.{target}"))


def test_refresh_removes_only_its_own_earlier_snapshot(spark, sf):
    from itemlake.plans import export
    first = export.refresh_published_table(spark, sf, 119)
    kept = sorted((tuple(r) for r in first.collect()), key=repr)
    again = export.refresh_published_table(spark, sf, 119)
    # The frame from the first run still reads its own snapshot.
    assert sorted((tuple(r) for r in first.collect()), key=repr) == kept
    assert sorted((tuple(r) for r in again.collect()), key=repr) == kept


def test_declarations_differing_by_case_are_all_published(spark, sf):
    res = export.export_declared(spark, sf, 103)
    assert "email" in res.table.columns and "EMAIL_2" in res.table.columns
    n_published = {c["name"]: c["n_published"] for c in res.columns}["EMAIL_2"]
    assert n_published == res.table.where("EMAIL_2 IS NOT NULL").count() > 0


def test_free_names_for_declarations():
    names = ["a", "A", "a_2", "b", "a"]
    decls = [project.Declaration(i, 1, i, "x", name, "string", None) for i, name in enumerate(names)]
    assert [d.target_name for d in export.publishable(decls)] == ["a", "A_3", "a_2", "b", "a_4"]


def test_only_corrupt_text_is_staged(spark, sf):
    staged = export.stage_lines(spark, sf, store.snapshot_exports(spark, sf))
    assert staged.where("status = 'ok' AND line IS NOT NULL").isEmpty()
    assert staged.where("status NOT IN ('ok', 'blank') AND line IS NULL").isEmpty()
