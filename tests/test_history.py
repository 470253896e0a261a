"""Stored profiles, column statistics and hourly counts on small stores built by the tests."""

import datetime as dt

from itemlake.operators import profile, project
from itemlake.plans import history
from itemlake.streaming import feeds
from tests.helpers import T0, write_store

OLD = ['{"id":"a","v":1,"Mail":null}', '{"id":"b","v":2.5,"mail":"x"}', '{"id":"c","t":[1,"x"]}', "{bad"]
NEW = ['{"id":"a","v":"x"}', '{"id":"b","MAIL":"y","extra":{"k":1}}']


def test_profiles_merge_to_the_full_one(spark, scratch):
    root, folder = f"{scratch}/store", f"{scratch}/profiles"
    write_store(spark, root, [OLD])
    assert history.add_exports(spark, root, folder) == 1
    write_store(spark, root, [OLD, NEW])
    # Only the new export is profiled: the old one's lines could be gone by now.
    assert history.add_exports(spark, root, folder) == 1
    assert history.add_exports(spark, root, folder) == 0

    whole = f"{scratch}/whole"
    write_store(spark, whole, [OLD + NEW])
    merged = profile.merged_profile(history.stored_profiles(spark, folder))
    columns = ["table_id", "path", "kind", "n_items", "n_spellings", "max_int_digits", "max_scale"]
    want = {tuple(r) for r in profile.profile_attributes(spark, whole).collect()}
    assert {tuple(r) for r in merged.select(columns).collect()} == want
    assert (1, "mail", "string", 2, 2, None, None) in want

    schemas = profile.infer(profile.merged_profile(history.stored_profiles(spark, folder), history.KEYS), history.KEYS)
    assert ({tuple(r) for r in schemas.select("export_id", "table_id", "path", "type", "is_choice").collect()}
            == {tuple(r) for r in profile.schema_by_export(spark, root).collect()})


def test_attribute_history(spark, scratch):
    write_store(spark, scratch, [OLD, NEW])
    got = {r.path: tuple(r)[2:] for r in history.attribute_history(spark, scratch).collect()}
    assert got == {"id": ("string", False, 2, 5, 10, 11), "v": ("decimal(2,1)", True, 2, 3, 10, 11),
                   "mail": ("string", False, 2, 3, 10, 11), "t": ("array", False, 1, 1, 10, 10),
                   "t[]": ("string", True, 1, 1, 10, 10), "extra": ("struct", False, 1, 1, 11, 11),
                   "extra.k": ("bigint", False, 1, 1, 11, 11)}


def test_an_unfinished_run_is_ignored(spark, scratch):
    root, folder = f"{scratch}/store", f"{scratch}/profiles"
    write_store(spark, root, [OLD])
    history.add_exports(spark, root, folder)
    before = {tuple(r) for r in history.history(spark, folder).collect()}
    # What a run leaves that stopped between its two writes.
    (spark.read.parquet(f"{folder}/attributes").drop("run").write.parquet(f"{folder}/attributes/run=20990101T000000-stopped"))
    assert {tuple(r) for r in history.history(spark, folder).collect()} == before


def test_distinct_values_are_compared_by_type(spark, scratch):
    lines = ['{"id":"a","at":1767225600.000001,"x":0.0,"l":[1,2]}', '{"id":"b","at":1767225600.000002,"x":-0.0,"l":[1.0,2]}',
             '{"id":"c","at":"2026-01-01T00:00:00Z","x":"1e0","l":[2,1]}', '{"id":"d","at":1767225600,"x":1}', '{"id":"e"}']
    write_store(spark, scratch, [lines], [("at", "at", "timestamp"), ("x", "x", "double"), ("l", "l", "array<int>"),
                                          ("x", "y", "nosuchtype"), ("l", "m", "map<string,int>")])
    got = {r.target_name: (r.n_rows, r.n_null, r.n_distinct) for r in project.published_column_stats(spark, scratch).collect()}
    assert got == {"at": (5, 1, 3), "x": (5, 1, 2), "l": (5, 2, 2), "y": (5, 5, 0), "m": (5, 5, 0)}


def test_hourly_counts_do_not_depend_on_file_order(spark, scratch):
    def change(i, hour, late_s=60):
        at = T0 + dt.timedelta(hours=hour, minutes=5)
        return (i, 1, i, "MODIFY", "k", None, at, at + dt.timedelta(seconds=late_s), None)

    schema = ("change_id long, table_id long, seq long, op string, pk string, sk string, changed_at timestamp, "
              "arrived_at timestamp, new_image string")
    files = [[change(1, 40), change(2, 40)], [change(3, 20), change(1, 40)], [change(4, 0), change(5, 0, 3600), change(6, 0, 3601)],
             [change(7, 0), change(4, 0)]]
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        # A restart after each file.
        feed = feeds.stream_source(spark, landing, spark.read.parquet(landing).schema, batch_bytes=1)
        feeds._drain(feeds.run_on_time_changes(feed, out, checkpoint))
    utc = T0.replace(tzinfo=None)
    hour = lambda n: utc + dt.timedelta(hours=n)
    got = {r.window_start: r.n_changes for r in feeds.hourly_counts(spark, out).collect()}
    assert got == {hour(0): 3, hour(20): 1, hour(40): 2}
    assert {r.window_start for r in feeds.hourly_counts(spark, out, closed_only=True).collect()} == {hour(0), hour(20)}
