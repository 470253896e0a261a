"""Physical plans: filters reach the scan, the load pass stays narrow."""

from pyspark.sql import functions as F

from itemlake.operators import project
from itemlake.plans import export
from itemlake.sources import store


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_export_ids_are_pushed_into_the_dump_scan(spark, sf):
    exports = store.snapshot_exports(spark, sf).where(F.col("table_id") == 101)
    p = plan(store.lines_of(spark, sf, exports))
    assert "PushedFilters: [IsNotNull(export_id), EqualTo(export_id," in p
    every = store.lines_with_encoding(spark, sf)
    assert "PushedFilters: [In(export_id, [" in plan(every)


def test_load_pass_has_no_shuffle_and_no_python(spark, sf):
    exports = store.snapshot_exports(spark, sf).where(F.col("table_id") == 101)
    staged = export.stage_lines(spark, sf, exports)
    decls = project.declarations(spark, sf, 101)
    p = plan(staged.where(F.col("status") == "ok").select(*project.mapped_columns(decls)))
    assert "Exchange" not in p
    assert "ArrowEvalPython" not in p and "MapInArrow" not in p and "BatchEvalPython" not in p
    # Only the columns the projection needs are read from the staged table.
    assert "ReadSchema: struct<status:string,nodes:" in p


def test_profile_aggregates_partially_before_the_shuffle(spark, sf):
    from itemlake.operators import profile, scan
    p = plan(profile.profile(scan.valid_snapshot_items(spark, sf, canon=False)))
    first_exchange = p.index("Exchange hashpartitioning(table_id")
    assert "HashAggregate" in p[first_exchange:] and "partial_count" in p
