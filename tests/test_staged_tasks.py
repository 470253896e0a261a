"""Jobs that stage parsed items deal the dump to tasks of bounded size."""

import json
import re

import pytest
from helpers import write_store
from pyspark.sql import functions as F

from itemlake.operators import profile, project, references, scan
from itemlake.plans import export, nested, reports, runs, source_view
from itemlake.sources import staging, store

LIMIT = 4000


@pytest.fixture()
def largest_tasks(monkeypatch):
    """Bytes of dump text behind the largest task of each staged table of parsed lines."""
    found, stage = [], staging.stage

    def measured(df, *args):
        if "line_bytes" in df.columns:
            per_task = df.groupBy(F.spark_partition_id()).agg(F.sum("line_bytes").alias("n"))
            found.append(per_task.agg(F.max("n")).first()[0])
        return stage(df, *args)

    monkeypatch.setattr(staging, "stage", measured)
    monkeypatch.setattr(store, "TASK_TEXT", LIMIT, raising=False)
    return found


@pytest.mark.parametrize("job", [
    scan.decode_tagged_items,
    profile.dedupe_columns,
    project.make_struct,
    project.suggest_target_types,
    nested.export_nested_tables,
    profile.choice_examples,
    profile.attribute_fill_rates,
    source_view.crawl_all_tables,
    references.discover_references,
    export.export_all_tables,
    project.published_column_stats,
    export.resume_export_all,
    runs.publish_export_runs,
], ids=lambda job: job.__name__)
def test_large_dumps_are_staged_by_many_tasks(spark, scratch, largest_tasks, job):
    lines = [[json.dumps({"id": {"Str": f"{day}-{i}"}, "size": {"Num": str(i)} if i % 2 else {"Str": "large"},
                          "Size": {"Str": "small"}, "next": {"Str": f"{day}-{i + 1}"}})
              for i in range(1000)] for day in range(2)]
    declared = [] if job is project.suggest_target_types else [("size", "size", "string")]
    write_store(spark, scratch, lines, declared, "tagged")
    assert job(spark, scratch).count() > 0
    assert largest_tasks and max(largest_tasks) < 2 * LIMIT


def test_load_report_reads_exported_items_without_a_join(spark, scratch, capsys):
    write_store(spark, scratch, [['{"id": "a", "size": 1}', '{"id": "b", "size": null}']])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = reports.load_report(spark, scratch)
        report.explain()
        assert "LeftSemi" not in capsys.readouterr().out
        assert {(r.path, r.n_non_null, r.n_lost) for r in report.collect()} == {("id", 2, 0), ("size", 1, 0)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [
    profile.choice_examples,
    profile.dedupe_columns,
    project.suggest_target_types,
    source_view.crawl_all_tables,
    export.export_all_tables,
    export.resume_export_all,
], ids=lambda job: job.__name__)
def test_values_of_all_items_are_not_sorted(spark, scratch, monkeypatch, capsys, job):
    frame = type(spark.range(0))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: (df.explain(), collect(df))[1])
    write_store(spark, scratch, [['{"id": "a", "size": 1, "Size": 2}', '{"id": "b", "size": "large"}']])
    job(spark, scratch).collect()
    plans = capsys.readouterr().out
    assert "Generate explode" in plans
    # Such aggregates sort their input, or do so once they have many groups.
    sorting = r"(?:Sort \[|ObjectHashAggregate).*\n(?:.*[- ](?:Project|Filter) .*\n)*.*Generate explode"
    assert not re.search(sorting, plans)
