"""Crawling a table into a source view."""

from itemlake.plans import source_view


def test_crawl_of_empty_snapshot_registers_nothing(spark, sf):
    assert source_view.crawl_table(spark, sf, 115, view_name="src_empty_check").count() == 0
    assert not spark.catalog.tableExists("src_empty_check")
