"""Results do not depend on the session time zone or on ANSI mode."""

from itemlake.operators import changes, project
from itemlake.plans import export
from itemlake.streaming import feeds

QUERIES = [changes.daily_change_summary, feeds.change_counts_hourly, export.export_table,
           project.match_catalog, export.export_partitioned_by_date]


def rows(df):
    cols = [f"unix_micros(`{f.name}`) AS `{f.name}`" if f.dataType.simpleString() == "timestamp"
            else f"`{f.name}`" for f in df.schema.fields]
    return sorted(map(repr, df.selectExpr(*cols).collect()))


def test_time_zone_and_ansi_mode_do_not_change_results(spark, sf):
    base = {q.__name__: rows(q(spark, sf)) for q in QUERIES}
    tz = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = {q.__name__: rows(q(spark, sf)) for q in QUERIES}
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
    assert other == base
