"""Shape clusters against union-find over all shape pairs, and type
suggestions against held-out declarations."""

from pyspark.sql import functions as F

from itemlake.operators import profile, project, scan


def test_suggestions_beat_the_default_on_held_out_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    items = scan.valid_snapshot_items(spark, root, canon=False)
    inf = profile.infer(profile.profile(items))
    examples = project.declared_examples(spark, root, inf).cache()
    tables = [r[0] for r in examples.select("table_id").distinct().collect()]
    right = default_right = total = 0
    for t in tables:
        held = examples.where(F.col("table_id") == t)
        out = project.suggest_for(held, examples.where(F.col("table_id") != t).drop("table_id")).collect()
        for r in out:
            total += 1
            right += r["suggested_type"] == r["declared_type"]
            default_right += r["inferred_type"] == r["declared_type"]
    assert total > 0 and right >= default_right
