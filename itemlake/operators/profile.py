"""Schema discovery: attribute profiles, type inference and the reports built
on them.

Every aggregation here is keyed by table (or export) and path, never by item:
the per-item "holds at least once" counts come from flags the parser sets on
the first node of each path in an item, so Spark's partial aggregation shrinks
the data to one row per (table, path, kind) before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.functions import names
from itemlake.operators import scan
from itemlake.sources import staging, store

# Value families and their order for breaking ties between equally frequent
# families of a mixed-type path.
FAMILIES = ["string", "number", "boolean", "binary", "map", "list"]
# Spark type text of each family except number, whose type depends on digits.
FAMILY_TYPE = {"string": "string", "boolean": "boolean", "binary": "binary",
               "map": "struct", "list": "array"}
# Widest decimal Spark can hold, and the most digits a bigint always holds.
MAX_DECIMAL_DIGITS = 38
MAX_BIGINT_DIGITS = 18


def nodes_of(items: DataFrame, *keys: str) -> DataFrame:
    """One row per value node of each item: ``keys``, line_id and ``n``."""
    return items.select(*keys, "line_id", F.explode("nodes").alias("n"))


def partial_profile(items: DataFrame, keys=("table_id",)) -> DataFrame:
    """Per (keys, path, spelling, kind): items holding the kind or the path first under this
    spelling, and digit statistics of numbers. Sums and maxima only, so partial profiles of
    separate exports can be kept and merged (``merged_profile``)."""
    n = F.col("n")
    is_num = n["kind"] == "number"
    return (nodes_of(items, *keys)
            .groupBy(*keys, n["ppath"].alias("path"), n["spath"].alias("spelling"), n["kind"].alias("kind"))
            .agg(F.count_if(n["first_kind"]).alias("n_items"),
                 F.count_if(n["first_path"]).alias("n_present"),
                 F.max(F.when(is_num, n["int_digits"])).alias("max_int_digits"),
                 F.max(F.when(is_num, n["scale"])).alias("max_scale"),
                 F.bool_or(F.coalesce(n["has_exp"], F.lit(False))).alias("has_exp"),
                 F.max(n["depth"]).alias("depth")))


def merged_profile(partial: DataFrame, keys=("table_id",)) -> DataFrame:
    """The profile of all items behind partial profiles, per (keys, path, kind)."""
    return (partial.groupBy(*keys, "path", "kind")
            .agg(F.sum("n_items").alias("n_items"), F.count_distinct("spelling").cast("int").alias("n_spellings"),
                 F.max("max_int_digits").alias("max_int_digits"), F.max("max_scale").alias("max_scale"),
                 F.bool_or("has_exp").alias("has_exp"), F.max("depth").alias("depth")))


def profile(items: DataFrame, keys=("table_id",)) -> DataFrame:
    """Per (keys, path, kind): items holding the kind at the path, distinct
    spellings of the path with that kind, and digit statistics of numbers.

    Extra columns for inference: ``has_exp`` (some number had an exponent)
    and ``depth`` (1 for top-level paths).
    """
    return merged_profile(partial_profile(items, keys), keys)


def profile_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute path of every table's snapshot, at all depths, with the
    kinds of value it holds and how many items hold each."""
    p = profile(scan.valid_snapshot_items(spark, root, canon=False))
    return p.select("table_id", "path", "kind", "n_items", "n_spellings",
                    "max_int_digits", "max_scale")


def number_type(has_exp: Column, max_int_digits: Column, max_scale: Column) -> Column:
    """Spark type text for the numbers of one path: bigint for integers of at
    most 18 digits, decimal(p,s) while no exponent is seen and p <= 38, else
    double."""
    p = max_int_digits + max_scale
    return (F.when(has_exp | max_int_digits.isNull(), F.lit("double"))
            .when((max_scale == 0) & (max_int_digits <= MAX_BIGINT_DIGITS), F.lit("bigint"))
            .when(p <= MAX_DECIMAL_DIGITS,
                  F.format_string("decimal(%d,%d)", p, max_scale))
            .otherwise(F.lit("double")))


def infer(prof: DataFrame, keys=("table_id",)) -> DataFrame:
    """One Spark type per (keys, path) from a profile.

    Nulls do not vote. With two or more families the path is a choice and
    takes the family held by most items, ties going in ``FAMILIES`` order.
    A path holding only nulls is ``string``.
    """
    fam = F.col("kind")
    voting = fam != "null"
    order = F.array_position(F.array(*[F.lit(f) for f in FAMILIES]), fam)
    num_t = number_type(F.col("has_exp"), F.col("max_int_digits"), F.col("max_scale"))
    g = (prof.groupBy(*keys, "path").agg(
        F.array_sort(F.collect_set(F.when(voting, fam))).alias("families"),
        F.max_by(F.when(voting, fam), F.when(voting, F.struct(F.col("n_items"), -order)))
        .alias("winner"),
        F.max(F.when(fam == "number", num_t)).alias("num_type"),
        F.max("depth").alias("depth")))
    w = F.col("winner")
    type_col = F.when(w == "number", F.col("num_type"))
    for f, t in FAMILY_TYPE.items():
        type_col = type_col.when(w == f, F.lit(t))
    type_col = type_col.otherwise(F.lit("string"))
    return g.select(*keys, "path", type_col.alias("type"),
                    (F.size("families") >= 2).alias("is_choice"),
                    F.array_join("families", ",").alias("kinds"),
                    "families", "depth")


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """One Spark type per attribute path of each table's snapshot."""
    inf = infer(profile(scan.valid_snapshot_items(spark, root, canon=False)))
    return inf.select("table_id", "path", "type", "is_choice", "kinds")


def schema_by_export(spark: SparkSession, root: str) -> DataFrame:
    """The inferred schema of every COMPLETED export over its own valid
    lines: a schema history."""
    ex = store.completed_exports(spark, root).select("export_id", "encoding")
    items = scan.parsed_lines(spark, root, ex, canon=False).where(F.col("status") == "ok")
    keys = ("export_id", "table_id")
    return infer(profile(items, keys), keys).select(
        "export_id", "table_id", "path", "type", "is_choice")


def schema_drift_between_exports(spark: SparkSession, root: str) -> DataFrame:
    """Paths whose inferred type differs between each table's two latest
    COMPLETED exports: added, removed or type_changed."""
    ranked = store.completed_exports(spark, root).where(F.col("recency") <= 2)
    two = ranked.groupBy("table_id").agg(F.count(F.lit(1)).alias("n")).where("n = 2")
    ex = ranked.join(two.select("table_id"), "table_id").select("export_id", "encoding", "recency")
    items = (scan.parsed_lines(spark, root, ex, canon=False)
             .where(F.col("status") == "ok")
             .join(ex.select("export_id", "recency"), "export_id"))
    keys = ("table_id", "recency")
    inf = infer(profile(items, keys), keys)
    old = inf.where("recency = 2").select("table_id", "path", F.col("type").alias("old_type"))
    new = inf.where("recency = 1").select("table_id", "path", F.col("type").alias("new_type"))
    d = old.join(new, ["table_id", "path"], "full")
    drift = (F.when(F.col("old_type").isNull(), F.lit("added"))
             .when(F.col("new_type").isNull(), F.lit("removed"))
             .when(F.col("old_type") != F.col("new_type"), F.lit("type_changed")))
    return (d.select("table_id", "path", "old_type", "new_type", drift.alias("drift"))
            .where(F.col("drift").isNotNull()))


def attribute_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each path reached through maps alone is present, and present
    with a non-null value, per table."""
    items = scan.valid_snapshot_items(spark, root, canon=False, staged=True)
    per_table = items.groupBy("table_id").agg(F.count(F.lit(1)).alias("n_items"))
    n = F.col("n")
    fill = (nodes_of(items, "table_id")
            .where(n["xpath"].isNotNull())
            .groupBy("table_id", n["ppath"].alias("path"))
            .agg(F.count_if(n["first_path"]).alias("n_present"),
                 F.count_if(n["first_nn"]).alias("n_non_null")))
    return (fill.join(per_table, "table_id")
            .select("table_id", "path", "n_items", "n_present", "n_non_null",
                    (F.col("n_non_null") / F.col("n_items")).alias("fill_rate")))


def choice_examples(spark: SparkSession, root: str) -> DataFrame:
    """One example value for each non-null kind of each mixed-type path: the
    value in the item with the smallest line_id holding that kind there, the
    first in list order for list elements."""
    items = scan.valid_snapshot_items(spark, root, canon=False, staged=True)
    # Both the mixed paths and the counts come from the profile.
    prof = staging.stage(profile(items), "profile")
    choices = infer(prof).where("is_choice").select("table_id", "path")
    n = F.col("n")
    # The smallest line_id is found without the texts, so that no task sorts the values of its
    # items; there is one such line for each kind of each mixed path. A semi-join with the mixed
    # paths would move below the aggregation and sort the values after all.
    at = ["table_id", "path", "kind", "line_id"]
    held = (nodes_of(items, "table_id").where(n["first_kind"] & (n["kind"] != "null"))
            .select("table_id", n["ppath"].alias("path"), n["kind"].alias("kind"), "line_id",
                    n["pos"].alias("pos"), n["text"].alias("text")))
    lines = (held.groupBy("table_id", "path", "kind").agg(F.min("line_id").alias("line_id"))
             .join(choices, ["table_id", "path"]))
    first = held.join(F.broadcast(lines), at).groupBy(*at).agg(F.min(F.struct("pos", "text")).alias("ex"))
    return (first.join(prof.select("table_id", "path", "kind", "n_items"), ["table_id", "path", "kind"])
            .select("table_id", "path", "kind", "line_id",
                    F.col("ex.text").alias("example"), "n_items"))


def flatten_to_attribute_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every item unpivoted to one row per leaf: scalars, and empty maps and
    lists, with the path as spelled and list indices."""
    items = scan.valid_snapshot_items(spark, root, canon=False)
    n = F.col("n")
    leaf = (~n["kind"].isin("map", "list")) | (n["n_elem"] == 0)
    return (nodes_of(items, "table_id").where(leaf)
            .select("line_id", "table_id", n["fpath"].alias("path"),
                    n["kind"].alias("kind"), n["text"].alias("value")))


def top_level_nodes(items: DataFrame, *keys: str) -> DataFrame:
    return items.select(*keys, "line_id",
                        F.explode(F.filter("nodes", lambda x: x["depth"] == 1)).alias("n"))


def top_level_names(items: DataFrame, key: str = "table_id") -> DataFrame:
    """Distinct spellings (``key``, path, name) of top-level paths. Gathering or comparing texts can
    make Spark sort its input, which here is few rows, not the values of all items. Gather them with
    ``collect_list``: Spark leaves out the ``distinct`` before ``collect_set`` and ``min``."""
    n = F.col("n")
    return top_level_nodes(items, key).select(key, n["ppath"].alias("path"), n["name"].alias("name")).distinct()


def filter_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which top-level attribute names each table keeps under the strict and
    the identifier name policies, and how many items hold each."""
    items = scan.valid_snapshot_items(spark, root, canon=False)
    n = F.col("n")
    return (top_level_nodes(items, "table_id")
            .groupBy("table_id", n["name"].alias("name"))
            .agg(F.count(F.lit(1)).alias("n_items"))
            .select("table_id", "name",
                    names.passes(F.col("name"), "strict").alias("kept_strict"),
                    names.passes(F.col("name"), "identifier").alias("kept_identifier"),
                    "n_items"))


def dedupe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Top-level names that differ only by case: their spellings, the one the
    ``first`` rule keeps, and how many values that rule loses compared with
    taking the first non-null spelling."""
    items = scan.valid_snapshot_items(spark, root, canon=False, staged=True)
    groups = (top_level_names(items)
              .groupBy("table_id", F.lower("name").alias("name_lower"))
              .agg(F.array_sort(F.collect_list("name")).alias("spellings"))
              .where(F.size("spellings") >= 2))
    top = F.filter("nodes", lambda x: x["depth"] == 1)
    per_item = (items.select("table_id", F.explode(F.transform(
        F.array_distinct(F.transform(top, lambda x: F.lower(x["name"]))),
        lambda low: F.struct(low.alias("name_lower"), F.array_sort(F.transform(
            F.filter(top, lambda x: (F.lower(x["name"]) == low) & (x["kind"] != "null")),
            lambda x: x["name"])).alias("nn")))).alias("e"))
        .groupBy("table_id", F.col("e.name_lower").alias("name_lower"), F.col("e.nn").alias("nn"))
        .agg(F.count(F.lit(1)).alias("n")))
    first = F.element_at("spellings", 1)
    return (per_item.join(groups, ["table_id", "name_lower"])
            .groupBy("table_id", "name_lower", "spellings")
            .agg(F.sum(F.when(F.size("nn") >= 2, F.col("n")).otherwise(0)).alias("n_items_both"),
                 F.sum(F.when((F.size("nn") >= 1) & ~F.array_contains("nn", first), F.col("n"))
                       .otherwise(0)).alias("n_lost_first"))
            .select("table_id", "name_lower", "spellings", first.alias("first_spelling"),
                    F.col("n_items_both").cast("long"), F.col("n_lost_first").cast("long")))


def item_shape_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items grouped by their set of top-level names (lower-cased, sorted),
    with each shape's share of the table."""
    items = scan.valid_snapshot_items(spark, root, canon=False)
    shape = F.array_join(F.array_sort(F.array_distinct(F.transform(
        F.filter("nodes", lambda x: x["depth"] == 1), lambda x: F.lower(x["name"])))), ",")
    counts = items.groupBy("table_id", shape.alias("shape")).agg(F.count(F.lit(1)).alias("n_items"))
    # Totals from the shape counts, joined back: a table with very many shapes
    # is not gathered into one task as a window over the table would.
    totals = counts.groupBy("table_id").agg(F.sum("n_items").alias("total"))
    return counts.join(totals, "table_id").select(
        "table_id", "shape", "n_items", (F.col("n_items") / F.col("total")).alias("share"))


def _top_scalar_values(items: DataFrame) -> DataFrame:
    n = F.col("n")
    return (top_level_nodes(items, "table_id")
            .select("table_id", "line_id", n["ppath"].alias("path"), n["kind"].alias("kind"),
                    n["text"].alias("text")))


def top_values_per_path(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent string values of each top-level path, ties
    broken by value in code-point order."""
    from itemlake.operators.topk import top_k_per_group
    items = scan.valid_snapshot_items(spark, root, canon=False)
    # An item counts once per (path, value): spellings of one path can repeat
    # a value, so keep distinct (path, value) pairs within the item first.
    top = F.filter("nodes", lambda x: (x["depth"] == 1) & (x["kind"] == "string"))
    pairs = items.select("table_id", F.explode(F.array_distinct(F.transform(
        top, lambda x: F.struct(x["ppath"].alias("path"), x["text"].alias("value"))))).alias("e"))
    counts = (pairs.groupBy("table_id", F.col("e.path").alias("path"), F.col("e.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("n_items")))
    ranked = top_k_per_group(counts, ["table_id", "path"],
                             [F.col("n_items").desc(), F.col("value").asc()], k)
    return ranked.select("table_id", "path", "rank", "value", "n_items")


def distinct_values_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of each top-level path per table (strings,
    numbers and booleans; a value is its kind and text), by HyperLogLog++."""
    items = scan.valid_snapshot_items(spark, root, canon=False)
    v = _top_scalar_values(items).where(F.col("kind").isin("string", "number", "boolean"))
    return (v.groupBy("table_id", "path")
            .agg(F.approx_count_distinct(F.concat_ws(":", "kind", "text"), rsd)
                 .cast("double").alias("approx_distinct")))


def numeric_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Count, median and tail quantiles of the numbers of each top-level path,
    by Spark's mergeable quantile summaries (rank error 1/accuracy)."""
    items = scan.valid_snapshot_items(spark, root, canon=False)
    v = (_top_scalar_values(items).where(F.col("kind") == "number")
         .select("table_id", "path", F.col("text").cast("double").alias("x")))
    q = F.percentile_approx("x", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (v.groupBy("table_id", "path").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("table_id", "path", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def sampled_profile(spark: SparkSession, root: str, fraction: float = 0.1,
                    seed: int = 17) -> DataFrame:
    """A first look at large tables: the attribute profile of a Bernoulli
    sample of each snapshot's valid items, with counts scaled back up.

    Sampling happens before parsing, so only the sampled lines are parsed.
    """
    tags = store.tag_table(spark, root)
    lines = store.lines_of(spark, root, store.snapshot_exports(spark, root))
    sample = (lines.select("line_id", "table_id", "encoding", "line")
              .sample(withReplacement=False, fraction=fraction, seed=seed))
    items = (store.parse_text(sample, tags, canon=False, keep_text=False)
             .where(F.col("status") == "ok"))
    p = profile(items)
    return p.select("table_id", "path", "kind",
                    F.col("n_items").alias("n_sampled"),
                    F.round(F.col("n_items") / F.lit(fraction)).cast("long").alias("est_items"),
                    "n_spellings", "max_int_digits", "max_scale",
                    F.lit(fraction).alias("fraction"))
