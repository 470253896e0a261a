"""Mixing sources to target weights.

Documents are leaves of a tree of labels (domain, language, source). A token budget is
handed down from the root by the nodes' weights. A node can't take more than its
documents give in a number of epochs; what it leaves goes to its siblings by their
weights, and to other branches only when the siblings are full too. Each leaf then takes
whole epochs, and of the last one the first documents of a seeded order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemlake.sources import staging

LEVELS = ["domain", "lang", "source"]
# Weights of nodes by path; others weigh 1. Sources of one digit are the open web here.
WEIGHTS = {"web": 0.6, "curated": 0.4, "web/en": 3.0, "curated/en": 2.0}
SHARE, EPOCHS, SEED = 1.0, 4, 17
# Documents of a leaf's order that one task sorts.
BUCKET = 20_000


def tokens(text: Column) -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _labels(levels: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"__{i}") for i, c in enumerate(levels)]


def _identity(docs: DataFrame) -> Column:
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def _turn(identity: Column, epoch: Column, seed: int) -> Column:
    """Place of a document in the order of an epoch, uniform over all whole numbers."""
    return F.xxhash64(identity, epoch, F.lit(seed))


def budgets(leaves: DataFrame, depth: int, weights: dict[str, float], total: float, epochs: int) -> DataFrame:
    """Adds ``budget`` to ``leaves`` (label columns ``__0`` .. and ``tokens``, one row
    each): the tokens each leaf gives, of ``total`` in all or as many as there are."""
    names = [f"__{i}" for i in range(depth)]
    given = F.create_map(*(x for path, w in weights.items() for x in (F.lit(path), F.lit(float(w))))) if weights else None

    def weight(path: list[str]) -> Column:
        return F.coalesce(given[F.concat_ws("/", *path)], F.lit(1.0)) if given is not None else F.lit(1.0)

    # What a weight of 0 shuts out, at any level, is no capacity of the nodes above it.
    open_leaves, out = leaves, None
    for level in range(1, depth + 1):
        open_leaves = open_leaves.where(weight(names[:level]) > 0)
    for level in range(1, depth + 1):
        path = names[:level]
        nodes = open_leaves.groupBy(*path).agg((F.sum("tokens") * epochs).cast("double").alias("most"))
        nodes = nodes.withColumn("weight", weight(path)).where("most > 0")
        nodes = (nodes.withColumn("budget", F.lit(float(total))) if out is None else nodes.join(out, path[:-1]))
        # Nodes by how soon they are full. The level that shares out the budget is the highest of
        # those that each node would set if all before it were full and the rest were not.
        family = Window.partitionBy(*path[:-1]) if level > 1 else Window.partitionBy(F.lit(0))
        before = family.orderBy(F.col("most") / F.col("weight"), path[-1]).rowsBetween(Window.unboundedPreceding, -1)
        full, used = F.coalesce(F.sum("most").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        nodes = nodes.withColumn("line", (F.col("budget") - full) / (F.sum("weight").over(family) - used))
        out = nodes.select(*path, F.least("most", F.col("weight") * F.max("line").over(family)).alias("budget"))
    return leaves.join(out, names, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def mix(docs: DataFrame, levels: list[str], weights: dict[str, float], share: float = SHARE,
        epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Draws documents (``doc_id``, ``text``, label columns ``levels``) so that the tokens
    follow ``weights``, in all ``share`` of those there are. Returns the rows of ``docs``
    with their ``epoch``, from 0; a document comes once for each epoch that has it, at most
    ``epochs`` times. A leaf exceeds its budget by less than its last document. Null labels
    form a leaf of their own; texts without words are never drawn; equal rows go together.
    A column ``epoch`` of ``docs`` is replaced."""
    docs = docs.select(*(c for c in docs.columns if c != "epoch"))
    names = [f"__{i}" for i in range(len(levels))]
    counted = staging.stage(docs.select(*_labels(levels), _identity(docs).alias("identity"),
                                        tokens(F.col("text")).alias("tokens")).where("tokens > 0"), "tokens")
    leaves = staging.stage(counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = budgets(leaves, len(levels), weights, total * share, epochs)
    plan = staging.stage(plan.select(
        *names, F.floor(F.col("budget") / F.col("tokens")).alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("rest"), F.ceil(F.col("docs") / BUCKET).alias("buckets")), "plan")
    # Where the last epoch ends: first the bucket of the order, then the document in it.
    order = _turn(F.col("identity"), F.col("whole"), seed)
    placed = (counted.join(plan.where("rest > 0"), names).withColumn("turn", order)
              .withColumn("bucket", F.floor((F.col("turn") / 2.0 ** 64 + 0.5) * F.col("buckets"))))
    sums = placed.groupBy(*names, "bucket", "rest").agg(F.sum("tokens").alias("inside"))
    upto = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Staged: otherwise the join below would reuse its partitioning by leaf, a large leaf in one task.
    last = staging.stage(sums.withColumn("before", F.coalesce(F.sum("inside").over(upto), F.lit(0)))
                         .where("before < rest AND before + inside >= rest").select(*names, "bucket", "before"), "last")
    inside = Window.partitionBy(*names).orderBy("turn", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.join(last, [*names, "bucket"])
            .withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .where("start < rest").groupBy(*names).agg(F.max("turn").alias("end")))
    plan = staging.stage(plan.join(ends, names, "left").select(*names, "whole", "end"), "ends")
    drawn = docs.select("*", *_labels(levels)).where(tokens(F.col("text")) > 0).join(plan, names)
    part = F.coalesce(_turn(_identity(docs), F.col("whole"), seed) <= F.col("end"), F.lit(False)).cast("long")
    times = F.col("whole") + part
    return (drawn.where(times > 0).select(*docs.columns, F.explode(F.sequence(F.lit(0).cast("long"), times - 1)).alias("epoch")))


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds the domain of each document's source."""
    web = F.coalesce(F.col("source").rlike("^[a-z]+[0-9]$"), F.lit(False))
    return docs.withColumn("domain", F.when(web, "web").otherwise("curated"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all documents: doc_id, epoch, domain, lang, source, n_tokens."""
    docs = with_domain(spark.read.parquet(f"{root}/documents.parquet"))
    return mix(docs, LEVELS, WEIGHTS).select("doc_id", "epoch", *LEVELS, tokens(F.col("text")).alias("n_tokens"))
