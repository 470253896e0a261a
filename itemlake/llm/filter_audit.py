"""What each of several filters removes, in every order in which they could run.

A document meets a filter only if no earlier one removed it, so what a filter seems to
remove depends on its place. All orders are paths through the lattice of filter sets: a
step leads from the set of filters that have run to that set and one more. What a step
removes depends on the two sets alone, so it is counted once per edge, not per order. The
orders through an edge are the paths that reach its start times those that leave its end;
weighted by them, the removals of a filter's edges add up to its share over all orders,
its Shapley value."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemlake.sources import staging

SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "[#$%&*|]"
LEAST_WORDS = 100


def lattice(n: int) -> list[tuple[int, int, int]]:
    """The edges of the lattice of sets of ``n`` filters: the filters before (a bit each), the
    filter that the edge adds, and how many of all orders pass the edge."""
    full = (1 << n) - 1
    edges = [(s, f) for s in range(full) for f in range(n) if not s >> f & 1]
    reach, leave = {0: 1}, {full: 1}
    # Sets come in numerical order, so every part of a set comes before it.
    for s, f in edges:
        reach[s | 1 << f] = reach.get(s | 1 << f, 0) + reach[s]
    for s, f in reversed(edges):
        leave[s] = leave.get(s, 0) + leave[s | 1 << f]
    return [(s, f, reach[s] * leave[s | 1 << f]) for s, f in edges]


def failed_set(failures: dict[str, Column]) -> Column:
    """The filters that a document fails, a bit each in the order given. A null counts as passed."""
    return sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures.values())), F.lit(0))


def edge_counts(judged: DataFrame, n_filters: int, marks: tuple[str, ...] = ()) -> DataFrame:
    """What every filter does after every set of others, per ``part`` of the documents.

    ``judged`` has ``part``, ``failed`` (see ``failed_set``), ``n``, the number of documents alike in
    this, and boolean columns ``marks`` whose documents are counted among the removed ones. Columns of
    the result: part, before (a bit per filter), filter (its number from 0), orders (that pass this
    edge), kept, removed, redundant (failing, but removed before), unique_fails (failing nothing else)
    and ``<mark>_lost``. An empty table gives an empty result."""
    # From here on there is a row per part and set of failed filters.
    patterns = judged.groupBy("part", "failed").agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col(m), F.col("n")).otherwise(0)).alias(m)
                                                                           for m in marks))
    edges = judged.sparkSession.createDataFrame(lattice(n_filters), "before int, filter int, orders long")
    sets = F.explode(F.sequence(F.lit(0), F.lit((1 << n_filters) - 1))).alias("before")
    met = patterns.select("*", sets).join(F.broadcast(edges), "before")
    there = F.col("failed").bitwiseAND(F.col("before")) == 0
    own = F.expr("shiftleft(1, filter)")
    fails = F.col("failed").bitwiseAND(own) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    return met.groupBy("part", "before", "filter", "orders").agg(
        total(there & ~fails).alias("kept"), total(there & fails).alias("removed"), total(~there & fails).alias("redundant"),
        total(F.col("failed") == own).alias("unique_fails"), *(total(there & fails, m).alias(f"{m}_lost") for m in marks))


def shapley(edges: DataFrame) -> DataFrame:
    """Per part and filter, what the filter removes, summed over all orders: ``shapley``."""
    return edges.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))


def steps(edges: DataFrame, filters: list[str]) -> DataFrame:
    """The edges as steps of every order, with ``filter_order`` (filter names) and ``step`` (from 1).
    With n filters there are n! orders, so this is for a handful of them."""
    taken = [([filters[f] for f in order], k + 1, sum(1 << f for f in order[:k]), order[k])
             for order in permutations(range(len(filters))) for k in range(len(filters))]
    orders = edges.sparkSession.createDataFrame(taken, "filter_order array<string>, step int, before int, filter int")
    return edges.join(F.broadcast(orders), ["before", "filter"])


def text_failures(text: Column) -> dict[str, Column]:
    """Failures that the text alone decides: few words, many repeated words, many capitals, and
    symbols that prose rarely has."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {"short": F.size(words) < LEAST_WORDS,
            "repetitive": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "capitals": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
            "symbols": text.rlike(SYMBOLS)}


FILTERS = ["short", "repetitive", "capitals", "symbols", "copy"]
COPY = 1 << FILTERS.index("copy")


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of FILTERS the documents fail, as ``edge_counts`` takes it, with the language as
    ``part`` and the marks ``good`` (labelled quality 1) and ``toxic`` (labelled toxic 1).

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic. A null text is an
    empty one, a null language the part ''. A document fails ``copy`` if a smaller id has the same
    text; one without an id neither fails it nor makes others fail. Of several labels of an id, any
    counts. Other columns don't matter."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
                       failed_set(text_failures(text)).alias("failed"))
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    alike = ["part", "failed", "good", "toxic"]
    each = (rows.join(marks, "doc_id", "left").withColumns({m: F.coalesce(m, F.lit(False)) for m in ("good", "toxic")})
            .groupBy("digest", *alike, "doc_id").agg(F.count(F.lit(1)).alias("n")))
    # However many copies a text has, few rows of it are left: one for each way to be alike.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first")
    groups = each.groupBy("digest", *alike).agg(F.sum("n").alias("n"), first, F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))).alias("no_id"))
    first_id = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.coalesce("no_id", F.lit(0)) + F.when(F.col("first.doc_id") == first_id, F.col("first.n")).otherwise(0)
    split = F.array(F.struct(F.col("failed").alias("failed"), F.col("originals").alias("n")),
                    F.struct(F.col("failed").bitwiseOR(F.lit(COPY)).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))
    return (groups.withColumn("originals", originals)
            .select("part", "good", "toxic", F.inline(split)).where("n > 0"))


def filter_steps(spark: SparkSession, root: str) -> DataFrame:
    """What each filter removes from the documents of each language at each place in every order,
    and its Shapley value: one row per language, order (letters A to E in the order of FILTERS) and step."""
    table = "{}/{}.parquet".format
    judged = judged_documents(spark.read.parquet(table(root, "documents")), spark.read.parquet(table(root, "labels")))
    edges = staging.stage(edge_counts(judged, len(FILTERS), ("good", "toxic")), "edges")
    letters = [chr(ord("A") + k) for k in range(len(FILTERS))]
    return steps(edges, letters).join(F.broadcast(shapley(edges)), ["part", "filter"]).select(
        "part", F.array_join("filter_order", "").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails",
        "good_lost", "toxic_lost", "shapley")
