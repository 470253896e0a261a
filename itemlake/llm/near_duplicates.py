"""Near-duplicate documents by weighted MinHash of word shingles.

A document is a weighted set: its five-word shingles and how often each occurs.
Darts are thrown at the region an element covers (one unit cell per occurrence, by
rank): where they land depends only on the shingle's hash, so equal regions of two
documents hold equal darts. Each dart belongs to one coordinate of the signature,
which keeps its earliest; two signatures agree in a coordinate with a chance equal
to the weighted Jaccard similarity. Low ranks are thrown first and a document stops
when every coordinate has a dart, so the work follows the size of the signature and
of the text, not their product.

Documents that agree in a whole band of coordinates meet in a bucket. There, full
signatures are compared, and those that could be near form groups. The signatures only
estimate a similarity, so within a group links are decided by the exact one, from the
shingles of the texts. Only a spanning set of links leaves a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.functions import components
from itemlake.llm import members, textbytes
from itemlake.sources import staging

WORDS = 5
SIMILARITY = 0.8
# 256 coordinates estimate a similarity of 0.8 with a standard error of 0.025. The first
# BANDS * ROWS of them form bands: a pair at 0.8 shares one with a chance of 0.998.
COORDINATES = 256
# Pairs estimated at up to this much less than the wanted similarity, four standard errors, are compared exactly.
MARGIN = 0.1
BANDS, ROWS = 20, 6
# Ranks below 2^FIRST_RANK are thrown at once, then each range twice as long as all before.
FIRST_RANK = -8
# Rows of a bucket or group that one task compares with as many others, and the bytes of their texts.
TILE, TILE_BYTES = 1024, 8 << 20
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingles(data: np.ndarray, offsets: np.ndarray, powers: textbytes.Powers) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of WORDS words; a shorter text is one run. Words are
    separated by ASCII white space."""
    n = len(offsets) - 1
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = SPACES[data]
    begins = ~gap[:-1]
    begins[1:] &= gap[:-2]
    edge = offsets[:-1][np.diff(offsets) > 0]
    begins[edge] = ~gap[edge]
    ends = ~gap[:-1]
    ends[:-1] &= gap[1:-1]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = ~gap[offsets[1:][np.diff(offsets) > 0] - 1]
    starts = np.flatnonzero(begins)
    words = textbytes.span_hashes(data, starts, np.flatnonzero(ends) + 1, powers)
    text = np.searchsorted(offsets, starts, side="right") - 1
    count = np.bincount(text, minlength=n)
    first = np.cumsum(count) - count
    runs = np.where(count > 0, np.maximum(count - WORDS + 1, 1), 0)
    of = np.repeat(np.arange(n), runs)
    at = np.arange(len(of)) - np.repeat(np.cumsum(runs) - runs, runs) + first[of]
    h = np.zeros(len(of), np.uint64)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    for k in range(WORDS):
        inside = k < count[of]
        h = textbytes.mix(h + np.where(inside, padded[at + k], np.uint64(k + 1)))
    return of, h


def cells(of: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weighted sets given as one (text, hash) per occurrence as plain sets, by text:
    the c-th occurrence of an element covers its c-th cell."""
    order = np.lexsort((h, of))
    of, h = of[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (of[1:] != of[:-1])
    place = np.arange(len(h))
    return of, textbytes.mix(h ^ textbytes.mix((place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)))


def signatures(of: np.ndarray, h: np.ndarray, n: int, size: int = COORDINATES) -> np.ndarray:
    """DartMinHash signatures (n texts x size) of weighted sets given as one
    (text, hash) per occurrence. Texts without any have zeros."""
    of, cell = cells(of, h)
    sig = np.zeros((n, size), np.uint64)
    open_ = np.bincount(of, minlength=n) > 0
    rank = FIRST_RANK
    while len(cell):
        low, length = (0.0, 2.0 ** rank) if rank == FIRST_RANK else (2.0 ** (rank - 1), 2.0 ** (rank - 1))
        seed = textbytes.mix(cell + np.uint64((rank + 64) * 0x9E3779B97F4A7C15 % 2 ** 64))
        cdf = poisson_cdf(length)
        u = (seed >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
        hit = np.flatnonzero(u > cdf[0])
        darts = np.searchsorted(cdf, u[hit])
        who = np.repeat(hit, darts)
        nth = np.arange(len(who)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = textbytes.mix(seed[who] + textbytes.mix(nth.astype(np.uint64) + np.uint64(1)))
        text, coordinate = of[who], (dart % np.uint64(size)).astype(np.int64)
        free = sig[text, coordinate] == 0
        text, coordinate, dart = text[free], coordinate[free], dart[free]
        # The earliest of this range: the smallest upper bits, as every dart here has the same chance.
        first = np.lexsort((dart, coordinate, text))[::-1]
        sig[text[first], coordinate[first]] = dart[first] | np.uint64(1)
        open_ &= (sig == 0).any(axis=1)
        left = open_[of]
        of, cell = of[left], cell[left]
        rank += 1
    return sig


def poisson_cdf(mean: float) -> np.ndarray:
    """P(X <= k) for k from 0 until it is 1 in double precision."""
    k = np.arange(1, int(mean + 12 * mean ** 0.5 + 30))
    logs = np.concatenate([[-mean], -mean + np.cumsum(np.log(mean / k))])
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


def _signature_rows(batches):
    """(id, a, b, buckets, sketch) of each text with a word: its digest as given, the bands' hashes, and
    the low byte of every coordinate."""
    powers = textbytes.Powers()
    for batch in batches:
        given = [batch.column(name) for name in ("id", "a", "b")]
        for first, end, data, offsets in textbytes.blocks(batch.column("text")):
            of, h = shingles(data, offsets, powers)
            sig = signatures(of, h, end - first)
            some = np.flatnonzero(sig.any(axis=1))
            band = np.zeros((end - first, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                band = textbytes.mix(band + sig[:, k:BANDS * ROWS:ROWS])
            sketch = ((sig >> np.uint64(8)) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                *(c.slice(first, end - first).take(pa.array(some)) for c in given),
                pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS),
                                         pa.array(band[some].reshape(-1).view(np.int64))),
                pa.array([x.tobytes() for x in sketch[some]], pa.binary())], names=["id", "a", "b", "buckets", "sketch"])


def sketch_distances(sketches: np.ndarray) -> Callable[[int], np.ndarray]:
    """From a row to all rows: the share of coordinates in which their sketches differ."""
    return lambda i: np.count_nonzero(sketches != sketches[i], axis=1) / sketches.shape[1]


def exact_distances(texts: pa.Array) -> Callable[[int], np.ndarray]:
    """From a text to all texts, each with a word: 1 less their weighted Jaccard similarity."""
    powers, of, cell = textbytes.Powers(), [], []
    for first, end, data, offsets in textbytes.blocks(texts):
        text, covered = cells(*shingles(data, offsets, powers))
        of.append(text + first)
        cell.append(covered)
    size = np.bincount(np.concatenate(of), minlength=len(texts))
    starts = np.cumsum(size) - size
    different, cell = np.unique(np.concatenate(cell), return_inverse=True)
    own = np.zeros(len(different), bool)

    def away(i: int) -> np.ndarray:
        mine = cell[starts[i]:starts[i] + size[i]]
        own[mine] = True
        both = np.add.reduceat(own[cell], starts, dtype=np.int64)
        own[mine] = False
        return 1 - both / (size + size[i] - both)

    return away


def linked(n: int, distances: Callable[[int], np.ndarray], most: float) -> np.ndarray:
    """A spanning set of links (pairs of row numbers) of the graph that joins those of
    ``n`` rows that are at most ``most`` apart; ``distances`` gives those of a row to all.

    Rows are dealt to leaders; each leader is compared with all rows. As the
    distance obeys the triangle inequality, members of two groups that aren't joined
    yet can only be near if each is within twice ``most`` of the other's leader."""
    joined = np.arange(n)
    leader = np.full(n, -1)
    links, away = [], {}
    for i in range(n):
        if leader[i] >= 0:
            continue
        away[i] = distances(i)
        near = np.flatnonzero(away[i] <= most)
        for c in np.unique(joined[near]):
            if c != joined[i]:
                links.append((i, near[joined[near] == c][0]))
                joined[joined == c] = joined[i]
        near = near[leader[near] < 0]
        leader[near] = i
    groups = {i: np.flatnonzero(leader == i) for i in away}
    large = [i for i, rows in groups.items() if len(rows) > 1]
    # Sums of distances are rounded.
    twice, thrice = 2 * most + 1e-9, 3 * most + 1e-9
    for k, i in enumerate(large):
        for j in large[k + 1:]:
            if joined[i] == joined[j] or away[i][j] > thrice:
                continue
            a, b = groups[i][away[j][groups[i]] <= twice], groups[j][away[i][groups[j]] <= twice]
            if not len(b):
                continue
            for x in a:
                near = b[distances(x)[b] <= most]
                if len(near):
                    links.append((x, near[0]))
                    joined[joined == joined[j]] = joined[i]
                    break
    return np.array(links, np.int64).reshape(-1, 2)


def _bucket_links(similarity: float):
    """Links of the rows of a tile whose sketches agree in the share ``similarity``."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)[order]
        pairs = ids[order][linked(len(ids), sketch_distances(sketches), 1 - similarity)]
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return run


def _group_links(similarity: float):
    """Links of the rows of a tile whose texts have at least the exact ``similarity``."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        texts = pa.concat_arrays(table.column("text").cast(pa.large_string()).chunks)
        pairs = table.column("id").to_numpy()[linked(len(texts), exact_distances(texts), 1 - similarity)]
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return run


def _tiles(parts: Column) -> Column:
    """The tiles of a row whose bucket or group is cut into so many parts: every pair of
    parts is a task of its own."""
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    return F.transform(F.sequence(F.lit(0), parts - 1),
                       lambda other: F.struct(F.least(part, other).alias("a"), F.greatest(part, other).alias("b")))


def _with_first(rows: DataFrame, copied: DataFrame) -> DataFrame:
    """``rows`` with the smallest id of their digest (a, b) as ``first``, null if no other row has it.

    Digests of more than a thousandth of all copies, at most a thousand, are sent to the rows; these
    rows are then dealt by id, so no task gets all copies of a text."""
    most = copied.agg(F.sum("n")).first()[0] or 0
    hot = copied.where(F.col("n") * 1000 > most).select("a", "b", F.col("first").alias("hot"))
    key = F.when(F.col("hot").isNull(), F.col("a")).otherwise(F.xxhash64("id"))
    return (rows.join(F.broadcast(hot), ["a", "b"], "left").withColumn("a", key)
            .join(copied.select("a", "b", "first"), ["a", "b"], "left").withColumn("first", F.coalesce("hot", "first")))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id") -> DataFrame:
    """Classes of near duplicates as ``(id_col, class_id)``: one row per id, classes
    being connected by links of at least ``similarity`` and named by their smallest id.

    ``docs`` has a whole number id and ``text``. Equal texts are always linked. Texts
    that are null or hold no word link with nothing. Rows that repeat an id are one
    document with several texts. Rows with a null id are left out; an empty table gives
    an empty result."""
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), "text")
    worded = docs.where(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    # Equal texts first: one of each goes on, however many there are. Only digests and signatures are shuffled.
    worded = worded.select("id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), "text")
    copied = staging.stage(worded.groupBy("a", "b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "copied")
    signed = worded.mapInArrow(_signature_rows, "id long, a long, b long, buckets array<long>, sketch binary")
    signed = staging.stage(_with_first(signed, copied).select("id", "first", "buckets", "sketch"), "signatures")
    copies = signed.where("id != first").select(F.col("id").alias("src"), F.col("first").alias("dst")).distinct()
    signed = signed.where("first IS NULL OR id = first")
    rows = signed.select("id", F.explode("buckets").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = rows.join(shared, "bucket").join(signed.select("id", "sketch"), "id")
    maybe = (met.select("id", "sketch", "bucket", F.explode(_tiles(F.ceil(F.col("n") / TILE).cast("int"))).alias("tile"))
             .groupBy("bucket", "tile").applyInArrow(_bucket_links(similarity - MARGIN), "src long, dst long"))
    groups = components.connected_components(maybe.where("src != dst")).withColumnRenamed("v", "id")
    # Other texts stay where they are.
    in_group = members.may_hold(groups.select("id"))
    texts = staging.stage(worded.where(in_group(F.col("id"))).select("id", "text").join(groups, "id"), "members")
    sizes = texts.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / TILE), F.ceil(F.sum(F.octet_length("text")) / TILE_BYTES)).cast("int").alias("parts"))
    found = (texts.join(sizes, "component").select("id", "text", "component", F.explode(_tiles(F.col("parts"))).alias("tile"))
             .groupBy("component", "tile").applyInArrow(_group_links(similarity), "src long, dst long"))
    classes = components.connected_components(found.unionByName(copies))
    return (docs.select("id").distinct().join(classes.withColumnRenamed("v", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("class_id")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id, and whether the
    document is the one of its class to keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_classes(docs).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id.
    Rows with a null id stay; of rows that repeat an id one stays."""
    others = near_duplicate_classes(docs, id_col=id_col).where(F.col(id_col) != F.col("class_id"))
    kept = docs.join(others.select(id_col), id_col, "left_anti").select(*docs.columns)
    named = kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    return named.unionByName(kept.where(F.col(id_col).isNull()))
