"""Chunked per-key next-row and running-maximum helpers against plain Python."""

import random

from pyspark.sql import functions as F

from itemlake.operators import ordered


def rows(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holds most rows; NULL sort keys must match each other.
        key = ("hot", None) if rnd.random() < 0.6 else (f"k{rnd.randint(0, 20)}", rnd.choice([None, "s"]))
        out.append((1, key[0], key[1], i * 7 + rnd.randint(0, 3), rnd.randint(0, 50), rnd.randint(0, 10 ** 6)))
    return out


SCHEMA = "table_id long, pk string, sk string, seq long, arrived long, v long"


def test_with_next_matches_sorting(spark):
    data = rows(1)
    df = spark.createDataFrame(data, SCHEMA)
    got = {r["seq"]: (r["next_order"], r["next_v"]) for r in
           ordered.with_next(df, ["table_id", "pk", "sk"], F.col("seq"), ["v"], chunks=5).collect()}
    want = {}
    by_key = {}
    for r in data:
        by_key.setdefault(r[:3], []).append(r)
    for rs in by_key.values():
        rs.sort(key=lambda r: r[3])
        for a, b in zip(rs, rs[1:] + [None]):
            want[a[3]] = (b[3], b[5]) if b else (None, None)
    assert got == want


def test_max_before_matches_scan(spark):
    data = rows(2)
    df = spark.createDataFrame(data, SCHEMA)
    got = {r["seq"]: r["m"] for r in
           ordered.with_max_before(df, ["table_id", "pk", "sk"], F.col("arrived"), "seq", "m",
                                   chunks=7).collect()}
    want = {}
    for r in data:
        earlier = [o[3] for o in data if o[:3] == r[:3] and o[4] < r[4]]
        want[r[3]] = max(earlier) if earlier else None
    assert got == want
