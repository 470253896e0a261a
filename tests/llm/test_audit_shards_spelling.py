"""Filter audit, sharding and spelling variants against plain versions, on small rows that hold odd cases."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from itemlake.llm import filter_audit, sharding, spelling


def failures_plainly(rows):
    """Per row, the letters of the filters that it fails."""
    out, first = [], {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text) is not None,
                  "E": i is not None and first.get(text, i) < i}
        out.append({f for f, fails in failed.items() if fails})
    return out


@pytest.fixture(scope="module")
def judged_rows():
    """(doc_id, text, lang): repeated texts and ids, nulls, and texts that fail some filters."""
    rng, rows = random.Random(1), []
    for i in range(150):
        words = [f"w{rng.randint(0, 900 if i % 3 else 40)}" + "X" * (4 * (i % 7 == 0)) for _ in range(rng.choice([40, 130]))]
        rows.append((i, " ".join(words) + " $" * (i % 5 == 0), ["en", "fr", None, ""][i % 4]))
    rows += [(200 + k, rows[k % 9][1], "en") for k in range(40)]
    return rows + [(300, None, "en"), (301, "", "fr"), (302, " é\x0b", "fr"), (None, rows[3][1], "en"), (None, None, None),
                   (5, rows[4][1], "fr"), (5, rows[5][1], "en"), (5, rows[5][1], "en")]


def test_filter_steps_equal_running_every_order(spark, judged_rows, scratch):
    docs = spark.createDataFrame([(*r, 1, 2) for r in judged_rows], "doc_id long, text string, lang string, n int, part int")
    labels = [(i, i % 2, int(i % 11 == 0)) for i in range(0, 240, 3)] + [(6, None, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    want, sums = {}, Counter()
    failed = failures_plainly(judged_rows)
    parts = defaultdict(list)
    for (i, _, lang), f in zip(judged_rows, failed):
        parts[lang or ""].append((i, f))
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, kept = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                failing = sum(name in f for _, f in rows)
                want[part, "".join(order), step] = (len(kept), len(gone), failing - len(gone), sum(f == {name} for _, f in rows),
                                                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
                sums[part, name] += len(gone)
                left = kept
    got = filter_audit.filter_steps(spark, scratch).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want and len(got) == len(want) == 3 * 600
    assert all(r.shapley == sums[r.part, r.filter_order[r.step - 1]] for r in got)


def test_every_order_passes_one_edge_at_each_step():
    edges = filter_audit.lattice(5)
    assert len(edges) == 80 and all(sum(n for s, _, n in edges if s.bit_count() == k) == 120 for k in range(5))


def test_audit_of_no_documents(spark, judged_rows):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.edge_counts(filter_audit.judged_documents(docs, labels), 5).count() == 0


def test_shards_are_full_and_gapless(spark):
    # Ids that repeat, rows without an id, and columns of the names that placing adds.
    rows = [(i, "x", 7, 7) for i in range(5000)] + [(1, "y", 7, 7)] * 30 + [(None, str(i), 7, 7) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, Slot int")
    placed = sharding.place(docs, 24, points=16)
    assert placed.columns == ["doc_id", "text", "shard", "slot"]
    got = placed.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and {len(s) for s in slots.values()} == {len(rows) // 24, len(rows) // 24 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.place(docs.limit(0)).count() == 0
    assert sorted((r.shard, r.slot) for r in sharding.place(docs.limit(3)).collect()) == [(0, 0), (1, 0), (2, 0)]


def test_few_rows_move_when_shards_or_rows_are_added(spark):
    docs = spark.range(30000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in sharding.place(docs, 24).collect()}
    more = {r.doc_id: r.shard for r in sharding.place(docs, 25).collect()}
    # The new shard's rows must move, one in 25, and few others do.
    assert 0.04 <= sum(before[i] != more[i] for i in before) / 30000 < 0.15
    fewer = {r.doc_id: r.shard for r in sharding.place(docs.where("doc_id % 100 != 0"), 24).collect()}
    assert sum(before[i] != s for i, s in fewer.items()) / 30000 < 0.05


def near_plainly(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcéÿÀ", k=rng.randint(5, 9))) for _ in range(150)] + ["letters", "aaaaaa", "aaaaaaa", "y" * 60]
    counts = Counter()
    for word in base:
        counts[word] = rng.choice([5, 6, 30, 200, 5000])
        for _ in range(3):
            i = rng.randrange(len(word))
            counts[rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abcé") + word[i + rng.randint(0, 1):]])] += rng.choice([3, 5, 20])
    counts |= {"letters": 5000, "letterss": 200, "lettersss": 5}
    want = {}
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if near_plainly(w, v))
        right = near[0] if near and -near[0][0] >= 5 * n else None
        want[w] = (n, right and right[1], right and -right[0], len(near))
    got = spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:5] for r in got} == want and sum(r.form is not None for r in got) > 40
    for r in got:
        root = r.word
        while want[root][1]:
            root = want[root][1]
        assert r.root == root
    assert {r.word: r.root for r in got}["lettersss"] == "letters"


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße ÉCLAIR éclair eclaire", "STRAßE, straße-straße\nStraßen", None, "", "Éclair " * 5, "short " * 9, "x" * 3000 + " Straße", "łłłłłłł" * 6]
    docs = spark.createDataFrame([(t, 1, "z") for t in texts], "text string, n int, word string")
    assert {tuple(r) for r in spelling.vocabulary(docs).collect()} == {("straße", 5), ("Éclair", 6)}
    assert spelling.document_variants(docs.limit(0)).count() == 0


def test_crowded_filters_change_nothing(spark, monkeypatch):
    rng = random.Random(3)
    words = spark.createDataFrame([("".join(rng.choices("abcd", k=6)), n) for n in range(400)], "word string, n long").dropDuplicates(["word"])
    want = sorted(map(tuple, spelling.variants(words.orderBy("word").coalesce(1)).collect()), key=str)
    monkeypatch.setattr(spelling, "FILTER_BYTES", 64)
    assert sorted(map(tuple, spelling.variants(words.orderBy("word").coalesce(1)).collect()), key=str) == want
    assert words.where(F.length("word") != 6).count() == 0
