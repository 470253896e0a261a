"""Grouping spelling variants under the form that most texts use.

Two words are near if one edit of one letter turns one into the other. To find such
pairs, every word's edits are made and looked up: first in Bloom filters of the vocabulary,
one for each word length, which every task holds; only edits that a filter knows are joined
with the vocabulary, which removes the filters' errors. A filter has at most a set number of
bytes, so with a larger vocabulary more edits are joined, but the result stays the same."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.llm import textbytes
from itemlake.sources import staging

# Letters of Western European languages; a word is a run of them.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH, LEAST_COUNT = 6, 5
# A near word is taken as the right form if it is so many times as frequent.
RATIO = 5
# Words that a task counts before it passes them on.
WORDS_HELD = 1 << 19
# All filters together: bits for each word, as far as the bytes allow. Longer words than the longest share a filter.
BITS, FILTER_BYTES, LONGEST = 32, 64 << 20, 40
# 64-bit blocks of a filter that one task fills.
SLICE = 1 << 15
WORDS_AT_ONCE = 1024


def _counted(batches):
    """(word, n) of the texts' words; A to Z count as lower case."""
    run, seen = re.compile(f"[{LETTERS}]+"), Counter()

    def rows():
        kept = [w for w in seen if len(w) >= LEAST_LENGTH]
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([seen[w] for w in kept], pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            # Bytes have only ASCII letters lower-cased.
            seen.update(run.findall((text.as_py() or "").encode().lower().decode()))
            if len(seen) > WORDS_HELD:
                yield rows()
                seen.clear()
    yield rows()


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The words of at least LEAST_LENGTH letters that occur at least LEAST_COUNT times in all
    texts, as ``(word, n)``. Null texts have none."""
    return (docs.select(F.col(text_col)).mapInArrow(_counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


class Filters:
    """Blocked Bloom filters of words by length. A word has five bits in one 64-bit block, both chosen
    by its hash, the sum of its letters times powers of a base: an edit changes one term."""

    def __init__(self, words: dict[int, int]):
        """Empty filters for so many ``words`` of each length."""
        room = {length: max(1, n * BITS // 64) for length, n in words.items()}
        scale = max(1.0, 8 * sum(room.values()) / FILTER_BYTES)
        self.blocks = {length: np.zeros(max(1, int(n / scale)), np.uint64) for length, n in room.items()}

    @staticmethod
    def places(h: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and its bits there."""
        h = textbytes.mix(h)
        bits = np.zeros(len(h), np.uint64)
        for k in range(5):
            bits |= np.uint64(1) << (h >> np.uint64(6 * k) & np.uint64(63))
        # The upper half of the hash, scaled to the number of blocks.
        return ((h >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits

    def know(self, length: int, h: np.ndarray) -> np.ndarray:
        """Whether words of ``length`` with the hashes ``h`` may be in the vocabulary."""
        held = self.blocks.get(min(length, LONGEST))
        if held is None:
            return np.zeros(len(h), bool)
        block, bits = self.places(h, len(held))
        return held[block] & bits == bits


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words of equal length as (words x letters) numbers, and the powers by which they are hashed."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)
    return codes, np.cumprod(np.array([1] + [textbytes.BASE] * (codes.shape[1] - 1), np.uint64))


def by_length(words: list[str]) -> dict[int, list[int]]:
    """Row numbers of the words of each length."""
    rows: dict[int, list[int]] = {}
    for row, word in enumerate(words):
        rows.setdefault(len(word), []).append(row)
    return rows


def word_filters(words: DataFrame) -> Filters:
    """The filters of ``words``. Tasks fill slices of them; the driver gets at most FILTER_BYTES."""
    length = F.least(F.length("word"), F.lit(LONGEST))
    filters = Filters(dict(map(tuple, words.groupBy(length).count().collect())))
    sizes = {n: len(blocks) for n, blocks in filters.blocks.items()}

    def hashed(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for n, rows in by_length(texts).items():
                codes, powers = letters_of([texts[r] for r in rows])
                held = min(n, LONGEST)
                block, bits = Filters.places((codes * powers).sum(axis=1), sizes[held])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), held, np.int32)), pa.array((block // SLICE).astype(np.int32)),
                                                  pa.array((block % SLICE).astype(np.int32)), pa.array(bits.view(np.int64))],
                                                 names=["length", "slice", "block", "bits"])

    def filled(table: pa.Table) -> pa.Table:
        part = np.zeros(SLICE, np.uint64)
        np.bitwise_or.at(part, table.column("block").to_numpy(), table.column("bits").to_numpy().view(np.uint64))
        return pa.table({"length": table.column("length")[:1], "slice": table.column("slice")[:1], "part": pa.array([part.tobytes()], pa.binary())})

    slices = (words.select("word").mapInArrow(hashed, "length int, slice int, block int, bits long")
              .groupBy("length", "slice").applyInArrow(filled, "length int, slice int, part binary"))
    for row in slices.collect():
        own = filters.blocks[row["length"]][row["slice"] * SLICE:][:SLICE]
        own[:] = np.frombuffer(row["part"], np.uint64)[:len(own)]
    return filters


def edits(words: list[str], letters: np.ndarray, filters: Filters):
    """(row, edit) of the edits of ``words``, all of one length, that the filters know: each letter
    left out or replaced by a later one of ``letters``. Every pair of near words has one that is so
    made from the other, and only in one way."""
    codes, powers = letters_of(words)
    n = codes.shape[1]
    terms = codes * powers
    whole = terms.sum(axis=1)
    # Without a letter, those after it move forward: their terms lose a factor.
    after = (whole - terms.cumsum(axis=1, dtype=np.uint64).T) * np.uint64(pow(textbytes.BASE, -1, 1 << 64))
    before = np.zeros(len(words), np.uint64)
    for i in range(n):
        # Leaving out any letter of a run of equal ones gives the same word.
        rows = np.arange(len(words)) if i == n - 1 else np.flatnonzero(codes[:, i] != codes[:, i + 1])
        for row in rows[filters.know(n - 1, before[rows] + after[i][rows])]:
            yield row, words[row][:i] + words[row][i + 1:]
        rows, new = np.nonzero(letters > codes[:, i:i + 1])
        known = np.flatnonzero(filters.know(n, whole[rows] + (letters[new] - codes[rows, i]) * powers[i]))
        for row, letter in zip(rows[known], letters[new[known]]):
            yield row, words[row][:i] + chr(letter) + words[row][i + 1:]
        before += terms[:, i]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words of ``words`` (word, n), each both ways: word, n, near, near_n."""
    spark = words.sparkSession
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r[0]) for r in letters.collect() if r[0]), np.uint64)
    filters = spark.sparkContext.broadcast(word_filters(words))

    def looked_up(batches):
        for batch in batches:
            texts, counts = batch.column("word").to_pylist(), batch.column("n").to_pylist()
            for rows in by_length(texts).values():
                for first in range(0, len(rows), WORDS_AT_ONCE):
                    some = rows[first:first + WORDS_AT_ONCE]
                    found = [(some[r], edit) for r, edit in edits([texts[r] for r in some], alphabet, filters.value)]
                    yield pa.RecordBatch.from_arrays([pa.array([texts[r] for r, _ in found], pa.string()), pa.array([counts[r] for r, _ in found], pa.int64()),
                                                      pa.array([edit for _, edit in found], pa.string())], names=["word", "n", "near"])

    known = words.mapInArrow(looked_up, "word string, n long, near string")
    pairs = staging.stage(known.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "near")
    return pairs.select("word", "n", "near", "near_n").unionAll(pairs.select("near", "near_n", "word", "n"))


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The right form of each of ``words`` (word, n): its most frequent near word, the first in
    code-point order if several are, if that is at least ``ratio`` times as frequent.

    Columns: word, n, form (null if none), form_n, n_near (its near words) and root, where forms lead
    to in the end. Words are distinct runs of LETTERS. An empty table gives an empty result."""
    best = (near_words(words).groupBy("word", "n")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    right = -F.col("best.less") >= ratio * F.col("n")
    found = staging.stage(best.select("word", "n_near", F.when(right, F.col("best.near")).alias("form"),
                                      F.when(right, -F.col("best.less")).alias("form_n")), "forms")
    # Each round doubles the steps that root has taken. Counts grow with each step, so chains are short.
    roots, moved = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = roots.join(further, "root", "left")
        roots = staging.stage(step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        moved = not roots.where("moved").isEmpty()
    return (words.join(found, "word", "left").join(roots.drop("moved"), "word", "left")
            .select("word", "n", "form", "form_n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.coalesce("root", "word").alias("root")))


def document_variants(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (column ``text``) with their right forms: word, form, root, n, n_near, form_n."""
    words = staging.stage(vocabulary(docs), "vocabulary")
    return variants(words).select("word", "form", "root", "n", "n_near", "form_n")
