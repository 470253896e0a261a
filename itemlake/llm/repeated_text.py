"""Removing text that occurred before.

Every string of LENGTH bytes that also starts earlier in the corpus is cut out: in a
document with a smaller id, or further up in the same one.

Comparing all such strings would move the corpus many times over. Instead each string
picks an anchor: of the GRAM-byte strings in it, the one with the smallest hash, the
leftmost of equals. Equal strings pick equal anchors, and neighbouring strings mostly
share one, so they travel as one segment with a hash of its bytes. Segments whose anchor
occurs once are unique. Equal segments are settled as a whole. Only the earliest of
segments that share an anchor but differ, as at the border of a copied passage, are taken
apart into their strings. All steps are grouped minima and joins by hash, so a passage
found in a third of all documents gathers in no single task."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.llm import members, textbytes
from itemlake.sources import staging

LENGTH = 100
# Longer anchors leave fewer segments to take apart but make more of them.
GRAM = 56
# Rows with a null id come after all others.
LAST_ID = 2 ** 63 - 1


def running_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    n = len(x) - width + 1
    filled = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[:len(x)] = x
    parts = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, axis=1).reshape(-1)
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def segments(data: np.ndarray, offsets: np.ndarray, powers: textbytes.Powers) -> tuple[np.ndarray, ...]:
    """(text, first string's start, strings, anchor hash, segment hash) of the texts of a block."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    at = np.arange(len(data) - GRAM + 1)
    grams = textbytes.span_hashes(data, at, at + GRAM, powers)
    # Upper half: the hash; lower half: the place, so that the leftmost of equals is smallest.
    anchor = running_minimum((grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), LENGTH - GRAM + 1)
    anchor = (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:len(anchor)] == text[LENGTH - 1:]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1]) | (text[1:len(anchor)] != text[:len(anchor) - 1])
    first = np.flatnonzero(new)
    done = np.cumsum(whole)
    count = np.diff(np.concatenate([done[first] - 1, done[-1:]]))
    content = textbytes.span_hashes(data, first, first + count + LENGTH - 1, powers)
    content = textbytes.mix(content + (anchor[first] - first).astype(np.uint64))
    return text[first], first - offsets[text[first]], count, grams[anchor[first]], content


def _segment_rows(batches):
    powers = textbytes.Powers()
    for batch in batches:
        ids, twins = (batch.column(c).to_numpy() for c in ("id", "twin"))
        for first, end, data, offsets in textbytes.blocks(batch.column("text")):
            text, start, count, anchor, content = segments(data, offsets, powers)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[first:end][text]),
                pa.array(twins[first:end][text]), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["anchor", "content", "id", "twin", "start", "strings"])


def _string_rows(batches):
    """Two hashes, id, twin and start of every string in the given segments (id, twin, text, parts)."""
    powers = textbytes.Powers()
    for batch in batches:
        for i, twin, text, parts in zip(*(batch.column(c).to_pylist() for c in ("id", "twin")), batch.column("text"),
                                        batch.column("parts")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            start, count = (parts.values.field(k).to_numpy() for k in ("start", "strings"))
            at = np.unique(np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum()))
            # A second hash of the first half tells apart what the first doesn't.
            yield pa.RecordBatch.from_arrays([
                pa.array(textbytes.span_hashes(data, at, at + LENGTH, powers).view(np.int64)),
                pa.array(textbytes.span_hashes(data, at, at + LENGTH // 2, powers).astype(np.uint32).view(np.int32)),
                pa.array(np.full(len(at), i)), pa.array(np.full(len(at), twin)), pa.array(at.astype(np.int32))],
                names=["a", "b", "id", "twin", "start"])


def _later(rows: DataFrame, key: list[str], strings) -> DataFrame:
    """(id, twin, start, strings) of the rows that aren't the earliest of their key."""
    place = F.struct("id", "twin", "start")
    first = (rows.groupBy(*key).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    return rows.join(first, key).where(place != F.col("first")).select("id", "twin", "start", strings.alias("strings"))


def repeats(docs: DataFrame) -> DataFrame:
    """(id, twin, start, strings): runs of strings in ``docs`` (id, twin, text) that start earlier too."""
    found = docs.mapInArrow(_segment_rows, "anchor long, content long, id long, twin long, start int, strings int")
    often = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    shared = staging.stage(found.join(often, "anchor"), "segments")
    whole = staging.stage(_later(shared, ["anchor", "content"], F.col("strings")), "runs")
    # Of equal segments, the earliest stands for all.
    kinds = staging.stage(shared.groupBy("anchor", "content").agg(F.min(F.struct("id", "twin", "start", "strings")).alias("s")), "kinds")
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    mixed = (kinds.join(several, "anchor").groupBy("s.id", "s.twin")
             .agg(F.collect_list(F.struct("s.start", "s.strings")).alias("parts")))
    strings = staging.stage(docs.join(mixed, ["id", "twin"]).select("id", "twin", "text", "parts")
                            .mapInArrow(_string_rows, "a long, b int, id long, twin long, start int"), "strings")
    # Most occur once and are dropped by their first hash alone, before anything wider is grouped.
    often = strings.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
    strings = staging.stage(strings.join(often, "a"), "strings")
    return whole.unionByName(staging.stage(_later(strings, ["a", "b"], F.lit(1)), "runs"))


def _cut(batches):
    """What is left of each text without its repeats."""
    for batch in batches:
        out = []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if runs.is_valid:
                start, count = (runs.values.field(k).to_numpy() for k in ("start", "strings"))
                np.add.at(change, start, 1)
                np.add.at(change, start + count + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        size, removed, spans, kept = (list(c) for c in zip(*out)) if out else ([], [], [], [])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
            pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Cuts every byte of ``docs`` (doc_id, text) that belongs to a string which starts
    earlier too, judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans
    (runs cut) and kept (the other bytes, which may end within a character).

    Null texts are empty. Rows with the same id and text are one document, so neither
    loses what both have; rows with the same id and other texts are documents of their own, in
    an order of their texts' hashes. Null ids come last."""
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    # Rows of repeated ids are told apart by their texts.
    again = docs.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    docs = docs.withColumn("twin", F.when(members.may_hold(again)(F.col("id")), F.xxhash64("text")).otherwise(0))
    runs = (repeats(docs.where(F.octet_length("text") >= LENGTH).select("id", "twin", "text"))
            .groupBy("id", "twin").agg(F.collect_list(F.struct("start", "strings")).alias("runs")))
    return (docs.join(runs, ["id", "twin"], "left").select("doc_id", "text", "runs")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_remainders(spark: SparkSession, root: str) -> DataFrame:
    """What repeats take from every document: doc_id, n_bytes, n_removed, n_spans and a digest
    of the bytes kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
