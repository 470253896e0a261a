"""Language identification with n-gram filters that hold a bit per language.

One Bloom filter per language is stored bit-sliced: a slot of a shared table has
a bit for each language, in as many 64-bit words as they need. Looking up an n-gram
reads a few words and ANDs them, which gives every language that has the n-gram
at once. The prediction is the language with most n-grams of the text, after the
hits that a filter of its load gives by chance are taken off."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.llm import textbytes
from itemlake.sources import staging

UNKNOWN = "und"
# Bytes of an n-gram of lower-cased text, its surrounding spaces included.
GRAM = 5
HASHES = 2
# Slots for each n-gram of the language that has most of them.
SLOTS_PER_GRAM = 16
# Training reads at most so many labelled documents of a language, chosen by a hash of their id.
SAMPLE_DOCS = 8_000
# Below this share of known n-grams a text counts as no language at all.
LEAST_SHARE = 0.1


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    words: np.ndarray   # a row of slots for every 64 languages
    chance: np.ndarray  # of each language: share of unknown n-grams found by chance

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and how many each language has, without the
        hits expected by chance."""
        h = textbytes.gram_hashes(data, GRAM)
        size = self.words.shape[1]
        found = self.words[:, slots(h, 0, size)]
        for k in range(1, HASHES):
            found &= self.words[:, slots(h, k, size)]
        first = offsets[:-1]
        grams = np.maximum(offsets[1:] - first - GRAM + 1, 0)
        hits = np.zeros((len(first), len(self.languages)))
        for i in range(len(self.languages)):
            total = np.concatenate([[0], np.cumsum((found[i // 64] >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
            own = np.where(grams > 0, total[np.minimum(first + grams, len(h))] - total[np.minimum(first, len(h))], 0)
            hits[:, i] = np.maximum((own - grams * self.chance[i]) / (1 - self.chance[i]), 0)
        return grams, hits


def slots(h: np.ndarray, k: int, size: int) -> np.ndarray:
    """Slot of each hash for the k-th hash function, of ``size``, a power of 2."""
    return ((h >> np.uint64(k * 32)) & np.uint64(size - 1)).astype(np.int64)


def prepared(text: Column) -> Column:
    """Lower-cased text between spaces, so that a single letter has an n-gram."""
    return F.concat(F.lit("  "), F.lower(F.coalesce(text, F.lit(""))), F.lit("  "))


def _gram_counts(batches):
    """(lang, gram, n) of each block of texts."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for first, end, data, offsets in textbytes.blocks(batch.column("text")):
            h = textbytes.gram_hashes(data, GRAM)
            row = np.repeat(np.arange(end - first), np.diff(offsets))[:len(h)]
            inside = np.arange(len(h)) + GRAM <= offsets[row + 1]
            names, code = np.unique(langs[first:end], return_inverse=True)
            for i, name in enumerate(names):
                gram, n = np.unique(h[inside & (code[row] == i)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])


def fit(labelled: DataFrame, id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> LanguageFilter:
    """Learns the filters from rows with ``text`` and ``lang`` (rows where either is null
    are left out), however many languages there are. Reads at most about ``sample_docs``
    documents per language and keeps every n-gram that occurs twice in them. The driver
    gets the finished slots, not the n-grams."""
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    if not sizes:
        return LanguageFilter([], np.zeros((1, 1), np.uint64), np.zeros(0))
    # Hash values are uniform: the bound below which about sample_docs of n rows lie.
    bounds = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], (min(1.0, sample_docs / r["n"]) - 0.5) * 2.0 ** 64)))
    sample = (usable.where(F.xxhash64(F.col(id_col)).cast("double") <= bounds[F.col("lang")])
              .select("lang", prepared(F.col("text")).alias("text")))
    counts = staging.stage(sample.mapInArrow(_gram_counts, "lang string, gram long, n long")
                           .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1").select("lang", "gram"), "grams")
    held = {r["lang"]: r["grams"] for r in counts.groupBy("lang").agg(F.count(F.lit(1)).alias("grams")).collect()}
    languages = sorted(held)
    size = 1 << (SLOTS_PER_GRAM * max(held.values(), default=1) - 1).bit_length()
    words = np.zeros((-(-len(languages) // 64) or 1, size), np.uint64)
    if languages:
        number = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i)))[F.col("lang")]
        places = F.array(*(F.shiftrightunsigned("gram", 32 * k).bitwiseAND(F.lit(size - 1)) for k in range(HASHES)))
        found = (counts.select(F.explode(places).alias("slot"), number.alias("i"))
                 .groupBy("slot", F.floor(F.col("i") / 64).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, i % 64))").alias("bits")).toArrow())
        slot, word, bits = (found.column(c).to_numpy() for c in ("slot", "word", "bits"))
        words[word, slot] = bits.view(np.uint64)
    load = np.array([np.mean((words[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))])
    return LanguageFilter(languages, words, load ** HASHES)


def predict(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``docs`` (column ``text``). The score is
    the share of the text's n-grams that the language has. A text that is null or
    has no letter is ``und`` with score 0; so is every text if nothing was learnt.
    A text of which no filter has anything goes to the first language, score 0.
    Columns of ``docs`` with these two names are replaced."""
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in batches:
            langs, scores = [], []
            for first, end, data, offsets in textbytes.blocks(batch.column("__t")):
                if not model.languages:
                    langs += [UNKNOWN] * (end - first)
                    scores += [0.0] * (end - first)
                    continue
                grams, hits = model.counts(data, offsets)
                best = hits.argmax(axis=1)
                langs += [model.languages[i] for i in best]
                scores += np.minimum(hits[np.arange(len(best)), best] / np.maximum(grams, 1), 1.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [*(c for c, f in zip(batch.columns, batch.schema.names) if f != "__t"),
                 pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=[*(f for f in batch.schema.names if f != "__t"), "__l", "__s"])

    rows = docs.select(*names, prepared(F.col("text")).alias("__t"))
    schema = rows.drop("__t").withColumns({"__l": F.lit(""), "__s": F.lit(0.0)}).schema
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (rows.mapInArrow(run, schema)
            .select(*names, F.when(known, F.col("__l")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(known, F.col("__s")).otherwise(0.0).alias("score")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the documents that aren't held
    out. One row per document: doc_id, held_out, lang_pred, score."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (predict(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def identified(docs: DataFrame, model: LanguageFilter, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents with a recognised language, which replaces ``lang``. Texts
    without letters and texts that share almost no n-gram with any language go."""
    names = docs.columns
    found = predict(docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share))
    return found.select(*(F.col("lang_pred").alias(c) if c == "lang" else F.col(c) for c in names))
