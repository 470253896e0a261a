"""Finding and masking personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers, phone numbers and keys have patterns. Names
can reveal them too: one that mostly occurs beside an address tells who it belongs to. What
a name tells about a value is measured over the corpus as pointwise mutual information, as a
share of the value's own information content; names above a threshold are masked like the
values. Everything is built from column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemlake.llm import members
from itemlake.sources import staging

KINDS = ["email", "ip", "card", "phone"]
SECRET, TERM = "secret", "term"
# The patterns don't backtrack: a run of characters that could start a match is entered at
# its first one only, or where the match before ended.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Keys and tokens: long runs of letters and digits.
    SECRET: r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{32,}+",
}
# What a text must have for a pattern to match anywhere, tested first.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+", SECRET: None}
WORD = r"\p{L}+"
# What may be a name: a word with a capital within a sentence, not part of an address, so many
# code points or fewer from a value.
NAME = r"(?<=[^\s.!?:]\s)\p{Lu}\p{L}++(?![@_%+]|[.-][\p{L}0-9]|\z)"
BESIDE = 60
# A term is masked if it tells at least this share of a value's information. What it tells is
# smoothed: n different texts with both count as n of n + DOUBT, so a single one counts less.
DISCLOSURE = 0.9
DOUBT = 0.5


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "card":
        # Luhn: every second digit from the right counts double, less 9 if over 9.
        def add(total: Column, i: Column) -> Column:
            d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return total + F.when(d > 9, d - 9).otherwise(d)

        return F.when(F.length(digits).between(16, 19),
                      F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0).otherwise(False)
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: str, valid) -> Column:
    """Spans of the matches of ``pattern`` that are ``valid``, in code points."""
    none = F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int,value:string>>)")
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, match: F.struct(F.length(before).alias("gap"), match.alias("match")))

    def step(at: Column, part: Column) -> Column:
        start = at["end"] + part["gap"]
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["match"].alias("value"))
        found = F.when(part["match"].isNotNull() & valid(part["match"]), F.concat(at["found"], F.array(span)))
        return F.struct(end.alias("end"), found.otherwise(at["found"]).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("end"), none.alias("found")), step, lambda at: at["found"])


def pattern_spans(text: Column) -> Column:
    """All spans (kind, start, end, value) that the patterns find, by kind in the order of
    PATTERNS, then start. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    none = F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int,value:string>>)")
    found = []
    for kind in PATTERNS:
        spans = _matches(text, PATTERNS[kind], kind, lambda m, kind=kind: _valid(kind, m))
        hint = text.rlike("[0-9]") if HINTS[kind] is None else text.contains(HINTS[kind])
        found.append(F.when(hint, spans).otherwise(none))
    return F.concat(*found)


def _words_among(texts: DataFrame, terms: DataFrame, *others: Column) -> DataFrame:
    """Each distinct word of each text, in lower case, as ``term``, with ``others``: those that may
    be among ``terms``."""
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("term")
    return texts.select(*others, words).where(members.may_hold(terms)(F.col("term")))


def _replaced(text: Column, spans: Column, by) -> Column:
    """``text`` with every span replaced by ``by`` of its kind; overlapping spans are replaced
    as one, by the first and longest."""
    spans = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], (-s["end"]).alias("back"), s["kind"])))

    def step(at: Column, span: Column) -> Column:
        before = F.substring(text, at["end"] + 1, span["start"] - at["end"])
        new = F.concat(at["parts"], F.array(before, by(span["kind"])))
        return F.struct(F.greatest(at["end"], -span["back"]).alias("end"),
                        F.when(span["start"] < at["end"], at["parts"]).otherwise(new).alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.expr("CAST(array() AS array<string>)").alias("parts"))
    return F.aggregate(spans, start, step, lambda at: F.concat(
        F.array_join(at["parts"], ""), F.substring(text, at["end"] + 1, F.length(text))))


def _names_beside(text: Column, span: Column) -> Column:
    """What may be names on both sides of a span, in lower case."""
    before = F.substring(text, F.greatest(span["start"] - BESIDE, F.lit(0)) + 1, F.least(span["start"], F.lit(BESIDE)))
    after = F.substring(F.concat(text, F.lit(" ")), span["end"] + 1, F.lit(BESIDE))
    return F.transform(F.concat(*(F.regexp_extract_all(side, F.lit(NAME), F.lit(0)) for side in (F.concat(before, F.lit(" ")), after))), F.lower)


def disclosing_terms(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """The terms (lower-case words) that tell at least the share ``disclosure`` of the
    information of some value found in ``docs`` (column ``text``), however rare it is, and
    stand beside it like a name. Counts cover all documents."""
    texts = docs.where(F.col("text").isNotNull()).select("text")
    total = texts.count()
    pairs = F.flatten(F.transform("spans", lambda s: F.transform(
        _names_beside(F.col("text"), s), lambda name: F.struct(s["value"].alias("value"), name.alias("term")))))
    found = staging.stage(
        texts.select("text", pattern_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0)
        .select(F.xxhash64("text").alias("digest"), F.array_distinct(F.transform("spans", lambda s: s["value"])).alias("values"),
                F.array_distinct(pairs).alias("pairs")), "values")
    often = found.select(F.explode("values").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    # Copies of a text count as one text, but as many documents.
    beside = (found.select("digest", F.inline("pairs")).groupBy("value", "term", "digest").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("value", "term").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("both")))
    beside = staging.stage(beside.join(often, "value").select("term", "with_value", "texts", "both").distinct(), "terms")
    with_term = _words_among(texts, beside.select("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    sure = F.col("texts") / (F.col("texts") + DOUBT)
    told = F.log(sure * total * F.col("both") / (F.col("with_term") * F.col("with_value")))
    own = F.log(F.lit(total) / F.col("with_value"))
    return beside.join(with_term, "term").where((told > 0) & (told >= disclosure * own)).select("term").distinct()


def find(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Adds ``spans`` to ``docs`` (column ``text``): an array of (kind, start, end, value), the
    patterns' first, then terms. A null text has none; rows count each for themselves, whatever
    their ids. A column ``spans`` of ``docs`` is replaced."""
    docs = docs.select(*(c for c in docs.columns if c != "spans"))
    terms = staging.stage(disclosing_terms(docs, disclosure), "disclosing")
    digest = F.xxhash64("text")
    # Texts whose digests are equal share their terms; each is searched for those that it has.
    told = staging.stage(
        _words_among(docs.where(F.col("text").isNotNull()), terms, digest.alias("__digest"))
        .join(terms, "term").groupBy("__digest").agg(F.collect_set("term").alias("__terms")), "told")
    # Only texts with terms are shuffled to them.
    some = F.col("text").isNotNull() & members.may_hold(told.select("__digest"))(digest)
    base = pattern_spans(F.col("text"))
    in_text = _matches(F.col("text"), WORD, TERM, lambda w: F.array_contains("__terms", F.lower(w)))
    with_terms = (docs.where(some).withColumn("__digest", digest).join(told, "__digest", "left")
                  .withColumn("spans", F.when(F.col("__terms").isNull(), base).otherwise(F.concat(base, in_text))))
    return docs.where(~some).withColumn("spans", base).unionByName(with_terms.drop("__digest", "__terms"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in
    brackets; overlapping spans are replaced as one. ``n_chars`` follows the text if
    there is such a column. Null texts stay null."""
    names = docs.columns
    text = _replaced(F.col("text"), F.col("spans"), lambda kind: F.concat(F.lit("["), F.upper(kind), F.lit("]")))
    found = find(docs).withColumn("__masked", F.when(F.size("spans") > 0, text).otherwise(F.col("text")))
    new = {"text": F.col("__masked"), "n_chars": F.length("__masked").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return found.select(*(new[c].alias(c) if c in new else F.col(c) for c in names))


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of every document: how many spans of each kind, a digest of
    those that the patterns find, and all spans as text (``kind:start:end``, by kind,
    then start). One row per document."""
    found = find(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(KINDS))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
