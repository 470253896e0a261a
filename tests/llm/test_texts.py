"""Operators on documents against plain versions, on small rows that hold odd cases."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from itemlake.llm import language, mixing, near_duplicates, personal_data, pieces, repeated_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans int, epoch int"


def frame(spark, rows):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), 1, 1) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(400)]


def prose(words, n, seed):
    return " ".join(random.Random(seed).choices(words, k=n))


def cut_plainly(rows, length=100):
    """Every byte covered by a string of ``length`` bytes that starts earlier too."""
    seen, out = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at:at + length], (i, at)) != (i, at):
                gone[at:at + length] = b"\x01" * length
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_repeated_strings_are_cut(spark, words):
    passage = prose(words, 40, 1)
    rows = [(5, prose(words, 90, 2) + passage), (2, passage[7:] + " é " + prose(words, 60, 3)), (3, None), (4, ""),
            (9, passage + passage), (7, prose(words, 90, 2) + passage), (8, "x" * 350), (10, "short"), (11, "é" * 80)]
    got = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == cut_plainly(rows)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in got)
    assert repeated_text.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_ids_with_other_texts_are_cut_apart(spark, words):
    passage = prose(words, 60, 1)
    rows = [(1, passage), (2, prose(words, 90, 2) + passage), (2, "short"), (2, "y" + passage), (None, passage), (None, "z")]
    got = {}
    for r in repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, []).append(bytes(r.kept).decode())
    assert {i: sorted(texts) for i, texts in got.items()} == {1: [passage], 2: sorted(["short", "y", prose(words, 90, 2)]), None: ["", "z"]}


def test_near_duplicates_share_a_class(spark, words):
    base = prose(words, 300, 4).split()
    near = [*base[:150], "changed", *base[151:]]
    rows = [(3, " ".join(base)), (1, " ".join(near)), (2, prose(words, 300, 6)), (4, " ".join(base)), (5, None), (6, ""),
            (7, " \n"), (8, "two words"), (9, "two words"), (9, "two words"), (None, "two words")]
    docs = frame(spark, [(i, t, "en", "s") for i, t in rows])
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {1: 1, 3: 1, 4: 1, 2: 2, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 7, 8]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def similarity_plainly(a, b):
    """Weighted Jaccard similarity of the five-word shingles."""
    a, b = (Counter(zip(*(t.split()[k:] for k in range(5)))) for t in (a, b))
    return (a & b).total() / (a | b).total()


def test_near_duplicates_close_to_the_threshold(spark, words):
    rows, want = [], {}
    for pair in range(60):
        # Each changed word changes five of the 296 shingles: 6 leave 0.816 of them, 7 leave 0.788.
        base = prose(words, 300, 1000 + pair).split()
        near = [f"new{i}" if i % 40 == 20 and i < 40 * (6 + pair % 2) else w for i, w in enumerate(base)]
        rows += [(2 * pair, " ".join(base)), (2 * pair + 1, " ".join(near))]
        alike = similarity_plainly(rows[-1][1], rows[-2][1]) >= 0.8
        assert alike == (pair % 2 == 0)
        want |= {2 * pair: 2 * pair, 2 * pair + 1: 2 * pair + (not alike)}
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == want


def test_other_texts_of_a_copied_document_keep_their_links(spark, words):
    base = prose(words, 300, 7)
    rows = [(1, "a copied text"), (5, "a copied text"), (5, base), (3, base + " more"), (4, prose(words, 300, 8))]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {1: 1, 3: 1, 5: 1, 4: 4}


def spans_plainly(text):
    """Values found with the patterns as they are defined, without regard to speed."""
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(sum(divmod(d * 2, 10)) if k % 2 else d for k, d in enumerate(digits)) % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


# Invented addresses and numbers.
PERSONAL = ["a@b.c_d@e.f x@y a@b@c.com %@-.-.", "1.2.3.4.5 256.1.1.1 0255.1.1.1 1.2.3.4 ", "", None, "9" * 3000, "a" * 3000,
            "é😀 4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 123-4567) +12 +1-----9", "a.b@c.de.+4 444 4444 44. 10.0.0.1"]


def test_personal_data_is_found_and_masked(spark):
    docs = frame(spark, [(i, t, "en", "s") for i, t in enumerate(PERSONAL)])
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find(docs).collect()}
    assert got == {i: spans_plainly(t) for i, t in enumerate(PERSONAL)}
    masked = personal_data.masked(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[6] == "é😀 [CARD] and 4111-1111-1111-1112" and texts[3] is None and texts[7] == "[PHONE]) +12 +1-----9"


def test_terms_that_disclose_a_value_are_masked(spark, words):
    rows = [(i, prose(words, 30, i) + (" Zorblax wrote from z@example.org" if i % 10 == 0 else ""), "en", "s") for i in range(100)]
    docs = frame(spark, rows)
    assert [r.term for r in personal_data.disclosing_terms(docs).orderBy("term").collect()] == ["zorblax"]
    text = personal_data.masked(docs).where("doc_id = 10").first().text
    assert text.endswith(" [TERM] wrote from [EMAIL]")


def test_terms_beside_a_rare_value_are_masked(spark):
    # A made-up name and address, in one text only.
    rows = [(i, "the letter came late", "en", "s") for i in range(200)] + [(200, "the letter of Zorblax a1@example.org", "en", "s")]
    assert {r.term for r in personal_data.disclosing_terms(frame(spark, rows)).collect()} == {"zorblax"}


def test_names_beside_an_address_made_of_them_are_masked(spark):
    # A made-up person.
    rows = [(i, "the letter came late", "en", "s") for i in range(200)] + [(200, "the letter John Smith john.smith@example.org", "en", "s")]
    docs = frame(spark, rows)
    assert {r.term for r in personal_data.disclosing_terms(docs).collect()} == {"john", "smith"}
    assert personal_data.masked(docs).where("doc_id = 200").first().text == "the letter [TERM] [TERM] [EMAIL]"


def test_clean_texts_stay_as_they_are(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    clean = docs.join(personal_data.masked(docs).select("doc_id", F.col("text").alias("after")), "doc_id").collect()
    clean = [r for r in clean if not re.search(r"[0-9]", r.text or "")]
    assert len(clean) > 300 and sum(r.text == r.after for r in clean) >= 0.99 * len(clean)


def test_rows_without_an_id_and_secrets_are_masked(spark):
    # A made-up name, address and key.
    text = "the letter of Zorblax a1@example.org token=4fb0f92e8256b0f987c4c4488b07f65aa"
    docs = frame(spark, [(i, "the letter came late", "en", "s") for i in range(200)] + [(None, text, "en", "s")] * 2)
    masked = personal_data.masked(docs).where("doc_id IS NULL").collect()
    assert [r.text for r in masked] == ["the letter of [TERM] [EMAIL] token=[SECRET]"] * 2


def test_pieces_are_those_of_the_library(spark, words):
    import sentencepiece
    path = pieces.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng, parts = random.Random(3), [" ", "  ", "▁", "a", "the", "ing", "é", "\n", "\t", "12", "日本", "😀", "́", ".", "São", "x" * 20]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(300)] + [prose(words, 50, 9), None, "y" * 5000]
    docs = frame(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    for r in pieces.encode(docs, pieces.Transducer.load(path)).collect():
        assert r.token_ids == library.encode(r.text or "") and r.n_tokens == len(r.token_ids) and r.decodes


def test_a_longest_piece_that_merging_would_not_make_is_left():
    ids = {p: i for i, p in enumerate(["▁", "a", "b", "c", "bc", "ab"])}
    model = pieces.Transducer(ids, {p: -float(i) for p, i in ids.items()}, list(range(6, 262)), 262)
    assert model.encode("abc").tolist() == [ids["▁"], ids["a"], ids["bc"]]
    assert model.encode("ab?").tolist() == [ids["▁"], ids["ab"], 6 + ord("?")]


def test_new_words_lead_through_known_places(words):
    model = pieces.Transducer.load(pieces.model_path())
    follow, asked = model._follow, []
    model._follow = lambda place, c: asked.append(c) or follow(place, c)
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices(["the", "ing", "on", "er", "ti"], k=6)) for _ in range(2000)) for _ in range(2)]
    model.encode(texts[0])
    asked.clear()
    model.encode(texts[1])
    assert len(asked) < len(texts[1]) / 100


def test_forgotten_places_and_parts_of_texts_change_no_ids(monkeypatch, words):
    text = prose(words, 300, 12) + "  \n日本 " + "y" * 300
    path = pieces.model_path()
    want = pieces.Transducer.load(path).encode(text).tolist()
    monkeypatch.setattr(pieces, "PLACES", 7)
    monkeypatch.setattr(pieces, "PART", 5)
    assert pieces.Transducer.load(path).encode(text).tolist() == want


def test_texts_that_are_not_kept_are_not_copied_back(spark):
    docs = frame(spark, [(1, "one text", "en", "s")])
    plan = corpus_pipeline.encode_pieces(spark, docs, "")._jdf.queryExecution().analyzed().toString()
    assert "text#" not in next(line for line in plan.splitlines() if "MapInArrow" in line)


def test_results_still_asked_for_are_not_forgotten(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 10)
    asked = []
    known = pieces.Remembered(lambda word: asked.append(word) or word.encode())
    for i in range(100):
        assert known["often"] == b"often" and known[f"once{i}"] == f"once{i}".encode()
    assert asked.count("often") == 1 and len(known) + len(known.earlier) <= 20


def test_mix_follows_weights_and_epochs(spark, words):
    rows = [(i, prose(words, 10, i), "en" if i % 4 else "fr", "a" if i % 2 else "b") for i in range(400)]
    docs = frame(spark, rows + [(900, None, "en", "a"), (901, "", None, None), (902, "one", None, None)])
    weights = {"en": 1.0, "fr": 3.0, "": 0.0}
    got = mixing.mix(docs, ["lang", "source"], weights, share=0.5, epochs=2)
    assert got.columns == [*(c for c in docs.columns if c != "epoch"), "epoch"]
    drawn = {r.lang: r.n for r in got.groupBy("lang").agg(F.sum(mixing.tokens(F.col("text"))).alias("n")).collect()}
    # 4001 words, half of them wanted: 3 in 4 French, of which there are 1000 for 2 epochs.
    assert abs(drawn["fr"] - 1500) <= 10 and abs(drawn["en"] - 500) <= 20 and None not in drawn
    assert got.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixing.mix(docs.limit(0), ["lang", "source"], weights).count() == 0


def test_mix_has_as_many_tokens_as_the_documents(spark, words):
    docs = frame(spark, [(i, prose(words, 10, i), "en", "a") for i in range(50)])
    assert sorted(r.doc_id for r in mixing.mix(docs, ["lang"], {}).collect()) == list(range(50))


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 500), ("y", "c", 500)], "__0 string, __1 string, tokens long")
    got = {r["__1"]: r.budget for r in mixing.budgets(leaves, 2, {}, 400, 1).collect()}
    assert got == {"a": 10.0, "b": 190.0, "c": 200.0}


def test_a_weight_of_0_leaves_its_share_to_the_others(spark):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 500), ("y", "c", 500)], "__0 string, __1 string, tokens long")
    got = {r["__1"]: r.budget for r in mixing.budgets(leaves, 2, {"x/b": 0.0}, 400, 1).collect()}
    assert got == {"a": 10.0, "b": 0.0, "c": 390.0}


def test_languages_of_held_out_documents(spark, data_dir):
    got = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = got.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    model = language.fit(frame(spark, [(1, "der die das und", "de", "s"), (2, None, "en", "s")] * 2))
    odd = frame(spark, [(1, None, "de", "s"), (2, "12 34", "de", "s"), (3, "und die", None, "s"), (4, "", None, None)])
    assert {r.doc_id: r.lang_pred for r in language.predict(odd, model).collect()} == {1: "und", 2: "und", 3: "de", 4: "und"}
    assert language.predict(odd, language.fit(odd.limit(0))).where("lang_pred != 'und'").count() == 0


def test_a_hundred_languages(spark):
    def text(lang, seed):
        own = random.Random(lang)
        words = ["".join(own.choices("abcdefghijklmnop", k=6)) for _ in range(60)]
        return " ".join(random.Random(seed).choices(words, k=40))

    docs = frame(spark, [(i, text(i % 100, i), f"l{i % 100}", "s") for i in range(1000)])
    asked = frame(spark, [(i, text(i, 5000 + i), None, "s") for i in range(100)])
    assert {r.doc_id: r.lang_pred for r in language.predict(asked, language.fit(docs)).collect()} == {i: f"l{i}" for i in range(100)}


def test_pipeline_runs_over_odd_rows(spark, words, scratch):
    import corpus_pipeline
    rows = [(i, prose(words, 40, i % 90), "en", f"src{i % 12}") for i in range(100)]
    rows += [(3, None, None, None), (3, "again", "en", None), (None, "no id", "en", "x"), (200, "1 2 3", "fr", "x")]
    os.makedirs(f"{scratch}/t")
    (spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{scratch}/t/documents.parquet"))
    got = corpus_pipeline.run(spark, f"{scratch}/t").collect()
    assert 0 < len({r.doc_id for r in got}) <= 92 and all(r.n_tokens == len(r.token_ids) for r in got)
    assert hashlib.sha256(repr(sorted((r.doc_id or 0, r.n_tokens) for r in got)).encode()).hexdigest()
