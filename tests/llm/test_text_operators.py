"""Operators on documents against plain Python versions. All texts are made up for the tests."""

import collections
import math
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from lexiflow.llm import bpe, interpolated_lm, license_scan, minhash_dedup, mixing, quality_lists

SCHEMA = "doc_id long, text string, source string, lang string, key long, ids string, doc string"


def _words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(300)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    out = {1: None, 2: "", 3: " \t\n ", 4: "one two", 5: "One  TWO", 6: " ".join(base), 7: " ".join(base)}
    for k in range(8, 20):
        copy = list(base)
        for _ in range(k // 4):
            copy[rng.randrange(len(copy))] = "changed"
        out[k] = " ".join(copy)
    for k in range(20, 50):
        out[k] = " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 200)))
    out[50] = "x" * 30_000 + " " + "#* a.b\n" * 40
    out[51] = "See the MIT License, CC-BY and cc by; GNU general\npublic license. cc by"
    out[52] = ("Permission is hereby granted, free of charge, to each person obtaining a copy of this software and "
               "associated documentation files (the Software), to deal in the Software without restriction")
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "en" if i % 2 else "fr", i, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(spark, texts, docs, empty):
    sets = {}
    for i, t in texts.items():
        w = _words(t)
        sets[i] = {tuple(w[k: k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), lowest[i], lowest[i] == i) for i in sets}
    assert minhash_dedup.near_duplicates(empty).collect() == []
    again = minhash_dedup.near_duplicates(spark.createDataFrame(
        [(None, "a b c"), (9, "a b c"), (9, "a b c"), (3, "a b c")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in again.collect()) == [
        (0, None, True), (3, 3, True), (9, 3, False), (9, 3, False)]


def test_language_model(texts, docs, empty):
    counts, tokens = collections.Counter(), {}
    for i, t in texts.items():
        tokens[i] = [*_words(t), None]
        if zlib.crc32(str(i).encode()) % 5 != 1:
            counts.update(tokens[i])
    total, known = sum(counts.values()), len(counts)
    rows = interpolated_lm.scored(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (known + 1))) for t in own))
        assert -math.inf < r.score < 0
    assert interpolated_lm.scored(empty).collect() == []


def test_language_model_predicts_held_out_order(spark):
    """Texts that follow a cycle of words score far better than the same words shuffled."""
    rng, rows = random.Random(1), []
    for i in range(400):
        at = rng.randrange(50)
        words = [f"c{(at + k) % 50}" for k in range(30)]
        rows.append((i, " ".join(words)))
        rows.append((i + 10_000 * 5, " ".join(rng.sample(words, 30))) if i % 40 == 0 else (i + 1000, " ".join(words)))
    scores = {r.doc_id: r.score for r in interpolated_lm.scored(
        spark.createDataFrame(rows, "doc_id long, text string"), order=3).where("held_out").collect()}
    ordered = [s for i, s in scores.items() if i < 50_000]
    shuffled = [s for i, s in scores.items() if i >= 50_000]
    assert ordered and min(ordered) > -20
    assert all(s < min(ordered) - 20 for s in shuffled)


def test_text_statistics_and_rules(spark, texts, docs, empty):
    def expected(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k: k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))

    got = quality_lists.judged(docs, []).collect()
    assert {r.doc.doc_id: tuple(r[c] for c in quality_lists.STATS[:5]) for r in got} == {
        i: expected(t) for i, t in texts.items()}
    assert {r.doc.doc_id for r in got if r.base_failed} == {
        i for i, t in texts.items() if expected(t)[0] < 50 or 2 * expected(t)[4] > expected(t)[0]}
    assert quality_lists.judged(empty, []).collect() == []

    rng = random.Random(2)
    rows = [(i, " ".join(f"v{rng.randrange(500)}" + "##" * (i % 4 == 0) for _ in range(80))) for i in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(None, 0), (3, None)],
                                   "doc_id long, quality int")
    rules = quality_lists.fit_rules(corpus, labels)
    kept = {r.doc.doc_id for r in quality_lists.judged(corpus, rules).where("kept").collect()}
    assert kept == {i for i in range(400) if i % 4}
    assert quality_lists.fit_rules(corpus, labels.limit(0)) == []


def test_mixing_meets_targets(spark, docs, empty):
    rng = random.Random(3)
    rows = [(i, "word " * rng.randrange(5, 15), "big" if rng.random() < 0.7 else "small", rng.choice(["en", "en", "fr"]))
            for i in range(6000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    shares = {"source": {"big": 1.0, "small": 1.0}, "lang": {"en": 0.5, "fr": 0.5}}
    drawn = mixing.mixed_sample(corpus, keep=0.3, shares=shares).collect()
    total = sum(r.n_tokens for r in drawn)
    assert total == pytest.approx(0.3 * sum(len(r[1].split()) for r in rows), rel=0.08)
    for dim, category in (("source", "small"), ("lang", "fr")):
        assert sum(r.n_tokens for r in drawn if r[dim] == category) / total == pytest.approx(0.5, abs=0.05)
    some = mixing.mixed_sample(docs, keep=1.0, temper=1.0).collect()
    assert {r.doc.doc_id for r in some} >= {6, 7, 50}
    assert mixing.mixed_sample(empty).collect() == []


def test_bpe_equals_library(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    coded = bpe.encoded(docs, path).select("doc.doc_id", "ids")
    for r in bpe.decoded(coded, path).collect():
        expected = library.encode(texts[r.doc.doc_id] or "", add_special_tokens=False).ids
        assert r.doc.ids == expected
        assert r.decoded == library.decode(expected, skip_special_tokens=False)
    assert bpe.encoded(empty, path).collect() == []

    rng = random.Random(5)
    odd = "aAbBeéÉ ßİΣσς'sTtRe0123٣½ \t\n\x1c\x85　漢字😀👍🏽́ñ.,!?#-_가\x00"
    rows = ["".join(rng.choice(odd) for _ in range(rng.randrange(60))) for _ in range(500)]
    rows += ["a<|endoftext|>b <|startoftext|>", "ab" * 500 + "é" * 60, "It's we'RE I'LL"]
    assert bpe.Encoder(bpe.BpeModel(path)).encode(rows).to_pylist() == [
        x.ids for x in library.encode_batch(rows, add_special_tokens=False)]


def test_licences(docs, texts, empty):
    got = {r.doc_id: r for r in license_scan.licences(docs).collect()}
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
                  if words[k: k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert got[i].base_labels == ",".join(sorted({label for _, label in places}))
    assert (got[52].labels, got[52].base_labels) == ("mit", "")
    assert 0.6 <= got[52].score < 1
    assert license_scan.licences(empty).collect() == []


def test_parts_and_edited_notices(spark):
    # Made-up documents around parts of well-known licence texts.
    notices = {label: [text for text, of in license_scan.NOTICES.items() if of == label] for label in ("mit", "bsd", "unlicense")}
    cases = [(text, label) for label, texts in notices.items() for text in texts]
    cases += [("This is free and unencumbered stuff released into the public domain", "unlicense"),
              ("Redistribution and use in source and binary forms, with or without changes, are permitted provided that "
               "the listed conditions are met", "bsd"),
              ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
               "General Public License as published by the Free Software Foundation", "lgpl"),
              ("GNU Affero General Public License, Version 3, 19 November 2007", "agpl"),
              ("Boost Software License, Version 1.0", "boost"),
              ("The software is free of charge and provided to any person in the hope that it is of use", "")]
    rows = [(k, f"Some words before it. {text.upper()}. And some after.") for k, (text, _) in enumerate(cases)]
    got = {r.doc_id: r.labels for r in license_scan.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: label for k, (_, label) in enumerate(cases)}


def test_rules_that_test_a_feature_twice_pass_over_texts_without_words(spark):
    between = (quality_lists.Test("distinct_words", True, 0.1), quality_lists.Test("distinct_words", False, 0.5))
    docs = spark.createDataFrame([(1, ""), (2, None), (3, "a b c " * 2 + "d e"), (4, "a b a a b b a b")], "doc_id long, text string")
    failed = quality_lists.judged(docs, [between])
    assert [r["kept"] for r in failed.collect()] == [False] * 4
    judged = quality_lists.judged(docs, [between], min_words=0, repeat_percent=100)
    assert {r["id"]: r["kept"] for r in judged.select("doc.doc_id", "kept").toDF("id", "kept").collect()} == {
        1: True, 2: True, 3: True, 4: False}
