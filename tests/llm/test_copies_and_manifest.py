"""Exact duplicates, spelling variants and the Merkle manifest against plain Python. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lexiflow.llm import exact_dedup, merkle_manifest, spelling

SCHEMA = "doc_id long, text string, id long, key string, n long"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _copies(docs, rows, **options):
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[_lower(t)].append(i)
    got = exact_dedup.exact_duplicates(docs, **options).collect()
    assert len(got) == len(rows)
    pick = max if options.get("keep_largest") else min
    expected = sorted((i, pick(groups[_lower(t)]), len(groups[_lower(t)]), hashlib.sha256(_lower(t).encode()).hexdigest())
                      for i, t, *_ in rows)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert collections.Counter(r.text_sha256 for r in got if r.kept) == {hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups}
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


@pytest.mark.parametrize("options", [{}, {"keep_largest": True}, {"hash_of": lambda t: F.length(t).cast("string")}])
def test_exact_duplicates(spark, options):
    rng = random.Random(1)
    rows = [(i, rng.choice(["One text", "one TEXT", "ONE TExT", "Été", "été", "ab\n", "ab ", "ba ", "", None, "x" * 50_000]),
             5, "k", 0) for i in range(60)]
    rows += [(7, "one text", 5, "k", 0), (7, "one text", 5, "k", 0), (100, "alone", 5, None, 1)]
    _copies(spark.createDataFrame(rows, SCHEMA).repartition(4), rows, **options)


def test_exact_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "A"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect())
    assert got == [(0, 0, 2, False), (0, 0, 2, True), (0, 4, 2, False), (4, 4, 2, True)]
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(2)
    counts = collections.Counter()
    for base in ["aabbaa", "letters", "bookkeeper", "éclairs", "straße"]:
        words = {base}
        for _ in range(60):
            word = rng.choice(sorted(words))
            at = rng.randrange(len(word) + 1)
            words.add(word[:at] + rng.choice(["", "a", "b", "é", "e"]) + word[at + rng.randrange(2):])
        for word in words:
            counts[word] += rng.choice([1, 4, 5, 6, 30, 160, 900])
    counts["aaaaaa"], counts["aaaaaaa"], counts["aaaaaaaa"] = 5, 25, 125
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    flat = [w.upper() if rng.random() < 0.3 and w.isascii() else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(flat)
    rows = [(k, "1, ".join(flat[k: k + 90]), k, "", k) for k in range(0, len(flat), 90)] + [(1, None, 1, "", 1), (2, "", 1, "", 1)]
    expected = {}
    for w, n in words.items():
        near = sorted((u for u in words if _near(w, u)), key=lambda u: (-words[u], u))
        expected[w] = (near[0] if near and words[near[0]] >= 5 * n else None, n, len(near))

    def root(w):
        return w if expected[w][0] is None else root(expected[w][0])

    got = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.word: (r.form, r.n, r.n_near) for r in got} == expected
    assert all(r.root == root(r.word) and r.form_n == words.get(r.form) for r in got)
    assert len(got) == len(words) and any(r.root != r.form for r in got if r.form)
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _above(layer):
    return [_sha("".join(layer[k: k + 16])) for k in range(0, len(layer), 16)]


def _proof(layer, at):
    """The digests beside the node at each level, and the root."""
    beside = []
    while len(layer) > 1:
        low = at - at % 16
        beside += [d for k, d in enumerate(layer[low: low + 16], low) if k != at]
        layer, at = _above(layer), at // 16
    return beside, layer[0]


def test_manifest_proofs(spark):
    sizes = {None: 1, "": 16, "a": 17, "b": 300, "é": 5000, **{f"s{k}": 2 for k in range(20)}}
    rows, at = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            at += 1
            rows.append((at if at % 900 else None, group, f"text {at}" if at % 7 else None))
    rows += [(3, "a", "twice"), (3, "a", "twice"), (3, "a", "another")]
    random.Random(3).shuffle(rows)
    leaf = merkle_manifest.record_digest(F.col("doc"), F.col("tree"), F.col("digest"))
    docs = spark.createDataFrame(rows, "doc long, tree string, digest string").repartition(5).withColumn("leaf", leaf)
    manifest = merkle_manifest.build_manifest(docs, "doc", "tree", "leaf")

    def digest(row):
        return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, digest(row)))
    layers = {g: [d for *_, d in sorted(found)] for g, found in groups.items()}
    order = sorted(layers, key=lambda g: (g is not None, (g or "").encode()))
    tops = [_proof(layers[g], 0)[1] for g in order]
    expected = {}
    for k, g in enumerate(order):
        beside, root = _proof(tops, k)
        for p, d in enumerate(layers[g]):
            expected.setdefault((g, d), set()).add(_sha("".join(_proof(layers[g], p)[0] + beside)))
    assert manifest.root == root

    proved = merkle_manifest.inclusion_proofs(manifest).withColumn(
        "folded", merkle_manifest.folded_root(F.col("leaf"), F.col("proof")))
    got = proved.select("doc.*", F.col("leaf").alias("own"), "subroot", "folded",
                        merkle_manifest.proof_digest(F.col("proof")).alias("proof")).collect()
    assert len(got) == len(rows)
    assert all(r.own == digest((r.doc, r.tree, r.digest)) and r.folded == root for r in got)
    assert all(r.proof in expected[r.tree, r.own] and r.subroot == tops[order.index(r.tree)] for r in got)

    some = merkle_manifest.inclusion_proofs(manifest, manifest.leaves.where("pos % 97 = 5"))
    checks = some.select((merkle_manifest.folded_root(F.col("leaf"), F.col("proof")) == root).alias("own"),
                         (merkle_manifest.folded_root(F.sha2(F.lit("x"), 256), F.col("proof")) == root).alias("other")).collect()
    assert checks and all(r.own and not r.other for r in checks)


def test_manifest_of_few_rows(spark):
    schema = "doc_id long, source string, leaf string"
    one = merkle_manifest.build_manifest(spark.createDataFrame([(1, None, _sha("a"))], schema), "doc_id", "source", "leaf")
    assert one.root == _sha("a")
    assert [(r.subroot, r.proof) for r in merkle_manifest.inclusion_proofs(one).collect()] == [(_sha("a"), [])]
    none = merkle_manifest.build_manifest(spark.createDataFrame([], schema), "doc_id", "source", "leaf")
    assert none.root is None and merkle_manifest.inclusion_proofs(none).collect() == []
