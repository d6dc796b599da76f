import regex
from pyspark.sql import functions as F

from lexiflow.operators import terms
from lexiflow.operators.lexicon import Lexicon, trie_regex

DICT = "研究 研究生 生命 起源 月亮 便士 六便士 心理 心理学".split()


def _segment(spark, texts, lexicon=None):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id BIGINT, text STRING")
    rows = terms.segment_rows(lines, lexicon).orderBy("line_id", "pos").collect()
    out = {}
    for r in rows:
        out.setdefault(r["line_id"], []).append((r["word"], r["tag"]))
    return [out.get(i, []) for i in range(len(texts))]


def test_character_classes(spark):
    [got] = _segment(spark, ["The心理学2018，ＬＥＮＳ!"])
    assert got == [("the", "alpha"), ("心", "han"), ("理", "han"), ("学", "han"), ("2018", "num"),
                   ("，", "w"), ("ｌｅｎｓ", "alpha"), ("!", "w")]


def test_whitespace_is_never_a_term(spark):
    # Made-up lines with tabs, U+3000, a carriage return and a character beyond the BMP.
    got = _segment(spark, ["a\tb　c\r", "", "   ", "𠮷野 家"])
    assert got[0] == [("a", "alpha"), ("b", "alpha"), ("c", "alpha")]
    assert got[1] == [] and got[2] == []
    assert got[3] == [("𠮷", "han"), ("野", "han"), ("家", "han")]


def test_forward_maximum_matching(spark):
    lex = Lexicon(DICT)
    got = _segment(spark, ["月亮和六便士", "研究生命起源", "The心理学2018，ＬＥＮＳ!"], lex)
    assert [w for w, _ in got[0]] == ["月亮", "和", "六便士"]
    assert [w for w, _ in got[1]] == ["研究生", "命", "起源"]
    assert [w for w, _ in got[2]] == ["the", "心理学", "2018", "，", "ｌｅｎｓ", "!"]
    assert all(t == "han" for w, t in got[1])


def test_empty_lexicon_equals_plain_segmentation(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/title_lines.parquet")
    plain = terms.segment_rows(lines).collect()
    empty = terms.segment_rows(lines, Lexicon.empty()).collect()
    assert sorted(plain) == sorted(empty)


def _fmm(text, words, maxlen):
    han = regex.compile(r"\p{Han}")
    other = regex.compile(r"[^\P{L}\p{Han}]+|\p{N}+|[^\s\p{Z}]")
    out, i, s = [], 0, text.lower()
    while i < len(s):
        if han.match(s, i):
            for n in range(min(maxlen, len(s) - i), 1, -1):
                piece = s[i:i + n]
                if piece in words and all(han.match(c) for c in piece):
                    break
            else:
                n = 1
            out.append(s[i:i + n])
            i += n
            continue
        m = other.match(s, i)
        if m:
            out.append(m.group())
            i = m.end()
        else:
            i += 1
    return out


def test_lexicon_segmentation_matches_brute_force(spark, sf0001, odd):
    for base in (sf0001, odd):
        lexicon_table = spark.read.parquet(f"{base}/lexicon_entries.parquet")
        lex = Lexicon.from_table(lexicon_table)
        words = set(lex.words)
        maxlen = max(len(w) for w in words)
        lines = spark.read.parquet(f"{base}/title_lines.parquet").limit(3000)
        got = {}
        for r in terms.segment_rows(lines, lex).collect():
            got.setdefault(r["line_id"], []).append((r["pos"], r["word"]))
        for r in lines.collect():
            expected = _fmm(r["text"], words, maxlen)
            assert [w for _, w in sorted(got.get(r["line_id"], []))] == expected, r["text"]


def test_concatenated_terms_equal_text_without_whitespace(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/title_lines.parquet")
    joined = terms.segment_arrays(lines).select(
        "line_id", F.array_join(F.transform("terms", lambda t: t["word"]), "").alias("j"))
    expected = lines.select("line_id", F.regexp_replace(F.lower("text"), r"[\s\p{Z}]", "").alias("j"))
    assert joined.exceptAll(expected).count() == 0


def test_trie_regex_shape():
    assert trie_regex(["心"]) is None
    pattern = trie_regex(DICT)
    assert pattern.startswith("(?=\\p{IsHan})")
    assert pattern.count("心理") == 1


def test_table_lexicon_cuts_like_compiled(spark, sf0001, odd):
    for base in (sf0001, odd):
        entries = spark.read.parquet(f"{base}/lexicon_entries.parquet")
        compiled = Lexicon.from_table(entries)
        table = Lexicon.from_table(entries, max_words=10)
        assert compiled.compiled and not table.compiled
        lines = spark.read.parquet(f"{base}/title_lines.parquet")
        a = terms.segment_rows(lines, compiled).collect()
        b = terms.segment_rows(lines, table).collect()
        assert sorted(a) == sorted(b)
        assert len(a) > 0
