from pyspark.sql import functions as F

from lexiflow.functions.tokens import java_split
from lexiflow.operators import ranking, terms
from lexiflow.operators.lexicon import Lexicon
from lexiflow.operators.stoplist import StopList
from lexiflow.plans import corpus


def test_java_split_rules(spark):
    cases = [("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]),
             ("", [""]), ("   ", []), ("a\tb", ["a\tb"]), ("a\r", ["a\r"]), ("x　y", ["x　y"]),
             ("x   \r", ["x", "", "", "\r"]), (" ", [])]
    df = spark.createDataFrame([(t,) for t, _ in cases], "text STRING")
    got = [r[0] for r in df.select(java_split(F.col("text"))).collect()]
    assert got == [e for _, e in cases]


def _corpus(spark, text):
    return spark.createDataFrame([(1, text)], "line_id BIGINT, text STRING")


def test_top_terms_limit_then_length(spark):
    lines = _corpus(spark, "x x x x the the the the the sun sun sun sea sea sky sky")
    stop = StopList.from_words(spark, ["the"])
    rows = terms.cloud_term_rows(lines, stop, min_len=None, keep=())
    top = terms.min_length(ranking.top_k(terms.word_count(rows), 3), 2)
    assert [tuple(r) for r in top.collect()] == [("sun", 3), ("sea", 2)]
    first = ranking.top_k(terms.word_count(terms.cloud_term_rows(lines, stop, min_len=2, keep=())), 3)
    assert [tuple(r) for r in first.collect()] == [("sun", 3), ("sea", 2), ("sky", 2)]


def test_stopwords_exact_whole_terms(spark):
    # Made-up stop list with awkward entries: quote, backslash, U+3000, a space and mixed case.
    stop = StopList.from_words(spark, ["和", "The", "\"", "\\", "　", " ", "", "第", "一"])
    lines = spark.createDataFrame([(1, "月亮和六便士"), (2, "The the \"x\" \\ 第一")], "line_id BIGINT, text STRING")
    arrays = terms.drop_stopwords(terms.segment_arrays(lines), stop)
    got = {r["line_id"]: [t["word"] for t in r["terms"]] for r in arrays.collect()}
    assert got[1] == ["月", "亮", "六", "便", "士"]
    assert got[2] == ["the", "the", "x"]


def test_drop_tags_and_clean_text(spark):
    stop = StopList.from_words(spark, ["和"])
    lines = spark.createDataFrame([(1, "月亮和，六便士!"), (2, "!!")], "line_id BIGINT, text STRING")
    dropped = terms.drop_tags(terms.segment_arrays(lines))
    got = {r["line_id"]: r["terms"] for r in dropped.collect()}
    assert [t["word"] for t in got[1]] == ["月", "亮", "和", "六", "便", "士"]
    assert got[2] == []
    clean = terms.clean_text(terms.drop_stopwords(terms.drop_tags(terms.segment_arrays(lines)), stop))
    assert {r["line_id"]: r["clean"] for r in clean.collect()} == {1: "月 亮 六 便 士", 2: ""}


def test_global_positions_match_row_number(spark):
    df = spark.createDataFrame([(f"w{i % 97}", i % 13) for i in range(2000)], "word STRING, cnt BIGINT").distinct()
    df = df.repartition(7)
    got = {(r["word"], r["cnt"]): r["pos"] for r in ranking.global_positions(df, ranking.by_count()).collect()}
    expected = sorted(((r["word"], r["cnt"]) for r in df.collect()), key=lambda x: (-x[1], x[0]))
    assert [got[k] for k in expected] == list(range(1, len(expected) + 1))


def test_sort_by_count_and_top_k(spark, sf0001):
    ranked = corpus.sort_by_count(spark, sf0001).orderBy("pos").collect()
    assert [r["pos"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all((a["cnt"], b["word"]) >= (b["cnt"], a["word"]) for a, b in zip(ranked, ranked[1:]))
    top = corpus.top_k(spark, sf0001, 10).orderBy("pos").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in ranked[:10]]


def test_word_count_laws(spark, sf0001):
    counts = corpus.word_count(spark, sf0001)
    total = counts.agg(F.sum("cnt")).first()[0]
    n_terms = corpus.segment(spark, sf0001).count()
    assert total == n_terms


def test_per_group_top_n_has_no_gaps(spark, sf0001):
    top = corpus.file_top_terms(spark, sf0001).collect()
    by_file = {}
    for r in top:
        by_file.setdefault(r["source_file"], []).append((r["rank"], -r["cnt"], r["word"]))
    for ranks in by_file.values():
        ranks.sort()
        assert [r for r, _, _ in ranks] == list(range(1, len(ranks) + 1))
        assert [x[1:] for x in ranks] == sorted(x[1:] for x in ranks)


def test_lines_are_segmented_once(spark):
    lines = spark.createDataFrame([(1, "月亮 和 sea"), (2, ""), (3, None), (4, "the sea")], "line_id LONG, text STRING")
    rows = terms.cloud_term_rows(lines, StopList.from_words(spark, ["the"]), Lexicon(["月亮"]))
    assert sorted((r["line_id"], r["word"]) for r in rows.collect()) == [(1, "sea"), (1, "月亮"), (4, "sea")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
