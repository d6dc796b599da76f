"""Jobs over the caller's own text files, and station messages matched with the corpus."""

import collections
import re
import unicodedata

from lexiflow.operators.stoplist import StopList
from lexiflow.plans import corpus, stations


def test_text_files_rank_as_a_table(spark, tmp_path):
    # Lines made up for the test.
    lines = ["Red fish, blue FISH", "red 红色 a a a", "", "the the fish\r"]
    (tmp_path / "one.txt").write_bytes("\n".join(lines[:2]).encode() + b"\n")
    (tmp_path / "two.txt").write_bytes("\n".join(lines[2:]).encode() + b"\n")
    stop = tmp_path / "stop"
    stop.write_text("the\n blue\n", encoding="utf-8")
    got = corpus.text_files_top_terms(spark, str(tmp_path / "*.txt"), str(stop), k=3).collect()
    assert [(r.word, r.cnt) for r in got] == [("fish", 3), ("red", 2)]
    table = spark.createDataFrame([(x.rstrip("\r"),) for x in lines], "value string")
    assert corpus.ranked_terms(table, StopList.from_words(spark, ["the", " blue"]), k=3).collect() == got


def test_message_corpus_matches(spark, sf0001):
    def title(text):
        text = unicodedata.normalize("NFKC", text).lower()
        return "".join(c for c in text if unicodedata.category(c)[0] in "LN")

    lines = collections.Counter(title(r.text) for r in spark.read.parquet(f"{sf0001}/title_lines.parquet").collect())
    expected = collections.defaultdict(lambda: [0, 0])
    for r in stations.unique_records(spark, sf0001).collect():
        if title(r.msg):
            expected[title(r.msg)][0] += 1
            expected[title(r.msg)][1] += r.weight
    got = {r.title: [r.records, r.total_weight, r.lines] for r in stations.message_corpus_matches(spark, sf0001).collect()}
    assert got == {t: [*v, lines[t]] for t, v in expected.items()}
    assert not any(re.search(r"\s", t) for t in got)


def test_station_term_cloud_sums_weights(spark, sf0001):
    every = stations.station_term_cloud(spark, sf0001, k=1_000_000)
    assert every.where("records > 0").count() == every.count()
    records = stations.unique_records(spark, sf0001).count()
    assert every.where(f"records > {records}").count() == 0
