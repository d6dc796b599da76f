import os
import uuid

import pytest

from lexiflow.session import checkpoint_root
from lexiflow.sources.sinks import export_json, read_ordered_lines, read_weights, write_weights
from lexiflow.sources.text import read_lines, read_stopwords


def _target(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_write_weights_replaces_and_keeps_rank_order(spark):
    target = _target(spark, "weights")
    first = spark.createDataFrame([("old", 1)], "word STRING, cnt BIGINT")
    write_weights(first, target)
    rows = [(f"w{i:03d}", (i * 7) % 50) for i in range(300)]
    weights = spark.createDataFrame(rows, "word STRING, cnt BIGINT").repartition(5)
    write_weights(weights, target)
    lines = [r["line"] for r in read_ordered_lines(spark, target).orderBy("pos").collect()]
    expected = [f"({w},{c})" for w, c in sorted(rows, key=lambda x: (-x[1], x[0]))]
    assert lines == expected
    back = read_weights(spark, target).orderBy("pos").collect()
    assert [(r["word"], r["cnt"]) for r in back] == sorted(rows, key=lambda x: (-x[1], x[0]))


def test_export_json_twice_leaves_one_copy(spark):
    target = _target(spark, "export")
    df = spark.createDataFrame([(1, "left", 5), (2, "right", None)], "num_id BIGINT, side STRING, n INT")
    export_json(df, target)
    export_json(df, target)
    back = spark.read.schema("num_id BIGINT, side STRING, n INT").json(target)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "left", 5), (2, "right", None)]


def test_read_lines_keeps_blank_and_drops_final_cr(spark):
    path = _target(spark, "lines")
    os.makedirs(path)
    # Made-up file: a CRLF line, a blank line, spaces only, and a lone CR inside a line.
    with open(os.path.join(path, "part.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("a\r\n\n   \nx\ry\n")
    assert sorted(r[0] for r in read_lines(spark, path).collect()) == sorted(["a", "", "   ", "x\ry"])


def test_stopwords_from_text_keep_awkward_entries(spark):
    path = _target(spark, "stop")
    os.makedirs(path)
    # Made-up stop list: quote, backslash, '::', U+3000, a single space, an empty line, a trailing space, a repeat.
    entries = ['"', "\\", "::", "　", " ", "", "the ", "the", "The", "the"]
    with open(os.path.join(path, "stop.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(entries) + "\n")
    got = sorted(r["word"] for r in read_stopwords(spark, path).collect())
    assert got == sorted(set(entries))
