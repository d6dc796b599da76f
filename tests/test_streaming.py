"""Streaming jobs over small file drops, with a restart between drops."""

import datetime as dt
import uuid
from lexiflow.operators.stoplist import StopList
from lexiflow.session import checkpoint_root
from lexiflow.streaming.common import add_counts, run_available, running_counts

T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def _folder(spark, name):
    return f"{checkpoint_root(spark)}/stream-test-{name}-{uuid.uuid4().hex[:8]}"


def _corpus_rows():
    # Made-up corpus lines; line 5 arrives 30 hours after it was written and is too late.
    texts = ["月亮 和 六便士", "the sun the sea", "月亮 sea  sea", "", "六便士 the", "月亮 late", "sun 月亮"]
    rows = []
    for i, text in enumerate(texts):
        written = T0 + dt.timedelta(hours=i * 12)
        ingested = written + dt.timedelta(hours=30 if i == 5 else 0, minutes=5)
        rows.append((i + 1, "f.txt", i + 1, text, "search", written, ingested))
    return rows


def _run_drops(spark, schema, rows, start):
    source = _folder(spark, "drops")
    checkpoint = _folder(spark, "ck")
    half = len(rows) // 2
    for i, part in enumerate([rows[:half], rows[half:]]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{source}/drop{i}")
        run_available(start(f"{source}/*", checkpoint))
    return source


def test_word_counts_are_kept_in_files_and_replay_safe(spark):
    out = _folder(spark, "counts")
    batches = [["a", "b"], ["b"], ["b", "c"]]
    for batch_id in (0, 0, 1, 2, 2):
        add_counts(spark.createDataFrame([(w,) for w in batches[batch_id]], "word STRING"), out, batch_id)
    assert sorted(tuple(r) for r in running_counts(spark, out).collect()) == [("a", 1), ("b", 3), ("c", 1)]
