import pytest
from pyspark.sql import functions as F

from lexiflow.functions import records as R
from lexiflow.plans import stations
from lexiflow.session import work_dir
from lexiflow.sources import records as rec

# Made-up station log lines covering valid oddities and malformed forms.
VALID = [("s1::红楼梦::4", ("s1", "红楼梦", 4)), ("s1::::2", ("s1", "", 2)), ("s1::a::1::extra", ("s1", "a", 1)),
         ("s1:::b::1", ("s1", ":b", 1)), ('s1::"a"::+5', ("s1", '"a"', 5)), ("s1::a::-3", ("s1", "a", -3)),
         ("s1::a::5::", ("s1", "a", 5)), ("Station1 ::m::007", ("Station1 ", "m", 7))]
MALFORMED = [("s1::a", "too_few_fields"), ("s1::a::", "too_few_fields"), ("s1::a:: 5", "bad_weight"),
             ("s1::a::5.0", "bad_weight"), ("s1::a::2147483648", "bad_weight"), ("", "blank"),
             ("s1::a::５", "bad_weight"), ("s1::a::x", "bad_weight"), ("s1::::", "too_few_fields"),
             ("::", "too_few_fields"), ("s1::a::5 ", "bad_weight"),
             ("s1::a::5\r", "bad_weight"), ("s1::a::5\n", "bad_weight")]


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "rec_id BIGINT, line STRING")


def test_valid_lines_parse(spark):
    df = _lines(spark, [l for l, _ in VALID])
    got = [tuple(r) for r in rec.read_records(df, "fail").collect()]
    assert got == [e for _, e in VALID]


def test_drop_mode_and_reasons(spark):
    df = _lines(spark, [l for l, _ in VALID] + [l for l, _ in MALFORMED])
    assert rec.read_records(df, "drop").count() == len(VALID)
    reasons = {r["line"]: r["reason"] for r in rec.quarantine(df).collect()}
    assert reasons == dict(MALFORMED)


def test_fail_mode_raises_even_when_weight_is_pruned(spark):
    df = _lines(spark, ["s1::a::1", "s1::a:: 5"])
    with pytest.raises(Exception, match="malformed station line"):
        rec.read_records(df, "fail").select("msg").collect()
    with pytest.raises(Exception, match="malformed station line"):
        rec.read_records(df, "fail").count()


def test_field_count_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a::b::",), ("a::::",), ("a:::",), ("",), ("a::b::c::::",)], "line STRING")
    assert [r[0] for r in df.select(R.field_count(F.col("line"))).collect()] == [2, 1, 2, 0, 3]


def test_message_report_fails_by_default_and_quarantines_in_drop_mode(spark, sf0001):
    with pytest.raises(Exception, match="malformed station line"):
        stations.message_frequency_report(spark, sf0001).collect()
    out = work_dir(spark, "report")
    top = stations.message_frequency_report_quarantined(spark, sf0001, out_dir=out).collect()
    assert 0 < len(top) <= 20
    assert [r["count"] for r in top] == sorted((r["count"] for r in top), reverse=True)
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert bad and all(r["reason"] in ("blank", "too_few_fields", "bad_weight") for r in bad)
