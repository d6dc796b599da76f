import pytest
from pyspark.sql import functions as F
from lexiflow.functions.vectors import char_from_code, cosine
from lexiflow.operators.joins import derive_keyed, keyed_join


def test_cosine_cases(spark):
    cases = [([1, 2, 3], [4, 5, 6], 0.9746318462), ([3, 4], [4, 3], 0.96), ([1, 0], [0, 1], 0.0),
             ([1, 2], [-1, -2], -1.0), ([0, 0], [1, 2], None), ([1, 2], [1, 2, 3], None), ([], [], None),
             (None, [1], None), ([1, None], [1, 2], None),
             ([2147483647, 2147483647], [2147483647, -2147483647], 0.0)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a ARRAY<INT>, b ARRAY<INT>")
    got = [r[0] for r in df.select(cosine(F.col("a"), F.col("b"))).collect()]
    for value, (_, _, expected) in zip(got, cases):
        if expected is None:
            assert value is None
        else:
            assert value == pytest.approx(expected, abs=1e-10)


def test_keyed_join_letters(spark):
    nums = spark.createDataFrame([(i, n) for i, n in enumerate([1, 2, 3, 4, 5, 14, 236, None])],
                                 "num_id BIGINT, n INT")
    got = {r["key"]: (r["square"], r["letter"]) for r in derive_keyed(nums).collect() if r["key"] is not None}
    assert got[1] == (1, "A") and got[2] == (4, "D") and got[5] == (25, "Y")
    assert got[14] == (196, "Ą")
    assert got[236] == (55696, None)


def test_keyed_join_multiplies_and_drops(spark):
    left = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (None, 13)], "key BIGINT, left_id BIGINT")
    right = spark.createDataFrame([(1, 20), (1, 21), (3, 22), (None, 23)], "key BIGINT, right_id BIGINT")
    got = sorted(tuple(r) for r in keyed_join(left, right).collect())
    assert got == [(1, 10, 20), (1, 10, 21), (1, 11, 20), (1, 11, 21)]


def test_char_from_code_wraps(spark):
    df = spark.createDataFrame([(65,), (65536 + 66,), (0xD800,)], "c BIGINT")
    assert [r[0] for r in df.select(char_from_code(F.col("c"))).collect()] == ["A", "B", None]
