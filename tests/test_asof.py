"""As-of lookups against a direct search."""

import random

from pyspark.sql import functions as F

from dwellkit.operators.asof import as_of


def test_as_of_equals_a_direct_search(spark):
    rng = random.Random(4)
    # One key holds most rows, and many share a time.
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", ""])
    points = [(key(), rng.randrange(60), f"p{i}", i) for i in range(300)] + [("a", None, "never", -1)]
    queries = [(i, key(), rng.randrange(-5, 70)) for i in range(300)] + [(900, "a", None), (901, "nobody", 50)]
    p = spark.createDataFrame(points, "k string, at_point int, name string, n int")
    q = spark.createDataFrame(queries, "id int, k string, at int")
    for inclusive in (True, False):
        got = as_of(q, p, "at", "at_point", ["n", "at_point"], by=["k"], tie="name", inclusive=inclusive).collect()
        assert len(got) == len(queries)
        for r in got:
            fits = [(t, name, n) for k, t, name, n in points
                    if k == r.k and None not in (t, r.at) and (t <= r.at if inclusive else t < r.at)]
            assert (r.at_point, r.n) == ((max(fits)[0], max(fits)[2]) if fits else (None, None)), r


def test_as_of_without_keys(spark):
    times = spark.range(0, 100, 10).select(F.col("id").alias("t"))
    got = as_of(spark.range(25), times, "id", "t", ["t"]).collect()
    assert {r.id: r.t for r in got} == {i: i // 10 * 10 for i in range(25)}
