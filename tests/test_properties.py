"""Properties checked on generated inputs."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions import ratio_half_up, split_label

counts = st.lists(
    st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)).map(lambda p: (min(p), max(p))), min_size=1, max_size=60
)


def half_up(n: int, d: int, places: int = 4) -> float | None:
    if d == 0:
        return None
    scaled = Fraction(n, d) * 10**places
    return float(int(scaled + Fraction(1, 2))) / 10**places


@settings(max_examples=25, deadline=None)
@given(counts)
def test_ratio_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [half_up(n, d) for n, d in pairs]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(1, 2**62), min_size=1, max_size=200, unique=True))
def test_split_depends_on_the_key_alone(spark, ids):
    import hashlib

    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = {r.user_id: r.split for r in df.repartition(5).select("user_id", split_label(F.col("user_id")).alias("split")).collect()}
    for i in ids:
        bucket = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000
        assert got[i] == ("test" if bucket < 3000 else "train")
