import random
import statistics

from parcelscope.operators.quantiles import exact_median


def test_exact_median_matches_statistics(spark):
    rnd = random.Random(7)
    rows = []
    # A hot group with many rows and repeated values, small groups, a null key
    # and null values; made up for the test.
    for _ in range(20_000):
        rows.append(("hot", float(rnd.choice([1, 2, 2, 3, 5, 8, 13])) + rnd.random() * (rnd.random() < 0.3)))
    for g in range(50):
        for _ in range(rnd.randint(1, 7)):
            rows.append((f"g{g}", rnd.uniform(-5, 5)))
    rows += [(None, 4.0), (None, 6.0), ("g0", None), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert abs(got[k] - statistics.median(values)) < 1e-12, k
