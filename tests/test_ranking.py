import random

from shelfwise.operators.ranking import count_below


def test_count_below_matches_brute_force_with_ties_and_nulls(spark):
    rng = random.Random(7)
    values = [rng.choice([None, 0, 0, 0, 1, 2, 5, 5, 9]) if i % 3 else rng.randint(-50, 50)
              for i in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.b for r in count_below(df, "v", "b", ranges=7).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = None if v is None else sum(1 for w in present if w < v)
        assert got[i] == expected
