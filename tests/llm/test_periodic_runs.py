import random

from shelfwise.llm.periodic import periodic_runs
from shelfwise.llm.queries import run_digests


def runs_one_by_one(w):
    """Every maximal run by trying all periods, shortest first."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(i + 1, j)
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_a_search_of_all_periods(spark):
    random.seed(5)
    texts = [None, "", " \t\n", "a", "b " * 5, "b " * 6, "x  " + "p q\n" * 4, "ä b " * 4 + "ä", "a a " * 6]
    for _ in range(400):
        words = []
        while len(words) < random.randrange(80):
            words += random.choices("abcd"[:random.randrange(1, 5)], k=random.randrange(1, 7)) * random.choice([1, 1, 2, 4, 6])
        texts.append(" ".join(words))
    rows = periodic_runs(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string"))
    assert rows.count() == len(texts)
    for r in rows.collect():
        words = (texts[r.doc_id] or "").encode().split()
        runs = runs_one_by_one(words)
        assert [tuple(x) for x in r.runs] == runs
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        assert r.collapsed == b" ".join(kept).decode()


def test_one_very_long_text(spark):
    text = "u v w " * 200_000 + "end"
    (row,) = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(x) for x in row.runs] == [(0, 600_000, 3)] and row.collapsed == "u v w end"


def test_digests_of_texts_without_runs_and_of_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "a b"), (3, "c " * 7 + "d d d d d d d")], "doc_id long, text string")
    rows = sorted(run_digests(docs).collect(), key=lambda r: r.doc_id)
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in rows] == [
        (0, None, None, None, None)] * 3 + [(2, 0, 7, 1, 7000)]
    assert rows[0] == rows[1] and rows[0].runs_sha256 == rows[2].runs_sha256 != rows[3].runs_sha256
    assert run_digests(docs.where("doc_id > 5")).count() == 0
