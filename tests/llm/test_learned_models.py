import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import quality
from shelfwise.llm.nearest import nearest
from shelfwise.llm.queries import URL_RULES, score_toxicity, table
from shelfwise.llm.toxicity import segments
from shelfwise.llm.url_filter import judge_urls


def test_segments_are_the_best_ones():
    rng = np.random.default_rng(3)
    for _ in range(100):
        s = rng.integers(-4, 4, 25).astype(float)
        best = max(s[i:j].sum() for i in range(25) for j in range(i + 1, 26))
        found = segments(s)
        assert max((x for _, _, x in found), default=min(best, 0)) == pytest.approx(max(best, 0)) or best <= 0
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = score_toxicity(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.95


def test_quality_without_labels_agrees_with_labels(spark, data_root):
    docs = table(spark, f"{data_root}/sf0.1", "documents").select("doc_id", "text")
    rows = quality.score_quality(docs, quality.train(docs)).join(table(spark, f"{data_root}/sf0.1", "labels"), "doc_id").toPandas()
    kept = rows.quality_score >= 0.5
    assert kept[rows.quality == 1].mean() > 0.98 and kept[rows.quality == 0].mean() < 0.2


def test_nearest_recall_and_exact_scores(spark, data_root):
    vectors = table(spark, f"{data_root}/sf0.1", "embeddings")
    odd = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64), (-4, [None] * 64)],
                                "vec_id long, embedding array<float>")
    both = vectors.select("vec_id", "embedding").union(odd)
    found = nearest(both, both.where("vec_id % 20 = 0")).toPandas()
    data = vectors.select("vec_id", "embedding").orderBy("vec_id").toPandas()
    ids, x, hits, n = data.vec_id.to_numpy(), np.stack(data.embedding.tolist()).astype(float), 0, 0
    for query, own in found.groupby("query_id"):
        q = int(np.searchsorted(ids, query))
        score = x @ x[q]
        score[q] = -np.inf
        assert np.allclose(own.score, score[np.searchsorted(ids, own.vec_id)], atol=1e-12)
        hits += len(set(own.vec_id) & set(ids[np.argsort(-score, kind="stable")[:20]]))
        n += 20
    assert found.vec_id.min() >= 0 and hits / n >= 0.9


def test_nearest_with_ties_and_repeated_rows(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 2, (300, 6)).astype(float)  # few different vectors, so most scores tie
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    other = [(k, (1 - x[k]).tolist()) for k in range(0, 300, 30)]  # one id with two vectors
    vectors = spark.createDataFrame(rows + rows + other, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 30 = 7"), k=20, parts=1).collect()
    expected = []
    for q in range(7, 300, 30):
        score = x @ x[q]
        for k, v in other:
            score[k] = max(score[k], np.array(v) @ x[q])
        order = [i for i in np.lexsort((np.arange(300), -score)).tolist() if i != q and x[i].any()][:20]
        expected += [(q, rank, i, score[i]) for rank, i in enumerate(order, 1)] if x[q].any() else []
    assert sorted(map(tuple, found)) == expected


def test_url_rules_and_unwanted_names(spark):
    urls = ["http://A.example.ORG/es/1", "http://example.org/en/12?x", "http://example.org/en/2", "http://x.com/de/", None, "none",
            "https://cheappills.example.net/en/1", *(f"https://news{k}.example.net/en/{k}" for k in range(40)),
            *(f"https://casino-win.example.net/en/{k}" for k in range(4)), "http://x.net#a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, URL_RULES).collect()}
    assert rows[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert rows[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert rows[2][2:] == ("org/", "allow") and rows[3][2:] == ("com/de/", "block")
    assert rows[4] == rows[5] == ("", "", None, "allow")
    assert rows[6][3] == "block" and rows[7][3] == "allow" and rows[len(urls) - 2][3] == "block"
    assert rows[len(urls) - 1][:2] == ("x.net", "")


def test_names_are_split_whatever_the_number_of_urls(spark):
    # Made-up hosts.
    names = ["cheappills", "casinowin", "freebets", "bestcasino", "onlinepoker"]
    plain = ["roads", "alphabet", "essex", "soundtrack"]
    urls = [f"http://{n}.com/en/{k}" for n in names + plain for k in range(3)]
    urls += [f"http://garden{k % 7}.example.com/page/{k}" for k in range(12000)]
    urls += [f"http://{''.join(chr(97 + k // 26 ** i % 26) for i in range(3))}qz.org/en/{k}" for k in range(6000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = {r.host: r.verdict for r in judge_urls(pages, {}).where("page_id < 27").collect()}
    assert judged == {**{f"{n}.com": "block" for n in names}, **{f"{n}.com": "allow" for n in plain}}


def test_empty_tables(spark):
    none = spark.createDataFrame([(1, "a")], "doc_id long, text string").where(F.lit(False))
    assert quality.score_quality(none, quality.train(none)).count() == 0
    vectors = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>").where(F.lit(False))
    assert nearest(vectors, vectors).count() == 0


def test_rows_are_reordered_within_their_own_memory():
    x, order = np.arange(700.0).reshape(5, 140), np.array([3, 0, 4, 1, 2])
    expected = x[order]
    assert quality.reordered(x, order) is x and (x == expected).all()
