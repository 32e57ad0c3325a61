import random

import pytest

from shelfwise.llm import spans
from shelfwise.llm.spans import drop_copied_spans


def kept_words(docs, width):
    """What each (doc_id, text) keeps, from the first document of every window."""
    first, words = {}, [(i, (t or "").encode().split()) for i, t in docs]
    for i, w in words:
        for k in range(len(w) - width + 1 if i is not None else 0):
            window = tuple(w[k:k + width])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - width + 1) if i is not None and first[tuple(w[k:k + width])] < i for j in range(k, k + width)}
        out.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


@pytest.mark.parametrize("width, letters", [(13, "abcdefgé"), (5, "ab"), (13, "a")])
def test_copied_spans_equal_a_search_of_all_windows(spark, width, letters):
    random.seed(6)
    word = lambda: "".join(random.choices(letters, k=random.randrange(1, 6)))
    passage = [word() for _ in range(60)]
    texts = [[word() for _ in range(random.randrange(90))] for _ in range(60)]
    for _ in range(60):  # made-up copies: whole texts, parts of them, and a passage that many share, some with a changed word
        w = list(random.choice(texts + [passage] * 20))
        i = random.randrange(len(w) + 1)
        w = random.choice([w, w[i:], w[:i], w[:i] + [word()] + w[i:], w[i:] + w[:i], w[:i] + passage[5:45] + w[i:]])
        texts.append(w)
    docs = list(enumerate(random.choice([" ", "  ", "\n"]).join(w) for w in texts))
    docs += [(200, None), (201, ""), (202, " "), (None, docs[3][1]), docs[7], (9, docs[90][1]), (-5, " ".join(passage[20:50]))]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_words int").repartition(7)
    found = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in drop_copied_spans(frame, width).collect()), key=repr)
    assert found == sorted(kept_words(docs, width), key=repr)


def test_passages_that_lie_apart_in_documents_stored_twice(spark):
    one, two = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    docs = [(1, f"{one} {two}"), (2, f"{one} x y {two}")] * 2
    found = drop_copied_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == sorted(kept_words(docs, 13))


def test_copies_of_whole_texts_store_no_paths(spark, workdir, monkeypatch):
    monkeypatch.setattr(spans, "new_workspace", lambda spark, label: workdir)
    texts = [" ".join(f"{c}{k}" for k in range(60)) for c in "abc"] + ["too short to be a copy", "", None]
    docs = [(i, texts[i % 6]) for i in range(30)] + [(3, texts[3]), (None, texts[0])]
    found = drop_copied_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found), key=repr) == sorted(kept_words(docs, 13), key=repr)
    assert spark.read.parquet(f"{workdir}/paths").count() == 0


def test_no_documents(spark):
    assert drop_copied_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
