import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_line_copies, drop_string_copies, keep_one_of_each_group
from shelfwise.llm.groups import connected_components
from shelfwise.llm.lines import drop_repeated_lines
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.repeats import VALUES, StringHashes, drop_repeats
from shelfwise.llm.simhash import BITS, find_within, simhash
from shelfwise.session import cut_lineage


def corpus(seed):
    """Made-up documents with exact copies, near copies, shared passages, nulls and very short texts."""
    random.seed(seed)
    word = lambda: "".join(random.choices("abcdeé", k=random.randrange(2, 7)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(random.randrange(1, 150))) for _ in range(60)]
    for _ in range(25):
        words = random.choice(texts).split(" ")
        words[random.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [t + " " + passage + word() for t in texts[:8]] + texts[:5] + [None, "", " ", "Ab c", "aB\tc", "x" * 900]
    return dict(enumerate(texts))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")


def test_near_duplicates_equal_all_pairs(spark):
    texts = corpus(1)
    sets, parent = {}, {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
        parent[i] = i
    for i in texts:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = parent[i], parent[j]
                parent = {k: min(a, b) if v in (a, b) else v for k, v in parent.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, texts), 3, 85).collect()}
    assert found == {i: (len(sets[i]), parent[i], parent[i] == i) for i in texts}


@pytest.mark.parametrize("crowd", [20_000, 4, 1])
def test_repeated_strings_equal_a_count_of_all_strings(spark, crowd):
    texts, length, seen = {i: (t or "").encode() for i, t in corpus(2).items()}, 200, {}
    for t in texts.values():
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    for r in drop_repeats(frame(spark, corpus(2)), length, crowd).collect():
        t = texts[r.doc_id]
        gone = {k for i in range(len(t) - length + 1) if seen[t[i:i + length]] > 1 for k in range(i, i + length)}
        assert r.kept == bytes(b for k, b in enumerate(t) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(t), len(gone), len([k for k in gone if k - 1 not in gone]))


def test_later_copies_of_line_runs_go(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\nb\nc\nd\ny", 3: "b\nc", 4: None, 5: "", 6: "q\nq\nq\nq\nq", 7: "a\n\nb\nc\nz"}
    rows = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, texts), 3).collect()}
    assert rows == {1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc", 4: None, 5: "", 6: "q", 7: "z"}


def test_later_copies_of_long_passages_on_few_lines_go(spark):
    one, half, other = (" ".join(f"{w}{k}" for k in range(n)) for w, n in (("a", 51), ("b", 30), ("c", 30)))
    short = " ".join(f"d{k}" for k in range(50))
    texts = {1: f"{one}\nx", 2: f"y\n{one}", 3: f"{half}\n{other}\nz", 4: f"v\n{half}\n\n{other}", 5: f"{half}\nw",
             6: f"{short}\n1", 7: f"{short}\n2"}
    rows = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, texts), 3).collect()}
    assert rows == {**texts, 2: "y", 4: "v"}
    # Runs of three lines are of no length that doubling passes.
    three = "\n".join(" ".join(f"{w}{k}" for k in range(20)) for w in "efg")
    rows = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, {1: three, 2: f"h\n{three}"}), 5).collect()}
    assert rows == {1: three, 2: "h"}


def test_a_document_stored_twice_stays_once(spark):
    texts = {k: " ".join(f"{w}{i}" for i in range(80)) for k, w in enumerate("abc")}
    docs = frame(spark, texts).select("doc_id", "text")
    docs = docs.union(docs.where("doc_id = 1"))
    for stage in (drop_line_copies, keep_one_of_each_group, drop_string_copies):
        docs = cut_lineage(stage(spark, docs, ""))
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted(texts.items())


def test_fingerprints_within_a_radius_equal_all_pairs(spark):
    random.seed(4)
    marks = [random.getrandbits(BITS) for _ in range(40)]
    marks += [m ^ (1 << random.randrange(BITS)) ^ (1 << random.randrange(BITS)) for m in marks] + [m ^ 0b1111111 for m in marks]
    index = spark.createDataFrame([(f"{m:0{BITS // 4}x}",) for m in marks] + [(None,)], "fingerprint string")
    found = {(r.query, r.fingerprint) for r in find_within(index, index, radius=3, blocks=4 * 2).collect()}
    assert found == {(f"{a:0{BITS // 4}x}", f"{b:0{BITS // 4}x}") for a in marks for b in marks if (a ^ b).bit_count() <= 3}


def test_equal_texts_have_equal_fingerprints(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a b c"), (4, "a b c"), (5, "a b d")], "doc_id long, text string")
    f = {r.doc_id: r.f for r in df.select("doc_id", simhash("text").alias("f")).collect()}
    assert f[1] == f[2] == "0" * (BITS // 4) and f[3] == f[4] != f[5]


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 30)] + [(50, 60), (70, 60), (80, 80)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(31)}, 50: 50, 60: 50, 70: 50}


def test_empty_tables(spark):
    none = frame(spark, {1: "a"}).where(F.lit(False))
    assert near_duplicates(none).count() == drop_repeats(none).count() == drop_repeated_lines(none).count() == 0


def test_hashes_of_a_long_text_leave_no_tables_behind():
    def kept():
        return sum(x.nbytes for x in vars(StringHashes).values() if isinstance(x, np.ndarray))

    data, before = np.random.default_rng(1).integers(0, 256, 1 << 20, np.uint8), kept()
    far = StringHashes(data, VALUES[0]).of(np.array([900_000]), 200)
    assert far == StringHashes(data[900_000:900_200], VALUES[0]).of(np.array([0]), 200)
    assert kept() == before
