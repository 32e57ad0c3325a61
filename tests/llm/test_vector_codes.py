import numpy as np
import pytest

from shelfwise.llm.vector_codes import Grid, compress_vectors


def codes_one_by_one(x, parts, entries, rounds):
    pieces = np.split(x, parts, axis=1)
    books = [p[:entries].copy() for p in pieces]
    for turn in range(rounds + 1):
        nearest = [((p[:, None] - b) ** 2).sum(axis=2) for p, b in zip(pieces, books)]
        for p, b, d in zip(pieces, books, nearest if turn < rounds else []):
            for e in set(d.argmin(axis=1)):
                b[e] = p[d.argmin(axis=1) == e].sum(axis=0) // (d.argmin(axis=1) == e).sum()
    return np.stack(books), np.stack([d.argmin(axis=1) for d in nearest], axis=1), sum(d.min(axis=1) for d in nearest)


@pytest.mark.parametrize("spread, size", [(0.01, 1.0), (0.5, 1.0), (0.0, 1.0), (0.3, 20_000.0)])
def test_codes_equal_a_comparison_with_all_entries(spark, spread, size):
    rng = np.random.default_rng(7)
    x = (rng.normal(size=(12, 8))[rng.integers(0, 12, 300)] + spread * rng.normal(size=(300, 8))) * size
    x[5], x[250] = x[4], x[4]  # ties
    odd = [(-1, None, 0), (-2, [float("nan")] * 8, 0), (-3, [None] * 8, 0), (-4, [float("inf")] * 8, 0), (900, [1.0] * 4, 0)]
    rows = [(i, v, i % 3) for i, v in enumerate(x.tolist())] + odd
    books, coded = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, code int").repartition(5), 2, 16, 3)
    expected, codes, errors = codes_one_by_one(np.floor(x * 1024).astype(np.int64), 2, 16, 3)
    found = sorted(coded.collect(), key=lambda r: r.vec_id)
    assert (books == expected).all()
    assert [r.code for r in found] == codes.tolist() and [r.error for r in found] == errors.tolist()


def test_cells_leave_few_entries_to_compare():
    rng = np.random.default_rng(8)
    entries = rng.integers(-4000, 4000, (256, 4))
    grid, x = Grid(entries), np.repeat(entries, 40, axis=0) + rng.integers(-3, 4, (256 * 40, 4))
    assert (grid.nearest(x)[0] == ((x[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert np.mean([len(m) for m in grid.memo.values()]) < 10


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0])] * 2, "vec_id long, embedding array<float>")
    assert [(r.code, r.error) for r in compress_vectors(rows, 2)[1].collect()] == [([0, 0], 0)] * 2
    assert compress_vectors(rows.where("vec_id > 1"), 2)[1].count() == 0
    with pytest.raises(ValueError):
        compress_vectors(rows, 4)
