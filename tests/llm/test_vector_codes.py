import numpy as np
import pytest

from leaselens.llm import vector_codes
from leaselens.llm.vector_codes import PARTS, compress_vectors, hilbert_order

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(vectors):
    """The same codes by comparing every part with every entry."""
    values = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int).reshape(len(vectors), PARTS, -1)
    books = values[:64].transpose(1, 0, 2).copy()

    def nearest(part):
        distance = ((values[:, part, None] - books[part]) ** 2).sum(2)
        return distance.argmin(1), distance.min(1)

    for _ in range(2):
        for part in range(PARTS):
            code = nearest(part)[0]
            for entry in set(code.tolist()):
                books[part, entry] = np.floor_divide(values[code == entry, part].sum(0), (code == entry).sum())
    found = [nearest(part) for part in range(PARTS)]
    return ["".join(f"{f[0][i]:02x}" for f in found) for i in range(len(vectors))], sum(f[1] for f in found).tolist(), books


@pytest.mark.parametrize("n, dims, spread", [(700, 64, 1.0), (300, 32, 0.01), (40, 16, 3.0), (130, 48, 1000.0)])
def test_codes_equal_those_of_a_full_comparison(spark, monkeypatch, n, dims, spread):
    monkeypatch.setattr(vector_codes, "TILE_VALUES", 100 * dims)
    rng = np.random.default_rng(n)
    centres = rng.normal(0, spread, (9, dims))
    vectors = (centres[rng.integers(0, 9, n)] + rng.normal(0, spread / 9, (n, dims))).astype(np.float32)
    vectors[n // 2:n // 2 + 5] = vectors[3]  # ties and repeated vectors
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want_codes, want_errors, want_books = plain_codes(vectors)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == list(zip(range(n), want_codes, want_errors))
    assert (books == want_books).all()


def test_odd_rows_are_left_out_and_repeated_ones_kept(spark):
    good = [0.5] * 16
    rows = [(1, good, None), (1, good, None), (2, None, 1), (3, [None] + good[1:], 1), (4, [float("nan")] + good[1:], 1),
            (5, [float("inf")] + good[1:], 1), (6, [], 1), (7, good[1:], 1), (8, good * 2, 1), (None, [-0.5] * 16, 1), (9, [1e30] * 16, 1)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS code", "1 AS error")
    codes, books = compress_vectors(table)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in codes.collect()) == [(0, "02" * 16, 0), (1, "00" * 16, 0), (1, "00" * 16, 0)]
    assert books.shape == (16, 3, 1)
    codes, books = compress_vectors(table.limit(0))
    assert codes.collect() == [] and books.size == 0


def test_the_curve_visits_neighbours_in_turn():
    points = np.array([(x, y) for x in range(1024) for y in range(0, 1024, 1023)] + [(x, y) for x in (5, 6) for y in range(1, 1023)])
    square = np.array([(x, y) for x in range(32) for y in range(32)]) * 33
    steps = np.abs(np.diff(square[hilbert_order(square)], axis=0)).sum(1)
    assert (steps == 33).all()
    assert sorted(hilbert_order(points)) == list(range(len(points)))
