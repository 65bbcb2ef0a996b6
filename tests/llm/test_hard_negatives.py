import numpy as np
import pytest

from carepulse.llm import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int"


def plain(rows, anchors, positives=5, negatives=10):
    """Pairs and their negatives, from all scores."""
    usable = [(i, [int(np.floor(float(x) * 256)) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, a, own in (r for r in usable if r[0] in anchors):
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, label) for i, v, label in usable if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [s for s in scored if s[2] != own and 30 * -best <= 100 * -s[0] <= 90 * -best][:negatives]
            out += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("large", [1.0, 1e5])
def test_equal_to_all_scores(spark, large):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * 2
    data = (centres[rng.integers(0, 12, 700)] + rng.normal(size=(700, 8)) * 0.3).astype(np.float32) * np.float32(large)
    data[500:] = data[3]  # many ties
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(data, rng.integers(0, 4, 700), strict=True))]
    rows += [(1000, None, 1), (1001, [None] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, rows[0][1], None), (None, rows[0][1], 1)]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 25 = 0"), shard_rows=200, anchor_rows=10)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, set(range(0, 1100, 25)))


def test_far_cells_are_not_visited():
    rng = np.random.default_rng(6)
    centres = np.eye(8) * 1000
    vectors = np.repeat(centres, 2000, axis=0) + rng.integers(-3, 4, (16_000, 8))
    books = [hard_negatives.codebook(vectors[:, :4], 16), hard_negatives.codebook(vectors[:, 4:], 16)]
    cells = hard_negatives.Cells(np.arange(16_000), np.zeros(16_000), vectors, books)
    seen = [rows for rows, bound in cells.visit(vectors[0]) if bound > 500_000]
    assert sum(map(len, seen)) < 4000


def test_odd_tables(spark):
    make = lambda rows: spark.createDataFrame([(*r, 1, 1) for r in rows], VECTORS + ", id int, width int")
    mine = lambda t: sorted(tuple(r) for r in hard_negatives.hard_negatives(t, t).collect())
    assert mine(make([])) == []
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [0.5, 0.0], 2), (4, [0.5, 0.0], 2)]
    assert mine(make(rows)) == plain(rows, {1, 2, 3, 4})
    assert mine(make([*rows, *rows[:2], (9, [4.0], 1), (10, [4.0], 1), (11, [], 1)])) == plain(rows, {1, 2, 3, 4})
