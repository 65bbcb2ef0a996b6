import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm import neighbours, vector_groups

ROWS = "vec_id long, embedding array<float>, label int"


def clustered(n, width, seed, spread=0.12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 8, width))
    out = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, width)) * spread * rng.integers(0, 3, (n, 1)) / 2
    return out * rng.uniform(0.5, 2, (n, 1))


def table(spark, vectors, labels, odd=()):
    rows = [(i, v.astype(np.float32).tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame([*rows, *odd], ROWS)


ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] + [1.0] * 15, 1), (9005, [1.0, 2.0], 1), (9006, [], 1)]


def test_neighbours_recall_and_scores(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 16)).astype(np.float32).astype(float)
    frame = table(spark, vectors, np.ones(3000), ODD)
    got = neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), k=20, shard_rows=1000, query_rows=64).collect()
    assert {r.query_id for r in got} == set(range(0, 3000, 20)) and len(got) == 150 * 20
    found = 0
    for q in range(0, 3000, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        scores = vectors @ vectors[q]
        assert [r.rank for r in mine] == list(range(1, 21)) and q not in {r.vec_id for r in mine}
        assert [r.score for r in mine] == pytest.approx([scores[r.vec_id] for r in mine]) == sorted((r.score for r in mine), reverse=True)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        found += len(set(order) & {r.vec_id for r in mine})
    assert found >= 0.95 * 150 * 20


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(1)
    table_ = rng.integers(0, 1 << 16, (500, 4)).astype(np.uint16)
    index = neighbours.SubstringIndex(table_)
    for radius in (0, 5, 22, 30):
        rows, distance = index.within(table_[7], radius)
        true = np.bitwise_count(table_ ^ table_[7]).sum(axis=1)
        assert rows.tolist() == np.flatnonzero(true <= radius).tolist() and distance.tolist() == true[rows].tolist()


def test_few_vectors_ties_and_empty_tables(spark):
    frame = spark.createDataFrame([(i, [1.0, 0.0], 1) for i in (5, 3, 20)] + [(None, [1.0, 1.0], 1)], ROWS)
    got = neighbours.nearest(frame, frame.where("vec_id = 20")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(3, 1.0), (5, 1.0)]
    assert neighbours.nearest(frame.where("false"), frame).count() == 0
    assert neighbours.nearest(frame, frame.where("false")).count() == 0


@pytest.mark.parametrize("shard_rows", [8192, 150])
def test_groups_equal_all_pairs(spark, shard_rows):
    vectors = clustered(900, 16, 2)
    vectors[10:40] = vectors[10]
    labels = np.random.default_rng(3).integers(0, 3, 900)
    labels[10:60] = 0
    frame = table(spark, vectors, labels, [*ODD, (9007, vectors[10].tolist(), None)])
    got = {r.vec_id: r for r in vector_groups.near_duplicates(frame, shard_rows=shard_rows).collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    component = np.arange(900)
    for _ in range(900):
        new = np.minimum(component, np.where(links, component, 900).min(axis=1))
        if (new == component).all():
            break
        component = new
    assert sum(got[i].n_links for i in range(900)) >= 0.99 * links.sum()
    assert all(got[i].n_links <= links[i].sum() for i in range(900))
    assert np.mean([got[i].component_id == component[i] for i in range(900)]) >= 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in range(9001, 9008))


def test_links_of_small_groups_count_beside_a_large_one():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(201, 16))
    vectors = np.concatenate([np.repeat(centres[:1], 600, axis=0), np.repeat(centres[1:], 2, axis=0)])
    vectors += rng.normal(size=vectors.shape) * 0.02
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = vector_groups.SmallWorld(vectors)
    pairs = set(range(601, 1000, 2))
    for row, links in graph.levels[0].items():  # one of each pair can't be reached any more
        graph.levels[0][row] = [r for r in links if r not in pairs]
    graph.audit(0.93)
    found = [len(graph.within(v, 0.93)) for v in vectors]
    assert found == (vectors @ vectors.T >= 0.93).sum(axis=1).tolist()


def test_groups_of_an_empty_table(spark):
    assert vector_groups.near_duplicates(spark.createDataFrame([], ROWS)).count() == 0
