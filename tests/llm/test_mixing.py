import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm import mixing


def plain_targets(sizes):
    """Sizes of sources in order; shares are dealt again and again until no source is above its limit."""
    weights = [i % 3 + 1 for i in range(len(sizes))]
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        each = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if each * weights[i] >= 3 * sizes[i]}
        for i in over or open_:
            targets[i] = 3.0 * sizes[i] if over else each * weights[i]
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ -= over
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    rnd = random.Random(seed)
    sizes = [rnd.choice([0, 3, 50, 4000, rnd.randint(1, 10**6)]) for _ in range(rnd.randint(1, 12))]
    names = sorted(f"s{i:02}" for i in range(len(sizes)))
    names[-1] = None
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")).collect()}
    assert [got[n] for n in names] == pytest.approx(plain_targets(sizes))


def test_taken_words_meet_targets(documents, prose):
    rnd = random.Random(1)
    rows = [(prose(rnd.randint(0, 60), i), "en", rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    rows += [(None, "en", "a"), ("", "en", "b"), (prose(3000), "en", "c"), ("same", None, "a"), ("same", None, "a")]
    got = mixing.mix(documents(rows), group_rows=100).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sum(r["size"] for r in mine)}
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
    assert all(r.taken == r.repeats * r["size"] <= 3 * r["size"] for r in got)
    assert all(r["size"] == len((rows[r.doc_id][0] or "").split()) for r in got)
    heavy = [r.position for r in got if r.weight == 3 and r.repeats]
    light = [r.position for r in got if r.weight == 1 and r.repeats]
    assert sum(heavy) / len(heavy) > sum(light) / len(light)


def test_training_order_repeats_rows(documents):
    docs = documents([("one two", "en", "a"), ("x " * 50, "en", "b"), ("y", "en", "b"), (None, "en", "a")])
    mixed = mixing.mix(docs)
    read = mixing.in_training_order(docs, mixed)
    assert read.columns == docs.columns
    counts = {r.doc_id: r.repeats for r in mixed.collect()}
    ids = [r.doc_id for r in read.collect()]
    assert {i: ids.count(i) for i in counts} == counts and counts[3] == 0


def test_odd_tables(spark, documents):
    assert mixing.mix(documents([]).where("false")).count() == 0
    odd = spark.createDataFrame([(None, "a b", None, 1, 2), (1, " ", None, 1, 2), (1, " ", None, 1, 2)], "doc_id long, text string, source string, size int, weight int")
    assert sorted((r["size"], r.taken) for r in mixing.mix(odd).collect()) == [(0, 0), (0, 0), (2, 2)]


SCHEDULES = {"even": [(0.0, 2.0), (1.0, 2.0)], "late": [(0.5, 0.0), (1.0, 3.0)], "pause": [(0.0, 1.0), (0.2, 1.0), (0.2001, 0.0), (0.7, 0.0), (0.9, 5.0), (1.0, 0.0)],
             None: [(0.0, 4.0), (0.3, 1.0), (1.0, 0.0)], "nothing": [(0.0, 0.0), (1.0, 0.0)], "point": [(0.4, 1.0)]}


def test_moments_equal_a_numeric_integration(spark):
    points = [(source, at, rate) for source, listed in SCHEDULES.items() for at, rate in listed]
    schedules = mixing.integrated(spark.createDataFrame(points, "source string, at double, rate double"))
    shares = [i / 50 for i in range(51)]
    moments = schedules.select("source", F.explode(F.array(*map(F.lit, shares))).alias("share"), "schedule").select("source", "share", mixing.due(F.col("share"), F.col("schedule")).alias("due"))
    got = {(r.source, r.share): r.due for r in moments.collect()}
    assert {source for source, _ in got} == set(SCHEDULES) - {"nothing", "point"}
    times = np.linspace(0, 1, 1_000_001)
    for source in {source for source, _ in got}:
        rates = np.interp(times, *zip(*SCHEDULES[source], strict=True), left=0, right=0)
        demand = np.concatenate([[0], np.cumsum((rates[1:] + rates[:-1]) / 2)])
        for share in shares:
            assert np.interp(got[source, share], times, demand / demand[-1]) == pytest.approx(share, abs=1e-4)


def test_a_given_schedule_moves_its_source_only(spark, documents, prose):
    docs = documents([(prose(20, i), "en", "ab"[i % 2]) for i in range(400)])
    late = spark.createDataFrame([("a", 0.75, 1.0), ("a", 1.0, 1.0), ("unknown", 0.0, 1.0)], "source string, at double, rate double")
    usual, moved = ({r.doc_id: r for r in mixing.mix(docs, schedules=s).collect()} for s in (None, late))
    assert all(r.position >= 0.75 for r in moved.values() if r.source == "a" and r.repeats)
    assert all(r.position == usual[i].position for i, r in moved.items() if r.source == "b")
    assert {i: r.taken for i, r in moved.items()} == {i: r.taken for i, r in usual.items()}
