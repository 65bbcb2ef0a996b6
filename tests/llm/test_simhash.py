import random
from itertools import combinations

import numpy as np
import xxhash

from carepulse.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4:
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    return [root(i) for i in range(len(prints))]


def test_words_two_bits_apart_share_a_key():
    rnd = np.random.default_rng(1)
    words = rnd.integers(0, 1 << 23, 2000)
    for i, j in [(0, 0), *combinations(range(23), 2)]:
        a, b = simhash.segment_keys(words), simhash.segment_keys(words ^ (1 << i | 1 << j))
        assert ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] >= 0)).any(axis=(1, 2)).all()


def test_groups_equal_all_pairs(documents, prose):
    rnd = random.Random(3)
    rows = [None, "", "  \t\n", "One", "one", "One two three", prose(30_000), "É é É é É", "x " * 500]
    for seed in range(25):
        base = prose(rnd.choice([3, 40, 300]), seed).split()
        for _ in range(rnd.randint(1, 5)):
            copy = list(base)
            if rnd.random() < 0.7:
                copy[rnd.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = [plain_fingerprint(t) for t in rows]
    assert [got[i].fingerprint for i in range(len(rows))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(rows))] == plain_components(prints)


def test_chains_and_large_buckets_equal_all_pairs(spark):
    """Fingerprints a few bits apart, with buckets beyond the limit linked through the words between them."""
    rnd = random.Random(5)
    prints = [rnd.getrandbits(64) for _ in range(6)]
    for _ in range(120):
        near = rnd.choice(prints)
        for bit in rnd.sample(range(64), rnd.randint(1, 5)):
            near ^= 1 << bit
        prints.append(near)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    want = plain_components(prints)
    for limit in (50_000, 10):
        links = simhash.linked_fingerprints(frame, bucket_limit=limit).collect()
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for a, b in links)
        nodes = {r.node: r.component for r in simhash.connected_components(spark.createDataFrame(links), "a", "b").collect()}
        groups = [nodes.get(p, p) for p in signed]
        assert len(set(zip(groups, want, strict=True))) == len(set(groups)) == len(set(want))


def test_empty_table_and_odd_columns(spark, documents):
    assert simhash.near_duplicates(documents([]).where("false")).count() == 0
    odd = spark.createDataFrame([(None, "a b", 1), (7, "a b", 2), (7, "a b", 2)], "doc_id long, text string, fp long")
    got = simhash.near_duplicates(odd).collect()
    assert sorted(str(r.doc_id) for r in got) == ["7", "7", "None"] and {r.component_id for r in got} == {7}
