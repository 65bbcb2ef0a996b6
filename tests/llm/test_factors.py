import random

import numpy as np
import pytest

from carepulse.llm import factors


def plain(rows):
    """Kept words of (id, text) rows, from all windows of 13 words."""
    first, documents = {}, [(1 << 62 if i is None else i, (t or "").encode().split()) for i, t in rows]
    for doc, words in documents:
        for at in range(len(words) - 12):
            window = tuple(words[at: at + 13])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, words in documents:
        gone = set()
        for at in range(len(words) - 12):
            if first[tuple(words[at: at + 13])] < doc:
                gone.update(range(at, at + 13))
        out.append(b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def made_up(prose):
    rnd = random.Random(3)
    passages = [prose(rnd.randint(13, 90), 500 + i) for i in range(9)] + ["one two " * 20, "same " * 30]
    rows = [None, "", "short", " one word", prose(3000, 1), " ".join(passages[:6]), passages[0], passages[0]]
    for seed in range(150):
        parts = []
        for part in range(rnd.randint(1, 4)):
            words = rnd.choice(passages).split()
            at = rnd.randint(0, len(words) // 2)
            parts += [prose(rnd.randint(0, 12), 1000 * part + seed), *words[at: at + rnd.choice([11, 12, 13, 14, 25, 90])]]
        rows.append(rnd.choice([" ", "\n", "\t ", "  "]).join(parts))
    return rows


@pytest.mark.parametrize("limit", [500_000, 3])
def test_equal_to_all_windows_of_13_words(spark, documents, prose, limit):
    rows = made_up(prose)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10 if limit < 10 else 10_000)
    got = {r.doc_id: r for r in factors.remove_copied(documents(rows).repartition(5), bucket_limit=limit).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, kept in enumerate(plain(enumerate(rows))):
        assert got[i].kept == kept, i
        words = (rows[i] or "").encode().split()
        assert got[i].n_words == len(words)
        assert len(words) - sum(f.length for f in got[i].factors) == len(kept.encode().split())
        for f in got[i].factors:
            source = rows[f.source].encode().split()[f.source_start: f.source_start + f.length]
            assert f.source < i and words[f.start: f.start + f.length] == source


def test_words_across_pieces_have_the_same_hashes(prose, monkeypatch):
    data = np.frombuffer(f"  {prose(300)} {'x' * 500}\n{prose(20)}".encode(), np.uint8)
    whole = factors.word_hashes(data)
    monkeypatch.setattr(factors, "PIECE", 64)
    for a, b in zip(whole, factors.word_hashes(data), strict=True):
        assert a.tolist() == b.tolist()


def test_the_factor_that_reaches_farthest_is_taken():
    copied = [(0, 13, 1, 0), (5, 13, 1, 5), (2, 30, 2, 7), (60, 13, 3, 0)]
    assert factors.parse(copied) == [(0, 18, 1, 0), (18, 14, 2, 23), (60, 13, 3, 0)]


def test_odd_tables(spark, documents, prose):
    assert factors.remove_copied(documents([]).where("false")).count() == 0
    text = prose(40)
    rows = [(None, text), (None, text), (7, text), (7, text), (9, text + " more"), (None, None)]
    odd = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id int, text string, row int, doc string")
    got = factors.remove_copied(odd)
    assert got.schema["doc_id"].dataType.simpleString() == "int"
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.kept) for r in got.collect()), key=key) == sorted(zip([i for i, _ in rows], plain(rows), strict=True), key=key)
