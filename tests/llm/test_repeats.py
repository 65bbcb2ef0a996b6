import random
from collections import Counter

import pyarrow as pa
import pytest

from carepulse.llm import repeats


def plain(texts):
    """Kept bytes and number of removed runs, from all strings of 400 bytes."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if counts[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        runs = sum(1 for i, x in enumerate(gone) if x and (i == 0 or not gone[i - 1]))
        out.append((bytes(b for b, x in zip(d, gone, strict=True) if not x), runs))
    return out


def made_up(prose):
    rnd = random.Random(7)
    passages = [prose(rnd.randint(30, 300), 900 + i) for i in range(12)]
    rows = [None, "", "short", "é" * 700, "ab" * 600, prose(20_000, 1), passages[0], passages[0][:399], passages[0][-400:], passages[0][5:406]]
    for seed in range(60):
        parts = [prose(rnd.randint(0, 80), seed)]
        for _ in range(rnd.randint(0, 3)):
            passage = rnd.choice(passages)
            a = rnd.randint(0, len(passage) // 3)
            parts += [passage[a: a + rnd.choice([350, 399, 400, 401, 450, 2000])], prose(rnd.randint(0, 40), 100 + seed)]
        rows.append(rnd.choice([" ", "", "\n"]).join(parts))
    return rows


@pytest.mark.parametrize("limit", [500_000, 3])
def test_equal_to_all_strings_of_400_bytes(spark, documents, prose, limit):
    rows = made_up(prose)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10 if limit < 10 else 10_000)
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(rows), bucket_limit=limit).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, (kept, runs) in enumerate(plain(rows)):
        assert (bytes(got[i].kept), len(got[i].spans)) == (kept, runs), i


def test_long_texts_in_pieces_have_the_same_anchors(prose, monkeypatch):
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([prose(9000), prose(50)])], ["row", "text"])
    whole = sorted(tuple(r.values()) for b in repeats._anchored([batch]) for r in b.to_pylist())
    monkeypatch.setattr(repeats, "PIECE", 5000)
    assert sorted(tuple(r.values()) for b in repeats._anchored([batch]) for r in b.to_pylist()) == whole


def test_odd_tables(spark, documents, prose):
    assert repeats.remove_repeats(documents([]).where("false")).count() == 0
    text = prose(200)
    odd = spark.createDataFrame([(None, text, 1), (3, text + "x", 1), (3, text + "x", 1)], "doc_id long, text string, row int")
    assert [bytes(r.kept) for r in repeats.remove_repeats(odd).collect()] == [b""] * 3
