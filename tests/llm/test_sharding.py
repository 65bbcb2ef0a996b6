import zlib
from collections import Counter

from carepulse.llm import sharding


def test_every_row_has_one_place_in_even_shards(spark, documents, prose):
    rows = [None, "", "same", "same", prose(20_000)] + [prose(i % 40, i) for i in range(995)]
    docs = documents(rows)
    got = sharding.shuffled_shards(docs, shards=24, bucket_bytes=20_000).collect()
    assert sorted((r.doc_id, r.text or "", r.n_chars or 0) for r in got) == sorted((r.doc_id, r.text or "", r.n_chars or 0) for r in docs.collect())
    counts = Counter(r.shard for r in got)
    assert set(counts) == set(range(24)) and max(counts.values()) - min(counts.values()) <= 1
    for shard in range(24):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(counts[shard]))
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.slot, r.shard))]
    neighbours = sum(abs(a - b) == 1 for a, b in zip(order, order[1:], strict=False))
    assert neighbours < 20


def test_written_shards_hold_the_texts_in_slot_order(spark, documents, scratch):
    docs = documents([f"text {i}" for i in range(50)])
    sharding.write_shards(sharding.shuffled_shards(docs, shards=3), f"{scratch}/shards")
    rows = spark.read.parquet(f"{scratch}/shards").collect()
    assert {r.text for r in rows} == {f"text {i}" for i in range(50)}
    for shard in range(3):
        slots = [r.slot for r in spark.read.parquet(f"{scratch}/shards/shard={shard}").collect()]
        assert slots == list(range(len(slots)))


def test_odd_rows(spark, documents, scratch):
    assert sharding.shuffled_shards(documents([]).where("false")).count() == 0
    odd = spark.createDataFrame([(None, "a", 5, 6), (1, None, 5, 6), (1, None, 5, 6)], "doc_id long, text string, shard int, bucket int")
    got = sharding.shuffled_shards(odd, shards=2).collect()
    assert len(got) == 3 and {r.bucket for r in got} == {6} and sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0)]
    documents(["é", None]).write.parquet(f"{scratch}/documents.parquet")
    digest = {r.doc_id: r for r in sharding.document_shards(spark, scratch).collect()}
    assert (digest[0]["size"], digest[0].text_crc32) == (10, zlib.crc32("é".encode())) and digest[1]["size"] == 8
