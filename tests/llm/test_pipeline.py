import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, documents, prose, scratch):
    # The personal data is made up for this test.
    copy = prose(400, 1)
    rows = [(prose(60, i), "en", "abc"[i % 3]) for i in range(60)] + [(copy, "en", "a")] * 3 + [("mail me at jo@mail.example now " + prose(50), "en", "b"), (None, None, None), ("12 34", "en", "a")]
    docs = documents(rows)
    docs.write.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.checkpoint(stage(spark, docs, scratch))
        seen[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in seen["language"]} == set(range(64))
    assert {r.doc_id for r in seen["near-duplicates"]} == set(range(64)) - {61, 62}
    assert not any("jo@mail" in r.text for r in seen["personal data"]) and all(len(r.text) == r.n_chars for r in seen["personal data"])
    assert len(seen["tokens"]) == len(seen["mixture"]) and all(r.n_tokens for r in seen["tokens"])
    assert corpus_pipeline.run(spark, scratch).count() == len(seen["tokens"])


def test_rows_without_or_with_equal_ids_are_kept_and_counted_once(spark, prose, scratch):
    texts = [prose(60, i) for i in range(40)]
    rows = [(None, texts[0], "en", "a", 1, 7)] * 3 + [(None, t, "en", "a", 1, 7) for t in texts[1:20]] + [(5, t, "en", "b", 1, 7) for t in texts[20:]]
    rows += [(5, texts[1], "en", "b", 1, 7), (9, None, None, None, None, None)]
    odd = "doc_id long, text string, lang string, source string, n_chars long, _row int"
    spark.createDataFrame(rows, odd).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.known_language(spark, docs, scratch)
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t, *_ in rows if t)
    kept = corpus_pipeline.one_of_each_group(spark, kept, scratch)
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    assert [r.doc_id for r in kept.collect() if r.text == texts[1]] == [5]
    mixed = corpus_pipeline.in_target_mixture(spark, corpus_pipeline.checkpoint(kept), scratch).collect()
    assert {r.text for r in mixed} <= set(texts) and {r["_row"] for r in mixed} == {7}
    # Source a has 19 texts of 60 words and b 21; they share all 40 by weights 1 and 2.
    assert abs(sum(r.source == "a" for r in mixed) - 40 / 3) <= 1 and abs(len(mixed) - 40) <= 1
    assert corpus_pipeline.run(spark, scratch).count() == len(mixed)


def test_texts_stay_in_place_while_copies_go(spark, documents, prose, scratch):
    """Even if Spark takes every table for a large one."""
    documents([(prose(60, i % 20), "en", "a") for i in range(25)]).write.parquet(f"{scratch}/documents.parquet")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        kept = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    finally:
        spark.conf.set(name, before)


def test_no_documents(spark, documents, scratch):
    documents([]).where("false").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
