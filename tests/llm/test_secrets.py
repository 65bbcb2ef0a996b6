import hashlib

from carepulse.llm import secrets

# All credentials below are made up for these tests.
HEX = "0123456789abcdef01234567"
LIVE, COPIED = "Zx9kQ2mT7vB4nL8pR3wY", "Ab1Cd2Ef3Gh4Ij5Kl6Mn"


def test_base_spans():
    text = f'é password="abc" API-key token : s3cret/x= AKIA{"A1" * 8} AKIAXX {HEX} ſecret=longenough APIKEY=abcdef secret=token:abcdefgh'
    found = [(secrets.KINDS[k], text[a:b]) for a, b, k, _ in secrets.candidates(text)]
    assert found == [("assign", "token : s3cret/x="), ("access", "AKIA" + "A1" * 8), ("hex", HEX), ("assign", "APIKEY=abcdef")]


def test_copied_values_are_told_from_live_ones(documents):
    rows = [(f"use {COPIED} here token={COPIED}x", "en", "a"), (f"{COPIED} token={COPIED}x", "en", "b"), (f"key {LIVE}", "en", "c"),
            (f"again {LIVE}", "en", "c"), (None, "en", "a"), ("", None, None), (f"token={COPIED}y " + "w " * 50_000, "en", None),
            (f"{COPIED} token={COPIED}x", "en", "d")]
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(documents(rows)).collect()}
    assert [(s.kind, s.live, s.owners) for s in got[0]] == [("assign", False, 3)]
    assert [(s.kind, s.live, s.owners, s.repositories) for s in got[2]] == [("random", True, 1, 2)]
    assert got[4] == got[5] == [] and [s.live for s in got[6]] == [True]


def test_repositories_and_owners_count_together(documents):
    rows = [(f"key {LIVE}", "en", "a"), (f"key {LIVE}", "en", "b"), *[(f"{COPIED} token={COPIED}x", "en", "a")] * 11]
    got = {r.doc_id: r.secrets for r in secrets.find_secrets(documents(rows)).collect()}
    assert [(s.kind, s.live, s.owners, s.repositories) for s in got[0]] == [("random", True, 2, 2)]
    assert [(s.kind, s.live, s.owners, s.repositories) for s in got[2]] == [("assign", False, 1, 11)]


def test_digest_columns(spark, documents, scratch):
    documents([f"{HEX} token=abcdefg", None]).write.parquet(f"{scratch}/documents.parquet")
    first, second = secrets.document_secrets(spark, scratch).orderBy("doc_id").collect()
    assert first.spans == "hex:0:24,assign:25:38" and first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    assert (first.n_assign, first.n_access, first.n_hex) == (1, 0, 1) and second.spans == ""


def test_odd_tables(spark, documents):
    assert secrets.find_secrets(documents([]).where("false")).count() == 0
    odd = spark.createDataFrame([(None, "token=abcdefg", "a", 1), (3, "token=abcdefg", "a", 1), (3, "token=abcdefg", "a", 1)], "doc_id long, text string, source string, row int")
    assert [len(r.secrets) for r in secrets.find_secrets(odd).collect()] == [1, 1, 1]
