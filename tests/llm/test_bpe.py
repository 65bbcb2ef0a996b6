import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from carepulse.llm import bpe

TEXTS = [
    None, "", " \n\t ", "The cat's 12 hats -- they'll go!!", "<|startoftext|>Hello<|endoftext|> world <|endoftext", "''s ''' 'LL",
    "Ménière É é Straße İstanbul ŒUVRE ½²", "é à ́x", "日本語のテキスト 123 Привет, мир! ٰ", "a\x1cb\x85c\xa0d e​f\x00g",
    "ΑΣ ΣΑΣ ǅ ŉ", "👩‍👩‍👧 ok 🙂🙂", "word " * 30_000, "x" * 5000, "The cat's 12 hats -- they'll go!!",
]


@pytest.fixture
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("table_words", [250_000, 50])
def test_ids_and_text_equal_the_tokenizers(documents, prose, path, monkeypatch, table_words):
    monkeypatch.setattr(bpe, "BLOCK_ROWS", 8)
    rows = TEXTS + [prose(n, n) for n in range(1, 600, 7)]
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(rows), path, table_words=table_words), path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want, text
        assert got[i].decoded == tokenizer.decode(want, skip_special_tokens=False)


def test_digests(documents, path):
    got = bpe.token_digests(bpe.decode(bpe.encode(documents(["Hello world"]), path), path)).first()
    ids = Tokenizer.from_file(path).encode("Hello world", add_special_tokens=False).ids
    assert got.n_tokens == len(ids) and got.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_empty_table_repeated_rows_and_null_ids(spark, documents, path):
    assert bpe.encode(documents([]).where("false"), path).count() == 0
    odd = spark.createDataFrame([(None, "a", 1), ("k", "a b", 1), ("k", "a b", 1)], "doc_id string, text string, ids int")
    assert sorted((str(r.doc_id), len(r.ids)) for r in bpe.encode(odd, path).collect()) == [("None", 4), ("k", 8), ("k", 8)]
