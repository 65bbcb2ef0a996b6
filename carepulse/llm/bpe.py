"""Byte-pair encoding of whole texts through tables of distinct words, and decoding.

Texts are split into words where Spark reads them.  The words of a partition form a table that has each
distinct word once, with its token ids; a text's ids are those of its words, joined by position.  Nothing is
shuffled: most distinct words of a corpus occur in few texts, so one table for all would move more rows to and
fro than it saves in encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

#: How the tokenizer file splits normalized text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Characters beyond these are left to the tokenizer's own normalizer and splitter.
COMMON = re.compile("[\x00-\x1b\x20-\x84\x86-ɏ]*")
#: Texts, and words, that are worked on at once.
BLOCK_ROWS, BLOCK_WORDS = 128, 4096


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation or padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def _special(tokenizer: Tokenizer) -> re.Pattern:
    return re.compile("(" + "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) + ")")


def split_words(text: str, tokenizer: Tokenizer) -> list[str]:
    """The words of a text as the tokenizer cuts it: lower case, without white space; special tokens stay whole."""
    if "<|" in text and len(parts := _special(tokenizer).split(text)) > 1:
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else split_words(part, tokenizer))]
    if COMMON.fullmatch(text):
        return WORD.findall(text.lower())
    text = tokenizer.normalizer.normalize_str(text)
    return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class WordTable:
    """Distinct words with their token ids, all ids in one array."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.numbers: dict[str, int] = {}
        self.starts = self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def add(self, words: list[str]) -> None:
        """Encodes words that aren't in the table yet, a few at a time: an encoding holds far more than its ids."""
        encoded = [np.array(e.ids, "<u4") for at in range(0, len(words), BLOCK_WORDS)
                   for e in self.tokenizer.encode_batch_fast(words[at: at + BLOCK_WORDS], add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, *encoded])

    def joined(self, words: list[str]) -> np.ndarray:
        """The ids of a sequence of words, each at its position."""
        part = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        n = self.lengths[part]
        after = np.cumsum(n)
        return self.ids[np.repeat(self.starts[part] - after + n, n) + np.arange(after[-1] if len(after) else 0)]


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", table_words: int = 250_000) -> DataFrame:
    """Each row's id and ``ids``, its token ids as little-endian unsigned 32-bit integers.

    No special tokens are added; those written in a text are kept as such.  A NULL or empty text has no
    ids.  Repeated rows and NULL ids stay.  Other columns are not read.  A table of over ``table_words``
    words is begun anew, so that memory stays bounded.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        table = WordTable(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                words = [split_words(t.as_py() or "", tokenizer) for t in part.column(1)]
                if len(table.numbers) > table_words:
                    table = WordTable(tokenizer)
                table.add(list({w: None for found in words for w in found if w not in table.numbers}))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([table.joined(w).tobytes() for w in words], pa.binary())], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("_text")).mapInArrow(encoded, f"`{id_col}` {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``: each id is joined to its piece in the tokenizer's vocabulary.

    The vocabulary has a fixed size, so every task holds it whole.  Special tokens are kept; no ids, or
    NULL, give an empty text.  A column named ``decoded`` is replaced.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        pieces = np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], object)
        together = tokenizer.decoder.decode if tokenizer.decoder else " ".join
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                found = [together(pieces[np.frombuffer(ids.as_py() or b"", "<u4")].tolist()) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    schema = StructType([*encoded.schema, StructField("decoded", StringType())])
    return encoded.mapInArrow(texts, schema)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Encoded and decoded rows with ``n_tokens`` and SHA-256 digests in place of the ids and the text."""
    return encoded.withColumns({
        "n_tokens": (F.length("ids") / 4).cast("long"),
        "ids_sha256": F.sha2("ids", 256),
        "decoded_sha256": F.sha2(F.encode("decoded", "utf-8"), 256),
    }).drop("ids", "decoded")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded with the word-level tokenizer of TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return token_digests(decode(encode(documents, path), path))
