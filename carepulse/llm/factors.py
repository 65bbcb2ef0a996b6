"""Removing passages copied from earlier documents, by relative Lempel-Ziv factors.

A document is written as factors, runs of words copied from documents with smaller ids, and words of its own.
Factors of ``LENGTH`` words or more are duplicates.  The reference is all text in its first appearance, and its
index is spread over the cluster:

1. Of the phrases in each window of ``LENGTH`` words the one with the least hash is its address, so equal windows
   have equal addresses.  The reference block that an address belongs to holds every stretch of words within reach
   of that phrase, wherever it occurs, so a document needs to visit no other block for it.  Copies that a task
   finds among its own documents are settled there; only the first of them goes to the block.
2. A stretch that appeared in an earlier document is copied whole.  Copied stretches that follow each other in the
   source too are one factor; of several sources the one that reaches farthest is taken.
3. Where a stretch is new but its phrase isn't, a factor begins or ends near it.  Each window there is looked up
   by itself.

Words are compared by 64-bit hashes of their sequence.  Blocks are read in bounded memory; the windows of a phrase
with more stretches than fit are all looked up by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.llm.buckets import starts_of_runs, whole_buckets

LENGTH, PHRASE = 13, 5
#: How many windows hold a phrase, and bytes hashed at once.
REACH, PIECE = LENGTH - PHRASE + 1, 1 << 21
BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NO_ID = (1 << 63) - 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


@cache
def _piece_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, PIECE), _powers(pow(BASE, -1, 1 << 64), PIECE)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the byte where it starts.  A word may be longer than a piece."""
    up, down = _piece_powers()
    hashes, starts, inside = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], False
    for offset in range(0, len(data), PIECE):
        part = data[offset: offset + PIECE]
        word = np.concatenate([[False], ~_SPACE[part], [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)])])
        found, first = (sums[last] - sums[first]) * down[first], first + offset
        if inside and len(first) and first[0] == offset:
            shift = np.uint64(pow(BASE, int(offset - starts[-1][-1]), 1 << 64))
            hashes[-1][-1:] += found[:1] * shift
            found, first = found[1:], first[1:]
        if len(first):
            hashes.append(found)
            starts.append(first)
        inside = bool(word[-2])
    return _mix(np.concatenate(hashes)), np.concatenate(starts)


class Sequences:
    """Hashes of any run of words of some texts."""

    def __init__(self, texts: list[bytes]) -> None:
        words, starts = word_hashes(np.frombuffer(b" ".join(texts), np.uint8))
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.ends = np.searchsorted(starts, text_ends)
        self.begins = np.concatenate([[0], self.ends[:-1]])
        self._down = _powers(pow(BASE, -1, 1 << 64), len(words))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(BASE, len(words))[:-1])])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self._sums[end] - self._sums[start]) * self._down[start])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each whole window starts, and in which text."""
        counts = np.maximum(0, self.ends - self.begins - LENGTH + 1)
        text = np.repeat(np.arange(len(counts)), counts)
        return np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + self.begins[text], text


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text, place, phrase and stretch of the address of every window; a place that serves several windows comes once."""
    hashes = Sequences(texts)
    window, text = hashes.windows()
    if not len(window):
        return text, window, text, text
    at, least = window, hashes(window, window + PHRASE)
    for k in range(1, REACH):
        phrase = hashes(window + k, window + k + PHRASE)
        at, least = np.where(phrase < least, window + k, at), np.minimum(phrase, least)
    runs = starts_of_runs(at)
    at, text, phrase = at[runs], text[runs], least[runs]
    low, high = np.maximum(at - REACH + 1, hashes.begins[text]), np.minimum(at + LENGTH, hashes.ends[text])
    stretch = _mix(hashes(low, high) + ((at - low) << 8 | (high - at)).astype(np.uint64))
    return text, at - hashes.begins[text], phrase.view(np.int64), stretch.view(np.int64)


def _groups(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[list]]:
    """The text column as bytes and some others, in groups of about ``PIECE`` bytes."""
    group, held = [[] for _ in range(len(columns) + 1)], 0
    for batch in batches:
        for row in zip(batch.column("text").to_pylist(), *(batch.column(c).to_pylist() for c in columns), strict=True):
            if held and held + len(row[0]) > PIECE:
                yield group
                group, held = [[] for _ in range(len(columns) + 1)], 0
            held += len(row[0])
            for values, value in zip(group, row, strict=True):
                values.append(value)
    if group[0]:
        yield group


def _sources(phrase: np.ndarray, stretch: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of phrase and stretch, and for each of them the first row with that stretch."""
    order = np.lexsort((at, doc, stretch, phrase))
    phrase, stretch = phrase[order], stretch[order]
    firsts = np.flatnonzero(np.concatenate([[True], (phrase[1:] != phrase[:-1]) | (stretch[1:] != stretch[:-1])]))
    return order, np.repeat(order[firsts], np.diff(np.append(firsts, len(order))))


def _addressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts.  One that came in an earlier document of the same group has its ``source`` already."""
    for texts, check, doc in _groups(batches, "check", "doc"):
        text, at, phrase, stretch = stretches(texts)
        if not len(at):
            continue
        doc, check = np.array(doc, np.int64)[text], np.array(check, np.int32)[text]
        order, source = _sources(phrase, stretch, doc, at)
        copied = doc[order] > doc[source]
        # What is settled needs no block and is spread evenly.
        phrase = np.where(copied, _mix((doc[order] + at[order]).view(np.uint64) + np.uint64(1)).view(np.int64), phrase[order])
        columns = [phrase, stretch[order], doc[order], check[order], at[order].astype(np.int32)]
        found = [pa.array(doc[source], mask=~copied), pa.array(at[source].astype(np.int32), mask=~copied)]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *found], ["phrase", "stretch", "doc", "check", "at", "source", "source_at"])


def _looked_up(limit: int):
    """The stretches with a source in an earlier document, and without one those that may hold part of another's."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, oversized in whole_buckets(batches, "phrase", limit):
            settled = table.filter(pc.is_valid(table.column("source"))).select(["doc", "check", "at", "source", "source_at"])
            yield from settled.to_batches()
            table = table.filter(pc.is_null(table.column("source")))
            if not table.num_rows:
                continue
            phrase, stretch, doc, check, at = (table.column(c).to_numpy() for c in ("phrase", "stretch", "doc", "check", "at"))
            order, source = _sources(phrase, stretch, doc, at)
            runs = starts_of_runs(phrase[order])
            sizes = np.diff(np.append(runs, len(order)))
            shared = np.minimum.reduceat(doc[order], runs) < np.maximum.reduceat(doc[order], runs)
            varied = np.minimum.reduceat(stretch[order], runs) < np.maximum.reduceat(stretch[order], runs)
            copied = doc[order] > doc[source]
            open_ = ~copied & np.repeat(shared & varied, sizes)
            if oversized:
                copied, open_ = np.zeros(len(order), bool), np.ones(len(order), bool)
            kept = copied | open_
            order, source, known = order[kept], source[kept], copied[kept]
            columns = [*(pa.array(x[order]) for x in (doc, check, at)), pa.array(doc[source], mask=~known), pa.array(at[source], mask=~known)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "check", "at", "source", "source_at"])

    return look_up


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that hold one of the open phrases."""
    for texts, check, doc, open_ in _groups(batches, "check", "doc", "open"):
        hashes = Sequences(texts)
        text = np.repeat(np.arange(len(texts)), [len(x) for x in open_])
        at = np.concatenate([np.array(x, np.int64) for x in open_]) + hashes.begins[text]
        window = (at[:, None] - np.arange(REACH)).ravel()
        text = np.repeat(text, REACH)
        inside = (window >= hashes.begins[text]) & (window + LENGTH <= hashes.ends[text])
        window, first = np.unique(window[inside], return_index=True)
        text = text[inside][first]
        columns = [hashes(window, window + LENGTH).view(np.int64), np.array(doc, np.int64)[text], np.array(check, np.int32)[text], (window - hashes.begins[text]).astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "doc", "check", "start"])


def parse(copied: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Factors (start, length, source, source_start) from copied stretches of the same form, greedily.

    Stretches that touch and follow each other in their source are joined.  Each factor then begins where copied
    words begin or the factor before ends, and is the one that reaches farthest from there.
    """
    joined: list[list[int]] = []
    for source, shift, start, end in sorted((c[2], c[0] - c[3], c[0], c[0] + c[1]) for c in copied):
        if joined and joined[-1][:2] == [source, shift] and start <= joined[-1][3]:
            joined[-1][3] = max(end, joined[-1][3])
        else:
            joined.append([source, shift, start, end])
    joined.sort(key=lambda x: x[2])
    factors, done, i = [], 0, 0
    while i < len(joined):
        done, best = max(done, joined[i][2]), None
        while i < len(joined) and joined[i][2] <= done:
            if joined[i][3] > (best[3] if best else done):
                best = joined[i]
            i += 1
        if best is None:
            continue
        factors.append((done, best[3] - done, best[0], done - best[1]))
        done = best[3]
    return factors


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source", pa.int64()), ("source_start", pa.int64())]))
    for batch in batches:
        sizes, kept, factors = [], [], []
        for text, copied in zip(batch.column("text").to_pylist(), batch.column("copied").to_pylist(), strict=True):
            words = text.split()
            sizes.append(len(words))
            found = parse([(c["start"], min(c["length"], len(words) - c["start"]), c["source"], c["source_start"]) for c in copied or ()])
            for start, length, _, _ in reversed(found):
                del words[start: start + length]
            kept.append(b" ".join(words))
            factors.append([dict(zip(("start", "length", "source", "source_start"), f, strict=True)) for f in found])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(factors, kind)], ["id", "n_words", "kept", "factors"])


def remove_copied(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_limit: int = 500_000) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``kept`` (the words that stay, one space between) and ``factors``.

    A word goes if a window of 13 words that covers it also starts in a document with a smaller id; so the first
    document with a passage keeps it.  ``factors`` tells which words went and where they came from: (start, length,
    source, source_start), counted in words.  Words are what ASCII white space separates, compared exactly.  A NULL
    text has no words.  Ids are integers; documents without one come after all others, and rows with equal ids are
    the same document and leave each other alone.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    # Rows are told apart by id and a checksum of the text; those equal in both have the same result.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("check"), text.alias("text"))
    texts = rows.select("doc", "check", "text").where(F.octet_length("text") >= 2 * LENGTH - 1)
    found = texts.mapInArrow(_addressed, "phrase long, stretch long, doc long, check int, at int, source long, source_at int")
    found = found.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(_looked_up(bucket_limit), "doc long, check int, at int, source long, source_at int")
    found = checkpoint(found)

    before = F.least("at", F.lit(REACH - 1))
    whole = found.where("source is not null").select(
        "doc", "check", (F.col("at") - before).alias("start"), (before + LENGTH).alias("length"), "source", (F.col("source_at") - before).alias("source_start"))
    open_ = found.where("source is null").groupBy("doc", "check").agg(F.collect_set("at").alias("open"))
    windows = checkpoint(texts.join(open_, ["doc", "check"]).mapInArrow(_open_windows, "window long, doc long, check int, start int"))
    first = windows.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("first"))
    edges = windows.join(first, "window").where("doc > first.doc").select(
        "doc", "check", "start", F.lit(LENGTH).alias("length"), F.col("first.doc").alias("source"), F.col("first.start").alias("source_start"))
    copied = whole.unionByName(edges).groupBy("doc", "check").agg(F.collect_set(F.struct("start", "length", "source", "source_start")).alias("copied"))

    cut = rows.join(copied, ["doc", "check"], "left").select("id", "text", "copied").mapInArrow(
        _cut, "id long, n_words long, kept binary, factors array<struct<start:long,length:long,source:long,source_start:long>>")
    return cut.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words", F.col("kept").cast("string").alias("kept"), "factors")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document were copied from earlier ones, and what stays of it."""
    cut = remove_copied(spark.read.parquet(f"{source_dir}/documents.parquet"))
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda total, factor: total + factor["length"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), F.col("kept").alias("text"))
