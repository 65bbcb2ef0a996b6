"""Removing passages that occur more than once, by refining buckets of equal strings.

A string of ``LENGTH`` bytes is repeated if it also starts anywhere else.  Sorting all suffixes would find
such strings; here only the buckets that can still hold one are refined, as in bucket-pointer refinement:

1. Initial buckets hold equal q-grams of half that length.  Of the q-grams in each window of ``LENGTH``
   bytes the one with the least hash is taken, so equal windows take equal q-grams and one position in a
   hundred is enough.  A q-gram alone in its bucket is done.
2. Buckets are refined by identifiers of the strings around the q-gram, at earlier and later offsets.  Where
   all of it occurs again, every window that holds the q-gram is repeated.
3. What is left, the ends of repeated passages, is refined window by window: each is identified by what it has
   before and after the q-gram.

Identifiers are 64-bit rolling hashes.  Each task reads sorted buckets in bounded memory; a bucket beyond the
limit is refined by grouping its windows over the cluster instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.llm.buckets import starts_of_runs, whole_buckets

LENGTH = 400
GRAM = LENGTH // 2
#: Bytes hashed at once, and how far pieces of longer texts overlap.
PIECE, OVERLAP = 1 << 21, 3 * LENGTH
BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 22) - 1)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    n = PIECE + OVERLAP + 1
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, x, np.uint64))]) for x in (BASE, pow(BASE, -1, 1 << 64)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each window, from running minima to both sides of every ``width``-th position."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:n], before[width - 1: width - 1 + n])


def anchors(pieces: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Piece, place, q-gram and surroundings of the chosen q-grams of some pieces of text."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    ends = np.cumsum(sizes)
    data = np.concatenate(pieces)
    if len(data) < LENGTH:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    powers, inverse = _powers()
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])])
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    ranked = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)  # of equal ones the first
    windows = _least_in_windows(ranked, LENGTH - GRAM + 1)
    piece_of = np.repeat(np.arange(len(pieces)), sizes)
    starts = np.arange(len(windows))
    at = (windows[starts + LENGTH <= ends[piece_of[: len(windows)]]] & _PLACE).astype(np.int64)
    at = at[starts_of_runs(at)] if len(at) else at
    piece = piece_of[at]
    low, high = np.maximum(at - GRAM, ends[piece] - sizes[piece]), np.minimum(at + LENGTH, ends[piece])
    around = _mix((sums[high] - sums[low]) * inverse[low] + ((at - low) << 20 | (high - at)).astype(np.uint64))
    return piece, at - ends[piece] + sizes[piece], grams[at].view(np.int64), around.view(np.int64)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, around, row, pos) of all texts; long ones are cut into pieces that overlap."""
    pieces, rows, offsets, lengths = [], [], [], []

    def flush() -> pa.RecordBatch:
        piece, at, gram, around = anchors(pieces)
        offset, whole = np.array(offsets, np.int64)[piece], np.array(lengths, np.int64)[piece]
        size = np.array([len(p) for p in pieces], np.int64)[piece]
        # Where pieces overlap, a position belongs to the earlier one as long as that has all surroundings.
        keep = ((at > OVERLAP - LENGTH) | (offset == 0)) & ((at + LENGTH <= size) | (offset + size == whole))
        out = [gram, around, np.array(rows, np.int64)[piece], (at + offset).astype(np.int32)]
        for x in (pieces, rows, offsets, lengths):
            x.clear()
        return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in out], ["gram", "around", "row", "pos"])

    held = 0
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
            data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
            for offset in range(0, max(1, len(data) - OVERLAP), PIECE - OVERLAP):
                part = data[offset: offset + PIECE]
                if len(part) < LENGTH:
                    continue
                if held + len(part) > PIECE:
                    yield flush()
                    held = 0
                held += len(part)
                for x, y in zip((pieces, rows, offsets, lengths), (part, row, offset, len(data)), strict=True):
                    x.append(y)
    if pieces:
        yield flush()


def _refined(limit: int):
    """Marks anchors whose surroundings occur again (gram NULL) and those whose windows are still open."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, oversized in whole_buckets(batches, "gram", limit):
            gram, around = table.column("gram").to_numpy(), table.column("around").to_numpy()
            row, pos = table.column("row").to_numpy(), table.column("pos").to_numpy()
            if oversized:
                shared, open_ = np.zeros(len(gram), bool), np.ones(len(gram), bool)
            else:
                firsts = starts_of_runs(gram)
                bucket = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(gram))))
                inner = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (around[1:] != around[:-1])]))
                sizes = np.diff(np.append(inner, len(gram)))
                shared = np.repeat(sizes > 1, sizes)
                # A bucket with several surroundings stays open, with one member for each.
                open_ = np.zeros(len(gram), bool)
                open_[inner] = np.bincount(bucket[inner], minlength=len(firsts))[bucket[inner]] > 1
            keys = pa.array(np.concatenate([gram[shared], gram[open_]]), mask=np.repeat([True, False], [shared.sum(), open_.sum()]))
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(np.concatenate([x[shared], x[open_]])) for x in (row, pos))], ["gram", "row", "pos"])

    return refine


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before each open q-gram, read backwards, and those after it; both filled up to the same length."""
    for batch in batches:
        out = []
        for row, text, open_ in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("open").to_pylist(), strict=True):
            data = text.as_py().encode("utf-8", "replace")
            for gram, pos in ((x["gram"], x["pos"]) for x in open_):
                before, after = data[max(0, pos - GRAM): pos][::-1], data[pos + GRAM: pos + LENGTH]
                out.append((gram, row, pos, len(before), len(after), before.ljust(GRAM, b"\0") + after.ljust(GRAM, b"\0")))
        for at in range(0, len(out), 10_000):
            gram, row, *numbers, around = zip(*out[at: at + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(row), *(pa.array(x, pa.int32()) for x in numbers), pa.array(around)],
                                             ["gram", "row", "pos", "n_before", "n_after", "around"])


def _window_hashes(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For 0 to ``GRAM`` bytes before the q-gram: which rows have such a window, and its identifier in each.

    One byte enters on the left and one leaves on the right at a time, so memory stays in proportion to the rows.
    """
    around = table.column("around").combine_chunks()
    first = around.offset and int(np.frombuffer(around.buffers()[1], np.int32)[around.offset])
    around = np.frombuffer(around.buffers()[2], np.uint8)[first: first + len(around) * 2 * GRAM].reshape(-1, 2 * GRAM)
    gram, n_before, n_after = (table.column(c).to_numpy() for c in ("gram", "n_before", "n_after"))
    powers, one = _powers()[0], np.uint64(1)
    before = np.zeros(len(gram), np.uint64)
    after = np.zeros(len(gram), np.uint64)
    for k in range(GRAM):
        after += (around[:, GRAM + k] + one) * powers[k]
    for k in range(GRAM + 1):
        rows = np.flatnonzero((k <= n_before) & (GRAM - k <= n_after))
        yield k, rows, _mix(_mix(_mix(before[rows]) + after[rows]) + gram[rows].view(np.uint64) + np.uint64(k))
        if k < GRAM:
            before += (around[:, k] + one) * powers[k]
            after -= (around[:, 2 * GRAM - 1 - k] + one) * powers[GRAM - 1 - k]


def _windows(limit: int):
    """Spans of repeated windows; windows of oversized buckets come with their identifier instead."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, oversized in whole_buckets(batches, "gram", limit):
            row, pos = table.column("row").to_numpy(), table.column("pos").to_numpy()
            open_since = np.full(len(row), -1)
            for k, rows, keys in _window_hashes(table):
                if oversized:
                    yield _spans(row[rows], pos[rows] - k, pos[rows] - k + LENGTH, keys.view(np.int64))
                    continue
                order = np.argsort(keys)
                equal = keys[order][1:] == keys[order][:-1]
                again = np.zeros(len(row), bool)
                if len(rows):
                    again[rows[order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])]]] = True
                # Neighbouring windows make one span, which ends where the run of repeated windows does.
                ended = np.flatnonzero(~again & (open_since >= 0))
                yield _spans(row[ended], pos[ended] - k + 1, pos[ended] - open_since[ended] + LENGTH)
                open_since[ended] = -1
                open_since[again & (open_since < 0)] = k
            ended = np.flatnonzero(open_since >= 0)
            yield _spans(row[ended], pos[ended] - GRAM, pos[ended] - open_since[ended] + LENGTH)

    return compare


def _spans(row: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray | None = None) -> pa.RecordBatch:
    keys = pa.nulls(len(row), pa.int64()) if key is None else pa.array(key)
    return pa.RecordBatch.from_arrays([keys, *(pa.array(x.astype(np.int64)) for x in (row, start, end))], ["key", "row", "start", "end"])


def merged(spans: list[dict] | None, size: int) -> list[tuple[int, int]]:
    """Spans joined where they touch, within 0 and ``size``."""
    out: list[list[int]] = []
    for start, end in sorted((max(0, s["start"]), min(size, s["end"])) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_limit: int = 500_000) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``kept`` (the bytes that stay) and ``spans`` removed.

    A byte goes if a string of 400 bytes that covers it also starts anywhere else, in this text or
    another; texts count as UTF-8 and matches don't cross them.  All copies go, none is kept as the first.
    A NULL text is empty.  Repeated rows are repeats of each other; NULL ids stay.  Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = rows.select("row", "text").where(F.octet_length("text") >= LENGTH)
    found = texts.mapInArrow(_anchored, "gram long, around long, row long, pos int")
    found = found.repartition("gram").sortWithinPartitions("gram", "around")
    found = checkpoint(found.mapInArrow(_refined(bucket_limit), "gram long, row long, pos int"))
    spans = found.where("gram is null").select("row", F.greatest(F.col("pos") - GRAM, F.lit(0)).cast("long").alias("start"), (F.col("pos") + LENGTH).cast("long").alias("end"))
    open_ = found.where("gram is not null").groupBy("row").agg(F.collect_set(F.struct("gram", "pos")).alias("open"))
    # Equal rows share their number: each of them brings its q-grams.
    around = texts.join(open_, "row").mapInArrow(_surroundings, "gram long, row long, pos int, n_before int, n_after int, around binary")
    windows = around.repartition("gram").sortWithinPartitions("gram").mapInArrow(_windows(bucket_limit), "key long, row long, start long, end long")
    windows = checkpoint(windows)
    large = windows.where("key is not null")
    again = large.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    spans = spans.unionByName(windows.where("key is null").drop("key")).unionByName(large.join(again, "key").select("row", "start", "end"))
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data = (text.as_py() or "").encode("utf-8", "replace")
                out = merged(found, len(data))
                edges = [0, *(x for span in out for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in out])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, kind)], [id_col, "n_bytes", "kept", "spans"])

    both = rows.join(spans, "row", "left").select("id", "text", "spans")
    return both.mapInArrow(cut, f"`{id_col}` {id_type}, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and what stays.

    ``text`` is what stays as text; the halves of a character that was cut become U+FFFD.
    """
    cut = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
