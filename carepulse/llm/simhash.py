"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits: a bit is 1 if it is set in over half of the hashes of the text's word
shingles.  Two documents link if their fingerprints differ in few bits.

Links are found without comparing all pairs.  A fingerprint is cut into three segments of at most 23
bits.  The perfect binary Golay code puts every 23-bit word within 3 bits of exactly one codeword.  A
segment gets as keys the codewords that it, or a word one bit away from it, decodes to: one key, or six
when it lies on the edge of its codeword's ball.  Two segments that differ in at most two bits then
always share a key.  If two fingerprints differ in at most four bits, at most one of their three segments
differs in more than two, so they share a key in two segments: buckets are made of pairs of keys, and
the members of a bucket are compared by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.llm.buckets import starts_of_runs, whole_buckets
from carepulse.llm.components import connected_components

#: Generator polynomial of the (23, 12) Golay code.
GOLAY = 0b110001110101
#: First bit and width of the segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text: A-Z lower-cased, split at ASCII white space; 0 if it has no word.

    Shingles of ``words`` words are joined by spaces and hashed with XXH64; repeated ones count again,
    and a shorter text is one shingle.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(words, len(parts)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], seed) for i, j in zip(begins.tolist(), ends, strict=False)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at: at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By the high 12 bits of a word: its remainder.  By remainder: the error, and key offsets (-1: none)."""
    remainder = np.zeros(1 << 12, np.int64)
    for high in range(1 << 12):
        rest = high << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY << bit - 11
        remainder[high] = rest
    error = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            error[remainder[word >> 11] ^ word & 2047] = word
    offsets = np.full((1 << 11, 6), -1, np.int64)
    for rest, word in enumerate(error.tolist()):
        near = {0} | {_nearest(word ^ 1 << b, remainder, error) for b in range(23)}
        offsets[rest, : len(near)] = sorted(near)
    return remainder, error, offsets


def _nearest(word, remainder, error):
    """Index of the codeword nearest to a 23-bit word: the high 12 bits of the codeword."""
    return (word ^ error[remainder[word >> 11] ^ word & 2047]) >> 11


def segment_keys(words: np.ndarray) -> np.ndarray:
    """Keys of 23-bit words, six columns filled up with -1; words at most two bits apart share one."""
    remainder, error, offsets = golay_tables()
    rest = remainder[words >> 11] ^ words & 2047
    near = offsets[rest]
    return np.where(near < 0, -1, near ^ ((words ^ error[rest]) >> 11)[:, None])


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of fingerprints and the position of the fingerprint that each belongs to."""
    keys = [segment_keys((prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64))
            for at, width in SEGMENTS]
    buckets, rows = [], []
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        for x in range(6):
            for y in range(6):
                row = np.flatnonzero((keys[i][:, x] >= 0) & (keys[j][:, y] >= 0))
                buckets.append(number << 24 | keys[i][row, x] << 12 | keys[j][row, y])
                rows.append(row)
    return np.concatenate(buckets), np.concatenate(rows)


def _links_in_buckets(buckets: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within each bucket: all of a small one, a tree of a large one."""
    starts = starts_of_runs(buckets)
    sizes = np.diff(np.append(starts, len(buckets)))
    left, right = [], []
    at = np.flatnonzero(np.repeat(sizes <= 32, sizes))
    last = np.repeat(starts + sizes, sizes)
    step = 1
    while len(at := at[at + step < last[at]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        left.append(prints[near])
        right.append(prints[near + step])
        step += 1
    for start, size in zip(starts[sizes > 32].tolist(), sizes[sizes > 32].tolist(), strict=True):
        rest, reached = prints[start: start + size], []
        while len(rest):
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            found, rest = rest[near], rest[~near]
            left.append(np.full(len(found), one))
            right.append(found)
            reached.extend(found)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _in_order(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1) if len(a) else np.empty((2, 0), np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(pairs)], ["a", "b"])


def linked_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, bucket_limit: int = 50_000) -> DataFrame:
    """Links (a, b) between distinct fingerprints; what is within ``distance`` bits ends up connected.

    ``distance`` is at most 4.  Buckets are compared within one task up to ``bucket_limit``
    fingerprints.  Those of larger buckets are linked through the words halfway between them instead:
    each names all words within two bits of it, and fingerprints that name the same word are at most
    four bits apart.  That needs no bucket in one place, and takes time in proportion to their number.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 4096):
                part = values[at: at + 4096]
                buckets, rows = bucket_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.array(part[rows])], ["bucket", "fp"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, oversized in whole_buckets(batches, "bucket", bucket_limit):
            values = table.column("fp").to_numpy().view(np.uint64)
            if oversized:  # an open end marks what is left to the words between
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.nulls(len(values), pa.int64())], ["a", "b"])
            else:
                yield _in_order(*_links_in_buckets(table.column("bucket").to_numpy(), values, distance))

    def halfway(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = np.uint64(1) << np.arange(64, dtype=np.uint64)
        flips = np.array([0, *one, *(one[i] ^ one[j] for i, j in combinations(range(64), 2))], np.uint64)
        for batch in batches:
            for value in batch.column(0).to_numpy():
                words = (np.int64(value).view(np.uint64) ^ flips).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.full(len(words), value))], ["word", "fp"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            word = np.concatenate([word[-1:], batch.column(0).to_numpy()])
            fp = np.concatenate([fp[-1:], batch.column(1).to_numpy()])
            same = np.flatnonzero(word[1:] == word[:-1])
            yield _in_order(fp[same].view(np.uint64), fp[same + 1].view(np.uint64))

    buckets = prints.select("fp").mapInArrow(keyed, "bucket int, fp long")
    found = checkpoint(buckets.repartition("bucket").sortWithinPartitions("bucket", "fp").mapInArrow(compared, "a long, b long").distinct())
    links, rest = found.where("b is not null"), found.where("b is null").select(F.col("a").alias("fp"))
    if rest.isEmpty():
        return links
    if distance < MAX_DISTANCE:
        raise ValueError(f"buckets of over {bucket_limit} fingerprints can only be linked at distance {MAX_DISTANCE}")
    words = rest.mapInArrow(halfway, "word long, fp long").repartition("word").sortWithinPartitions("word", "fp")
    return links.unionByName(words.mapInArrow(neighbours, "a long, b long")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    distance: int = MAX_DISTANCE, bucket_limit: int = 50_000) -> DataFrame:
    """Every row's id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it is linked to.

    Links are transitive.  A NULL or blank text has fingerprint zero and links like any other.  Rows whose
    id is NULL keep a NULL id and never name a component, unless only such rows are in it; repeated rows
    appear as often as they come.  Other columns are not read.  An empty table gives an empty result.
    """

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    prints = checkpoint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(printed, f"id {kind}, fp long"))
    groups = checkpoint(prints.groupBy("fp").agg(F.min("id").alias("first")))
    parts = connected_components(linked_fingerprints(groups, distance, bucket_limit), "a", "b")
    linked = parts.join(groups, parts["node"] == groups["fp"]).select("fp", "component", "first")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    linked = linked.join(least, "component").select("fp", "least")
    named = groups.join(linked, "fp", "left").select("fp", F.coalesce("least", "first").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), digits, "component_id")


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
