"""Reading sorted rows one bucket at a time, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def starts_of_runs(keys: np.ndarray) -> np.ndarray:
    """Positions where a new key begins in a sorted array."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1]).astype(np.int64)


def whole_buckets(batches: Iterator[pa.RecordBatch], key: str, limit: int) -> Iterator[tuple[pa.Table, bool]]:
    """Tables that hold whole buckets, from batches sorted by ``key``.

    The flag is False for tables of complete buckets.  A bucket that exceeds ``limit`` rows while
    it is being gathered comes in pieces with the flag True instead, so no bucket is ever held whole
    beyond that size; the caller must treat all its rows in a way that needs no bucket.
    """
    held: pa.Table | None = None
    oversized = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        if oversized is not None:
            keys = table.column(key).to_numpy()
            inside = int(np.argmax(keys != oversized)) if (keys != oversized).any() else len(keys)
            if inside:
                yield table.slice(0, inside), True
            if inside == len(keys):
                continue
            oversized, table = None, table.slice(inside)
        table = table if held is None else pa.concat_tables([held, table])
        keys = table.column(key).to_numpy()
        last = int(starts_of_runs(keys)[-1])
        if last:
            yield table.slice(0, last), False
        held = table.slice(last)
        if held.num_rows > limit:
            yield held, True
            oversized, held = keys[-1], None
    if held is not None:
        yield held, False
