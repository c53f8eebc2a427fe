"""Counts over all rows in a fixed number of slots."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PARTS = 64


def slot_counts(rows: DataFrame, slots: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """Count how often each slot from 0 to ``size`` - 1 occurs in what ``slots`` yields for all rows.

    ``size`` is a multiple of 64. Every task sends at most one count per slot, so
    neither the shuffle of a task nor the result grows with the rows.
    """
    width = size // _PARTS
    schema = "part int, counts binary"

    def batch(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": pa.array(counts.keys(), pa.int32()),
                                           "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint32)
        for rows in batches:
            for found in slots(rows):
                np.add.at(total, found, np.uint32(1))
        yield batch({i: part for i, part in enumerate(total.reshape(-1, width)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for rows in batches:
            for part, counts in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                total[part] = total.get(part, np.uint64(0)) + np.frombuffer(counts, np.uint32)
        yield batch(total)

    out = np.zeros((_PARTS, width), np.uint64)
    for part, counts in rows.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[part] = np.frombuffer(counts, np.uint64)
    return out.ravel()
