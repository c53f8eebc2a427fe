"""Subtree sums of a tree of any shape, by the Euler-tour technique.

A tour enters and leaves every node once, so it is a list of two arcs per node. Once
the list is ranked, the sum over a subtree is the difference between the running
sums at its root's two arcs, however deep or wide the tree is.

The list is ranked in steps. Tasks first join the arcs they have into segments, and
then segments into longer ones, a bounded number at a time. What is left repeatedly
jumps to the successor of its successor, which takes as many rounds as its number
has binary digits. No task holds the whole list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.session import checkpoint_root

#: Arcs that a task joins at a time.
CHUNK_ARCS = 1 << 20


def _join_arcs(arcs: np.ndarray, successors: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join arcs whose successor is here as well.

    Returns for each arc the first one of its segment, the sums of the weights
    before it in the segment, and whether it is the segment's last one.
    """
    order = np.argsort(arcs)
    place = np.minimum(np.searchsorted(arcs, successors, sorter=order), len(arcs) - 1)
    follower = order[place]
    inside = arcs[follower] == successors
    back = np.full(len(arcs), -1)
    back[follower[inside]] = np.flatnonzero(inside)
    before = np.where((back >= 0)[:, None], weights[back], 0)
    first = np.where(back >= 0, back, np.arange(len(arcs)))
    # An arc's sums reach back to ``first``; each round doubles that distance.
    while (moving := np.flatnonzero(back >= 0)).size:
        to = back[moving]
        before[moving] += before[to]
        first[moving], back[moving] = first[to], back[to]
    return arcs[first], before, ~inside


def _segments(arcs: DataFrame, weights: list[str]) -> DataFrame:
    """Join the arcs of each task, ``CHUNK_ARCS`` at a time.

    Returns for each arc its segment (the number of its first arc) and the sums
    ``before_`` it in there. The last arc of a segment also has the ``next`` arc and
    the segment's ``total_`` sums.
    """
    limit = CHUNK_ARCS
    names = ["arc", "segment", "next", *[f"before_{w}" for w in weights], *[f"total_{w}" for w in weights]]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[pa.RecordBatch] = []

        def joined() -> pa.RecordBatch:
            arc, successor, *own = (c.to_numpy() for c in pa.Table.from_batches(gathered).columns)
            own = np.stack(own, axis=1)
            segment, sums, last = _join_arcs(arc, successor, own)
            ends = [pa.array(values, pa.int64(), mask=~last) for values in (successor, *(sums + own).T)]
            return pa.RecordBatch.from_arrays([pa.array(arc), pa.array(segment), ends[0], *map(pa.array, sums.T), *ends[1:]], names)

        for batch in batches:
            gathered.append(batch)
            if sum(b.num_rows for b in gathered) >= limit:
                yield joined()
                gathered = []
        if gathered:
            yield joined()

    return arcs.select("arc", "next", *weights).mapInArrow(join, ", ".join(f"{name} long" for name in names)).checkpoint()


def running_sums(arcs: DataFrame, weights: list[str], near: list[str]) -> DataFrame:
    """Rank a list: for each arc, the sums of the weights of all arcs before it.

    ``arcs`` holds one list: ``arc`` and ``next`` (longs, -1 after the last one) and
    the weights (longs). Arcs with near values in the columns ``near`` should be near
    each other in the list; that saves work, but changes no result.
    """
    checkpoint_root(arcs.sparkSession)
    totals = [f"total_{w}" for w in weights]
    ends = lambda placed: placed.where("next is not null").select(F.col("segment").alias("arc"), "next", *[F.col(f"total_{w}").alias(w) for w in weights])
    placed = _segments(arcs.repartitionByRange(*near), weights)
    # The segments form a list as well. As many as fit are joined in one task.
    rest = ends(placed)
    joined = _segments(rest.coalesce(rest.count() // CHUNK_ARCS + 1), weights)

    # The totals of those left grow to the sums from each to the end of the list.
    state = joined.where("next is not null").select("segment", "next", *totals)
    everything = state.agg(*[F.sum(t) for t in totals]).first()
    while not state.where("next >= 0").isEmpty():
        ahead = state.select(F.col("segment").alias("next"), F.col("next").alias("after"), *[F.col(t).alias(f"more_{t}") for t in totals])
        jumped = state.where("next >= 0").join(ahead, "next").select(
            "segment", F.col("after").alias("next"), *[(F.col(t) + F.col(f"more_{t}")).alias(t) for t in totals])
        state = state.where("next < 0").union(jumped).checkpoint()

    def add(lists: DataFrame, earlier: DataFrame) -> DataFrame:
        """Sums before each arc, given those before its segment."""
        return lists.select("arc", "segment", *[f"before_{w}" for w in weights]).join(earlier, "segment").select(
            "arc", *[(F.col(f"before_{w}") + F.col(w)).alias(w) for w in weights])

    earlier = state.select("segment", *[(F.lit(n or 0) - F.col(t)).alias(w) for n, t, w in zip(everything, totals, weights)])
    return add(placed, add(joined, earlier).withColumnRenamed("arc", "segment"))


def subtree_sums(tree: DataFrame, weights: list[str], near: list[str]) -> DataFrame:
    """Sum weights over the subtree of every node, itself included.

    ``tree`` has one row per node of a single tree: ``node`` (a long from 0),
    ``first_child``, ``next_sibling`` and ``parent`` (NULL where there is none;
    parent may also be NULL where there is a next sibling), the weights, and columns
    ``near`` in whose order neighbours in the tree mostly follow each other. Returns
    ``node`` and the sums.
    """
    enter = F.struct((F.col("node") * 2).alias("arc"), F.coalesce(F.col("first_child") * 2, F.col("node") * 2 + 1).alias("next"),
                     *[F.col(w).cast("long").alias(w) for w in weights])
    leave = F.struct((F.col("node") * 2 + 1).alias("arc"),
                     F.coalesce(F.col("next_sibling") * 2, F.col("parent") * 2 + 1, F.lit(-1)).alias("next"),
                     *[F.lit(0).cast("long").alias(w) for w in weights])
    sums = running_sums(tree.select(*near, F.inline(F.array(enter, leave))), weights, near)
    # No weight is negative, so a node's larger sum is the one at its second arc.
    side = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    return sums.groupBy(F.expr("arc div 2").alias("node")).agg(*[F.sum(F.col(w) * side).alias(w) for w in weights])
