"""The prefix trie of conversations: which ones start alike, and what sharing the starts saves.

Conversations that begin with the same turns share the nodes of these turns. A model
that keeps its state after each node reads a shared start once instead of once per
conversation; the trie tells how much that saves below every node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.euler_tour import subtree_sums
from snapdiff.session import checkpoint_root

#: Neighbouring ids that are ordered or listed together, so that a node of many conversations takes many tasks.
SPAN = 4096
KEY = ["k1", "k2"]
PARENT_KEY = ["p1", "p2"]


def _paths(turns: DataFrame) -> DataFrame:
    """Each conversation's nodes, from the root on: conv_id, depth, the node's and its parent's key, bytes of the last text, is_end.

    ``turns`` also has rows that are no turn (``spoken`` is false) and only name a
    conversation. A node's key combines the hashes of its turns with their places:
    128 bits, so that different starts practically never share one.
    """
    conversation = Window.partitionBy("conv_id")
    ordered = conversation.orderBy(F.desc("spoken"), F.asc_nulls_first("turn"), "role", "text")
    place = F.row_number().over(ordered)
    out = turns.select("conv_id", "spoken", place.alias("depth"), F.octet_length("text").cast("long").alias("bytes"),
                       F.xxhash64(place, "role", "text").alias("h1"), F.xxhash64("text", "role", place).alias("h2"))
    so_far = conversation.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    out = out.select("*", F.bit_xor("h1").over(so_far).alias("k1"), F.bit_xor("h2").over(so_far).alias("k2"),
                     F.count_if("spoken").over(conversation).alias("n_turns"))
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    node = F.struct("depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("h2")).alias("p2"),
                    "bytes", (F.col("depth") == F.col("n_turns")).alias("is_end"))
    root = F.struct(F.lit(0).alias("depth"), zero.alias("k1"), zero.alias("k2"), none.alias("p1"), none.alias("p2"), zero.alias("bytes"),
                    (F.col("n_turns") == 0).alias("is_end"))
    found = F.filter(F.array(F.when(F.col("spoken"), node), F.when(F.col("depth") == 1, root)), lambda x: x.isNotNull())
    return out.select("conv_id", F.inline(found))


def _linked(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add parent, parent_conv_id, next_sibling, first_child, n_children and the columns of ``ends``.

    A node may have as many children as there are conversations. They are ordered
    by conv_id within spans of ids, and the spans are then linked to each other.
    """
    nodes = nodes.withColumn("span", F.expr(f"conv_id div {SPAN}"))
    spans = (nodes.where("depth > 0").groupBy(*PARENT_KEY, "span")
             .agg(F.min_by("node", "conv_id").alias("first"), F.count("*").alias("n")))
    by_parent = Window.partitionBy(*PARENT_KEY)
    in_order = by_parent.orderBy("span")
    spans = spans.select(
        F.col("p1").alias("k1"), F.col("p2").alias("k2"), "span", "first", F.lead("first").over(in_order).alias("next_first"),
        F.lag("first").over(in_order).isNull().alias("leads"), F.sum("n").over(by_parent).alias("n_children"))
    parents = nodes.select(*KEY, F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    links = spans.join(parents, KEY).select(
        F.col("k1").alias("p1"), F.col("k2").alias("p2"), "span", "next_first", "parent", "parent_conv_id")
    below = spans.where("leads").select(*KEY, F.col("first").alias("first_child"), "n_children")
    next_here = F.lead("node").over(Window.partitionBy(*PARENT_KEY, "span").orderBy("conv_id"))
    return (nodes.join(below, KEY, "left").join(ends, KEY, "left").withColumn("next_here", next_here)
            .join(links, [*PARENT_KEY, "span"], "left")
            .withColumns({"next_sibling": F.coalesce("next_here", "next_first"), "n_children": F.coalesce("n_children", F.lit(0))}))


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, joined by commas.

    Ids are first joined within spans, so that a node where very many end is hashed
    from few rows, one after the other, without holding them.
    """
    spans = (ends.groupBy(*KEY, F.expr(f"conv_id div {SPAN}").alias("span"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []
        for batch in batches:
            for k1, k2, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if now == (k1, k2):
                    state.update(b",")
                else:
                    if now:
                        done.append((*now, state.hexdigest()))
                    now, state = (k1, k2), hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*KEY, "ends_sha256"])
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*now, state.hexdigest())], [*KEY, "ends_sha256"])

    return (spans.repartition(*KEY).sortWithinPartitions(*KEY, "span").select(*KEY, "ids")
            .mapInArrow(digest, "k1 long, k2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Build the trie of all conversations and sum up every subtree.

    ``turns`` has conv_id (a long), turn, role and text. Turns are ordered by
    ``turn``, NULL first, equal ones by role and text, and repeated rows are
    repeated turns. NULL roles and texts count as empty; turns without a conv_id
    belong to no conversation and are left out. ``conversations`` (conv_id) names
    conversations that may have no turns. Other columns are not read.

    Returns one row per node, the textless root included: conv_id (the smallest
    one that starts with it), depth, parent_conv_id (NULL for the root), n_convs,
    n_children, n_leaves and saved_tokens of its subtree, and ends_sha256 of the
    conversations that end there. A text of n bytes shared by k conversations saves
    (k - 1) * n. Without conversations there are no nodes.
    """
    checkpoint_root(turns.sparkSession)
    talk = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(True).alias("spoken"))
    if conversations is not None:
        talk = talk.union(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(turns.schema["turn"].dataType), F.lit(""), F.lit(""), F.lit(False)))
    paths = _paths(talk).checkpoint()
    nodes = (paths.groupBy(*KEY)
             .agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.max(c).alias(c) for c in PARENT_KEY],
                  F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    tree = _linked(nodes, _ends_hashes(paths.where("is_end"))).checkpoint()
    # Along the tour, the next node mostly belongs to the same or a near conversation.
    sums = subtree_sums(tree.select(
        "node", "first_child", "next_sibling", "parent", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"], ["conv_id", "depth"])
    return (tree.join(sums, "node")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
