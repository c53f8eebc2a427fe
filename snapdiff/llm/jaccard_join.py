"""Similarity join of texts on the Jaccard similarity of their word shingles.

Two texts link when their shingle sets share at least ``threshold`` percent of
their union. The join finds every such link without comparing all texts:

1. Shingles get one global order, rare ones first. Two similar sets must then
   share a shingle in a short prefix of each, so only prefixes are joined.
2. A pair's sizes and the places of a shared shingle bound the overlap from
   above (length and positional filter). Shingles that no other text has in its
   prefix don't count as shared in the text whose prefix ends first; the other's
   may come after that end. Counts of shingles per hash range bound the
   difference from below (suffix filter).
3. Pairs that pass are verified once, exactly, on their whole sets.

Equal sets count as one from the start. Groups of near copies are not paired
in full: each shared shingle first links its texts with the most central of them
(the one with the fewest shingles of its own, as the original of the copies has), and only
texts that are still in different groups are paired after that. Links left out
this way run within one group, so the groups are the same.

Rarity comes from counts over all texts in slots, whose number follows the number
of texts up to a bound. A shared slot only makes a shingle look more common than it
is; it changes the order, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.operators.components import components
from snapdiff.llm.shingles import all_shingles, mix, shingle_sets
from snapdiff.llm.slot_counts import slot_counts
from snapdiff.session import checkpoint_root

THRESHOLD = 75
#: Fewest and most slots of the shingle counts that order shingles by rarity (4 bytes each).
COUNT_SLOTS = 1 << 20, 1 << 23
#: Fewest and most bits of a map that marks the keys worth shuffling (8 and 64 MB); a full map only filters less.
MAP_BITS = 1 << 26, 1 << 29
RANGES = 64
#: A shingle is rare if so many sets at most have it in their prefix.
RARE = 10


def _room(n: int, bounds: tuple[int, int]) -> int:
    """The power of two from ``n`` on, within bounds."""
    return min(max(1 << max(n - 1, 0).bit_length(), bounds[0]), bounds[1])


def _slot(hashes: np.ndarray, slots: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - slots.bit_length() + 1)).astype(np.int64)


def _set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit identity for each set, from its size and members."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(1)), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _signatures(docs: DataFrame, id_col: str, text_col: str, threshold: int) -> DataFrame:
    """Per text: identity and size of its set, its prefix and its counts per hash range."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    slots = _room(4 * texts.count(), COUNT_SLOTS)
    counts = spark.sparkContext.broadcast(slot_counts(
        texts.select("text"), lambda batch: (_slot(found, slots) for found in all_shingles(batch.column(0))), slots)
        .clip(max=2**20 - 1).astype(np.uint32))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, hashes, bounds in shingle_sets(batch.column(1)):
                sizes = np.diff(bounds)
                # The shingle's place in the global order, and its name from here on.
                ranks = (counts.value[_slot(hashes, slots)].astype(np.uint64) << np.uint64(44)
                         | hashes & np.uint64(2**44 - 1))
                keep = sizes - -(-threshold * sizes // 100) + (sizes > 0)
                ends = np.concatenate([[0], np.cumsum(keep)]).astype(np.int32)
                prefix = np.empty(ends[-1], np.uint64)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    own = ranks[a:b]
                    own.sort()
                    prefix[ends[i]:ends[i + 1]] = own[:keep[i]]
                owner = np.repeat(np.arange(end - row), sizes)
                ranges = np.bincount(owner * RANGES + (hashes >> np.uint64(58)).astype(np.int64),
                                     minlength=(end - row) * RANGES).clip(max=255).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(row, end - row),
                    "row_key": batch.column(2).slice(row, end - row),
                    "set_id": pa.array(_set_ids(hashes, bounds)), "n_shingles": pa.array(sizes, pa.int64()),
                    "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(prefix.view(np.int64))),
                    "ranges": pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(RANGES), end - row, [None, pa.py_buffer(ranges)]).cast(pa.binary())})

    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, row_key long, set_id long, "
              "n_shingles long, prefix array<long>, ranges binary")
    return texts.withColumn("row_key", F.xxhash64("doc_id", "text")).mapInArrow(sign, schema).checkpoint()


def _key_map(keys: DataFrame, size: int = MAP_BITS[0]) -> np.ndarray:
    """A bit for each value of a column of evenly spread longs, in a map of ``size`` bits (a power of two)."""
    bit = F.col(keys.columns[0]).bitwiseAND(size - 1) + 1
    rows = (keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    out = np.zeros((size // 32768, 4096), np.uint8)
    for bucket, bits in rows:
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _marked(key_map: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & (8 * len(key_map) - 1)
    return (key_map[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _postings(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """The prefix shingles that two or more sets share, with the sets that have them.

    Returns token, set_id, n (the set's size), own (how many of its prefix
    shingles no other set has in its prefix), pos (the token's place among the
    others), place (its place among all) and last (where the prefix ends in the
    global order).
    Of equal sets one row takes part. The maps let a few more rows and shingles
    through, which link with nothing new.
    """
    spark = signatures.sparkSession
    chosen = spark.sparkContext.broadcast(_key_map(sets.select("row_key")))
    prefixes = signatures.where("n_shingles > 0").select("row_key", "set_id", "n_shingles", "prefix")

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(chosen.value, batch.column(0).to_numpy())))
            yield pa.RecordBatch.from_pydict({"token": batch.column(3).flatten()})

    repeated = prefixes.mapInArrow(tokens, "token long").groupBy("token").count().where("count > 1").select("token")
    n_tokens = prefixes.agg(F.sum(F.size("prefix"))).first()[0] or 0
    shared = spark.sparkContext.broadcast(_key_map(repeated, _room(2 * n_tokens, MAP_BITS)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(chosen.value, batch.column(0).to_numpy())))
            prefix = batch.column(3)
            tokens = prefix.flatten().to_numpy()
            counts = prefix.value_lengths().to_numpy().astype(np.int64)
            at = np.flatnonzero(_marked(shared.value, tokens))
            owner = np.repeat(np.arange(len(counts)), counts)[at]
            common = np.bincount(owner, minlength=len(counts))
            ends = np.cumsum(counts)
            # Names are unsigned; with the first bit turned over, they have the same order as signed numbers.
            last = tokens[ends - 1] ^ np.int64(-2**63)
            yield pa.RecordBatch.from_pydict({
                "token": pa.array(tokens[at]), "set_id": batch.column(1).take(pa.array(owner)),
                "n": batch.column(2).take(pa.array(owner)), "own": pa.array((counts - common)[owner]),
                "pos": pa.array(np.arange(len(at)) - (np.cumsum(common) - common)[owner]),
                "place": pa.array(at - (ends - counts)[owner]), "last": pa.array(last[owner])})

    return prefixes.mapInArrow(pick, "token long, set_id long, n long, own long, pos long, place long, last long")


def _may_overlap(threshold: int, before: str = "pos") -> str:
    """Length and positional filter of two postings x and y of one shingle.

    The smaller of the ``before`` columns bounds the shared shingles that come
    before it, and the shorter remainder those from it on. Only the set whose prefix
    ends first leaves out its own shingles: the other would have them in its prefix.
    """
    rest = [f"{a}_n - if({a}_last <= {b}_last, {a}_own + {a}_pos, {a}_place)" for a, b in ("xy", "yx")]
    most = f"(least(x_{before}, y_{before}) + least({', '.join(rest)}))"
    return (f"100 * least(x_n, y_n) >= {threshold} * greatest(x_n, y_n) "
            f"and {100 + threshold} * {most} >= {threshold} * (x_n + y_n)")


def _side(name: str, source: str = "", columns: tuple[str, ...] = ("set_id", "n", "own", "pos", "place", "last")) -> list[Column]:
    return [F.col(source + column).alias(name if column == "set_id" else f"{name}_{column}")
            for column in columns]


def _may_differ_little(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Suffix filter: sizes per hash range differ by no more than two similar sets can."""
    sides = [sets.select(F.col("set_id").alias(s), F.col("n").alias(f"{s}_n"), F.col("ranges").alias(f"{s}_ranges"),
                         F.col("row_key").alias(f"{s}_row")) for s in ("a", "b")]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, RANGES)
                    .astype(np.int16) for name in ("a_ranges", "b_ranges"))
            total = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            least = -(-threshold * total // (100 + threshold))
            ok = np.abs(x - y).sum(axis=1) <= total - 2 * least
            yield batch.select(["a", "b", "a_row", "b_row"]).filter(pa.array(ok))

    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .select("a", "b", "a_row", "b_row", "a_n", "b_n", "a_ranges", "b_ranges")
            .mapInArrow(keep, "a long, b long, a_row long, b_row long").checkpoint())


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs of sets x, y, each tested once, whose whole sets are similar enough."""
    pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    pairs = _may_differ_little(pairs, sets, threshold)
    keys = pairs.select("a_row").union(pairs.select("b_row"))
    wanted = pairs.sparkSession.sparkContext.broadcast(_key_map(keys))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(wanted.value, batch.column(1).to_numpy())))
            for _, _, hashes, bounds in shingle_sets(batch.column(0)):
                yield pa.RecordBatch.from_pydict({
                    "set_id": pa.array(_set_ids(hashes, bounds)),
                    "members": pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])],
                                        pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                ok.append(100 * shared >= threshold * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    found = (texts.mapInArrow(members, "set_id long, members binary")
             .groupBy("set_id").agg(F.first("members").alias("members")))
    return (pairs.select("a", "b").join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").checkpoint())


def _grouped(docs: DataFrame, id_col: str, text_col: str, threshold: int) -> DataFrame:
    """Every row's set and the root of its group: doc_id, row_key, set_id, n_shingles, root."""
    checkpoint_root(docs.sparkSession)
    signatures = _signatures(docs, id_col, text_col, threshold)
    sets = (signatures.where("n_shingles > 0").groupBy("set_id")
            .agg(F.first("n_shingles").alias("n"), F.first("ranges").alias("ranges"),
                 F.min("row_key").alias("row_key")).checkpoint())
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key"))
    postings = _postings(signatures, sets)

    # Each shared shingle links its texts with one of them.
    first = (postings.groupBy("token")
             .agg(F.min(F.struct("own", "set_id", "n", "pos", "place", "last")).alias("first"),
                  F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("n_sets"))
             .where("low < high").select("token", "first", "n_sets"))
    with_first = postings.join(first, "token").where("set_id <> first.set_id").checkpoint()
    stars = with_first.select(*_side("x"), *_side("y", "first.")).where(_may_overlap(threshold))
    known = components(_verified(stars, texts, sets, threshold))

    # Pairs that are still apart, among the texts of each shingle. Two texts that
    # share a rare shingle are found by it. A common one then counts as the first that
    # they share, with no rare one: where that is wrong, another shingle finds them.
    by_set = Window.partitionBy("set_id")
    rare = F.when(F.col("n_sets") <= RARE, 1).otherwise(0)
    common = F.col("n_sets") > RARE
    apart = (with_first.select("token", "set_id", "n", "own", "pos", "place", "last", "n_sets")
             .withColumn("rare", F.sum(rare).over(by_set))
             .withColumn("rare_before", F.sum(rare).over(by_set.orderBy("pos")))
             .select("token", "set_id", "n", "place", "last", F.when(common, F.col("own") + F.col("rare")).otherwise(F.col("own")).alias("own"),
                     F.when(common, F.col("pos") - F.col("rare_before")).otherwise(F.col("pos")).alias("pos"),
                     F.when(common, 0).otherwise(F.col("pos")).alias("before"))
             .join(known.toDF("set_id", "root"), "set_id", "left")
             .withColumn("root", F.coalesce("root", "set_id")))
    mixed = (apart.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("token"))
    apart = apart.join(mixed, "token").checkpoint()
    columns = ("set_id", "n", "own", "pos", "place", "last", "before", "root")
    pairs = (apart.select("token", *_side("x", columns=columns)).join(apart.select("token", *_side("y", columns=columns)), "token")
             .where("x < y and x_root <> y_root").where(_may_overlap(threshold, "before")))
    links = _verified(pairs, texts, sets, threshold)
    roots = components(links.union(known.select("node", "root")))
    return (signatures.select("doc_id", "row_key", "set_id", "n_shingles")
            .join(roots.toDF("set_id", "root"), "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))


def similar_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        threshold: int = THRESHOLD) -> DataFrame:
    """Group texts that are linked, directly or through others, by shingle similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest ``doc_id`` of the group. NULL and empty
    texts and texts without words have no shingles and link with nothing, so
    their ``component_id`` is their own id. Repeated rows are kept and grouped.
    Rows with a NULL id take part; a group of only such rows has a NULL
    ``component_id``. Other columns are not read.
    """
    grouped = _grouped(docs, id_col, text_col, threshold)
    smallest = (grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")))
    return (grouped.join(smallest, "root", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      threshold: int = THRESHOLD) -> DataFrame:
    """Keep the document with the smallest id of each group, with all its columns.

    Texts without words are all kept. Only documents of groups with two or more
    rows are shuffled; the others stay where they are read.
    """
    groups = _grouped(docs, id_col, text_col, threshold).where("n_shingles > 0").checkpoint()
    chosen = groups.groupBy("root").agg(F.min(F.struct("doc_id", "row_key")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    copied = groups.join(chosen, "root").select("row_key").checkpoint()
    marks = docs.sparkSession.sparkContext.broadcast(_key_map(copied))
    names = docs.columns
    keyed = docs.select("*", F.xxhash64(id_col, text_col).alias("row_key")).toDF(*map(str, range(len(names))), "row_key")

    def having(marked: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(batch.num_columns - 1).to_numpy()
                yield batch.filter(pa.array(_marked(marks.value, keys) == marked))

        return keyed.mapInArrow(pick, keyed.schema)

    singles = having(True).join(copied.distinct(), "row_key", "left_anti")
    firsts = having(True).join(chosen.select("kept.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return having(False).unionByName(singles).unionByName(firsts).drop("row_key").toDF(*names)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
