"""Mix sources to target weights, in whole blocks dealt to output shards.

Every source is cut into ``BLOCKS`` blocks by a hash of its rows. A source's
target tells how many of its blocks the mix draws, some more than once. The
drawn blocks go to output shards by a splitting tree: each node halves its
quota of blocks, and how many come from each source follows the multivariate
hypergeometric distribution, as if all blocks were shuffled and cut. The result
is a random mix whose shards each hold exact quotas, without a global shuffle.

All choices come from hashes of the rows, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.words import word_count
from snapdiff.session import checkpoint_root

WEIGHTS = (5, 2, 1)
#: Share of all words that the mix takes, and most copies of a source, in percent and times.
TOTAL_PERCENT = 150
MOST_COPIES = 2
BLOCKS = 1024
SHARD_LEVELS = 6
#: Columns that the mix adds.
ADDED = ("size", "source_size", "target", "taken", "shards", "shard")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share the words of the mix among sources by weight.

    ``sizes`` has one row per source: source, source_size. Sources ordered by
    code point, NULL last, weigh ``WEIGHTS`` in turn. No target exceeds
    ``MOST_COPIES`` times its source; what is left over goes to the others by
    weight. Sources are few compared with rows, so one task orders them.
    """
    everything = Window.partitionBy()
    weight = F.get(F.array(*map(F.lit, WEIGHTS)),
                   (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHTS))
    # Sources reach their limit in the order of limit / weight. The level is the
    # words per weight once those that reach it are full.
    by_limit = Window.orderBy("full_at", F.asc_nulls_last("source"))
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    out = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_COPIES)
           .withColumn("full_at", F.col("limit") / F.col("weight"))
           .withColumn("left", F.sum("source_size").over(everything) * TOTAL_PERCENT / 100
                       - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
           .withColumn("weights_left", F.sum("weight").over(everything)
                       - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
           .withColumn("level", F.col("left") / F.col("weights_left")).withColumn("place", F.row_number().over(by_limit)))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)["level"]
    return out.withColumn("target", F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.col("limit")))
                          ).select("source", "source_size", "target")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), 0)


def hypergeometric(total: Column, marked: Column, draws: Column, u: Column) -> Column:
    """Marked items among ``draws`` taken from ``total``: the value at quantile ``u`` of [0, 1)."""
    zero = F.lit(0.0)

    def draw(given: Column) -> Column:
        total, marked, draws, low = (given[name] for name in ("total", "marked", "draws", "low"))
        high = F.least(marked, draws)
        ks = F.when(high > low, F.sequence(low + 1, high)).otherwise(F.array().cast("array<bigint>"))

        def log_weights() -> Column:
            """log P(k) - log P(low) for every k above low."""
            ratio = lambda k: F.log((marked - k + 1) * (draws - k + 1) / (k * (total - marked - draws + k)))
            return F.aggregate(ks, F.struct(zero.alias("l"), F.array(zero).alias("all")), lambda a, k: _let(
                a["l"] + ratio(k), lambda l: F.struct(l.alias("l"), F.array_append(a["all"], l).alias("all"))),
                lambda a: a["all"])

        def pick(logs: Column) -> Column:
            weights = _let(F.array_max(logs), lambda top: F.transform(logs, lambda l: F.exp(l - top)))
            return _let(weights, lambda w: _let(F.aggregate(w, zero, lambda x, y: x + y) * given["u"], lambda goal: F.aggregate(
                w, F.struct(zero.alias("sum"), F.lit(-1).cast("long").alias("k")),
                lambda a, x: F.struct((a["sum"] + x).alias("sum"), (a["k"] + F.when(a["sum"] <= goal, 1).otherwise(0)).alias("k")),
                lambda a: a["k"])))

        return low + _let(log_weights(), pick)

    return _let(F.struct(total.alias("total"), marked.alias("marked"), draws.alias("draws"), u.alias("u"),
                         F.greatest(F.lit(0), draws + marked - total).alias("low")), draw)


def _split(nodes: DataFrame, levels: int) -> DataFrame:
    """Split the blocks of each row's sources among 2**levels shards.

    ``nodes`` has quotas (an array of source and n) and wanted: how many blocks
    each shard gets in all, or NULL to give each the same number or one less.
    Returns source, shard and n.
    """
    zero = F.lit(0).cast("long")
    nodes = nodes.select(zero.alias("node"), "quotas", "wanted")
    for level in range(levels):
        total = F.aggregate("quotas", zero, lambda n, q: n + q["n"])
        half = 2 ** (levels - level - 1)
        wanted = F.aggregate(F.slice("wanted", (F.col("node") * 2 * half + 1).cast("int"), half), zero, lambda n, w: n + w)

        def deal(state: Column, quota: Column) -> Column:
            """Draw a source's blocks for the left half, given what earlier sources took."""
            u = F.shiftrightunsigned(F.xxhash64(F.lit(level), F.col("node"), quota["source"]), 11) / F.lit(float(2**53))
            drawn = hypergeometric(state["total"], quota["n"], state["draws"], u)
            return _let(drawn, lambda k: F.struct(
                (state["total"] - quota["n"]).alias("total"), (state["draws"] - k).alias("draws"),
                F.array_append(state["left"], k).alias("left")))

        start = F.struct(total.alias("total"), F.coalesce(wanted, F.ceil(total / 2)).alias("draws"), F.array().cast("array<bigint>").alias("left"))
        nodes = nodes.withColumn("left", F.aggregate("quotas", start, deal, lambda state: state["left"]))
        left = F.zip_with("quotas", "left", lambda q, k: F.struct(q["source"].alias("source"), k.alias("n")))
        right = F.zip_with("quotas", "left", lambda q, k: F.struct(q["source"].alias("source"), (q["n"] - k).alias("n")))
        halves = [F.struct((F.col("node") * 2 + side).alias("node"), part.alias("quotas"))
                  for side, part in enumerate((left, right))]
        nodes = nodes.select("wanted", F.inline(F.array(*halves)))
    return nodes.select(F.col("node").alias("shard"), F.inline("quotas"))


def shard_quotas(blocks: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """Split each source's blocks among 2**levels shards.

    ``blocks`` has source and n_blocks. Returns source, shard and n_blocks; each
    shard gets the same number of blocks, or one less.

    Sources are gathered into strata, about as many as a stratum has sources. The
    strata are dealt to shards first, and then each one's sources among the blocks
    that it got, so that no task deals all sources.
    """
    strata = math.isqrt(blocks.count()) + 1
    placed = blocks.select("source", F.col("n_blocks").cast("long").alias("n"), F.pmod(F.xxhash64("source"), F.lit(strata)).alias("stratum"))
    quotas = lambda source: F.array_sort(F.collect_list(F.struct(F.col(source).alias("source"), "n"))).alias("quotas")
    dealt = _split(placed.groupBy("stratum").agg(F.sum("n").alias("n")).agg(quotas("stratum"))
                   .withColumn("wanted", F.lit(None).cast("array<bigint>")), levels)
    wanted = (dealt.groupBy(F.col("source").alias("stratum"))
              .agg(F.array_sort(F.collect_list(F.struct("shard", "n")))["n"].alias("wanted")))
    return (_split(placed.groupBy("stratum").agg(quotas("source")).join(wanted, "stratum"), levels)
            .select("source", "shard", F.col("n").alias("n_blocks")))


def _drawn_blocks(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """The blocks that the mix takes, once for each time: source, pass, block, place and upto.

    Every pass over a source takes its blocks in another order, the last one only
    as far as the target goes. There the last block is taken up to the row whose
    key is ``upto``.
    """
    sizes = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    in_order = Window.partitionBy("source", "pass").orderBy("order", "block")
    passes = F.explode(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))).alias("pass")
    drawn = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .select("source", "block", "block_size", "source_size", "target", passes)
             .withColumn("goal", F.col("target") - F.col("pass") * F.col("source_size"))
             .withColumn("order", F.xxhash64("source", "pass", "block"))
             .withColumn("before", F.sum("block_size").over(in_order) - F.col("block_size"))
             .where("before < goal")
             .withColumn("room", F.col("goal") - F.col("before")))
    cut = drawn.where("room < block_size").select(F.col("source").alias("s"), F.col("block").alias("b"), "pass", "room")
    by_key = Window.partitionBy("s", "b", "pass").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    last = (rows.join(cut, rows["source"].eqNullSafe(cut["s"]) & (rows["block"] == cut["b"]))
            .withColumn("taken", F.sum("size").over(by_key))
            .groupBy("s", "b", "pass")
            .agg(F.max(F.when(F.col("taken") - F.col("size") / 2 <= F.col("room"), F.col("key"))).alias("upto")))
    joined = drawn.join(last, drawn["source"].eqNullSafe(last["s"]) & (drawn["block"] == last["b"])
                        & (drawn["pass"] == last["pass"]), "left")
    most, least = F.lit(2**63 - 1), F.lit(-2**63)
    place = F.row_number().over(Window.partitionBy("source").orderBy(drawn["pass"], "order", "block")) - 1
    return joined.select("source", drawn["pass"], "block", place.cast("long").alias("place"),
                         F.when(F.col("room") >= F.col("block_size"), most)
                         .otherwise(F.coalesce("upto", least)).alias("upto"))


def _kept_names(columns: tuple[str, ...]) -> list[str]:
    """Names for the kept columns: those that the mix uses itself get ``_kept`` at their end."""
    used, names = {*ADDED, *(c.lower() for c in columns)}, []
    for name in columns:
        if name.lower() in ADDED:
            while name.lower() in used:
                name += "_kept"
            used.add(name.lower())
        names.append(name)
    return names


def mix(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text", source_col: str = "source",
        levels: int = SHARD_LEVELS) -> DataFrame:
    """Decide for every document how often, and in which shards, the mix has it.

    A document's size is its number of words. Returns one row per input row: the
    columns named by ``keep``, size, source_size, target (words the mix wants
    from its source), taken (words it takes from this document, repeats counted)
    and shards (one entry for each time). NULL texts and texts without words have
    size 0 and take nothing; a NULL source is a source of its own. A kept column
    with the name of one that the mix adds gets ``_kept`` at the end of its name.
    """
    checkpoint_root(docs.sparkSession)
    key = F.xxhash64(*dict.fromkeys((*keep, text_col)))
    keyed = docs.select(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], F.col(source_col).alias("source"),
                        word_count(text_col).alias("size"), key.alias("key"))
    keyed = keyed.withColumn("block", F.pmod("key", F.lit(BLOCKS)))
    rows = keyed.select("source", "size", "key", "block").checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).checkpoint()
    drawn = _drawn_blocks(rows, targets).checkpoint()

    quotas = shard_quotas(drawn.groupBy("source").agg(F.count("*").alias("n_blocks")), levels)
    earlier = Window.partitionBy("source").orderBy("shard")
    dealt = (quotas.withColumn("end", F.sum("n_blocks").over(earlier)).where("n_blocks > 0")
             .select(F.col("source").alias("s"), "shard",
                     F.explode(F.expr("sequence(end - n_blocks, end - 1)")).alias("p")))
    uses = (drawn.join(dealt, drawn["source"].eqNullSafe(dealt["s"]) & (drawn["place"] == dealt["p"]))
            .groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard", "upto"))).alias("uses")))
    blocks = (rows.select("source", "block").distinct().alias("r")
              .join(targets.alias("t"), F.expr("r.source <=> t.source"))
              .join(uses.alias("u"), F.expr("r.source <=> u.source and r.block = u.block"), "left")
              .selectExpr("r.source as s", "r.block as b", "source_size", "target", "uses"))
    shards = F.coalesce(F.transform(F.filter("uses", lambda use: F.col("key") <= use["upto"]), lambda use: use["shard"]),
                        F.array().cast("array<bigint>"))
    return (keyed.join(blocks, keyed["source"].eqNullSafe(blocks["s"]) & (keyed["block"] == blocks["b"]))
            .withColumn("shards", F.when(F.col("size") > 0, shards).otherwise(F.array().cast("array<bigint>")))
            .select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(_kept_names(keep))], "size", "source_size", "target",
                    (F.col("size") * F.size("shards")).alias("taken"), "shards"))


def mixed_rows(plan: DataFrame) -> DataFrame:
    """The documents of the mix, once for each shard entry, shuffled within each task's part of a shard."""
    out = plan.withColumn("shard", F.explode("shards")).drop("shards")
    return out.sortWithinPartitions("shard", F.xxhash64("shard", *[c for c in out.columns if c != "shard"]))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
