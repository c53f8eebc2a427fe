"""Accept or reject URLs by rules and, where no rule fits, by two character models.

URLs that a rule decides train a smoothed variable-order Markov model each for
accepted and rejected ones. The rest are judged by the difference of the two
log-likelihoods per character, against a threshold calibrated on URLs held out
from training.

The models are tables of counts that grow with the URLs. URLs are judged in blocks:
each block lists its distinct strings of characters, and Spark sends it the counts of
these only, so no model has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.shingles import mix
from snapdiff.session import new_state_dir

#: Verdict and the host and path that it covers; the longest rule that fits wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Characters of context, and how much a shorter context counts where a longer one is rare.
ORDER = 5
BACKOFF = 2.0
#: Characters of URLs in a block; one longer URL is a block of its own.
BLOCK_CHARS = 1 << 18
#: Steps of scores between which the threshold is chosen.
_BINS = 1 << 10
_RANGE = 8.0


def split_url(url: str) -> tuple:
    """Host (A-Z in lower case) and path Columns; empty for NULL and for URLs without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def _rule(rules: tuple):
    """The longest rule that fits a row's host and path: a struct of verdict and rule, or NULL."""
    out = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def _keys(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character of the URLs: its URL, and for each order the keys of its context and of both.

    Keys are 64-bit hashes, so that different strings practically never share one.
    """
    pad = b"\x02" * ORDER
    texts = [pad + url.encode() + b"\x03" for url in urls]
    sizes = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    codes = np.where((codes >= 48) & (codes <= 57), np.uint64(48), codes)
    ends = np.cumsum(sizes)
    at = np.ones(len(codes), bool)
    for i in range(ORDER):
        at[ends - sizes + i] = False
    at = np.flatnonzero(at)
    context, contexts, pairs = np.ones(len(at), np.uint64), [], []
    for order in range(ORDER + 1):
        if order:
            context = context * np.uint64(0x100000001B3) + codes[at - order] + np.uint64(1)
        contexts.append(mix(context * np.uint64(257)))
        pairs.append(mix(context * np.uint64(257) + codes[at] + np.uint64(1)))
    return np.searchsorted(ends, at, "right"), np.array(contexts).view(np.int64), np.array(pairs).view(np.int64)


def _scores(urls: list[str], counts: pa.StructArray | None) -> np.ndarray:
    """Log-likelihood per character of the accepted model less that of the rejected one.

    ``counts`` has the URLs' keys that occur in URLs to learn from, in order, with their counts.
    """
    if not urls or counts is None:
        return np.zeros(len(urls))
    owner, contexts, pairs = _keys(urls)
    known = counts.field("key").to_numpy()
    numbers = np.stack([counts.field(name).to_numpy() for name in ("rejected", "accepted")])

    def count(keys: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[place] == keys, numbers[:, place], 0)

    chances = np.full((2, len(owner)), 1 / 256)
    for context, pair in zip(contexts, pairs):
        chances = (count(pair) + BACKOFF * chances) / (count(context) + BACKOFF)
    return np.bincount(owner, np.log(chances[1]) - np.log(chances[0]), len(urls)) / np.bincount(owner, minlength=len(urls))


def _blocks(urls: DataFrame) -> DataFrame:
    """Gather URLs into blocks: ``block``, ``urls`` and ``keys``.

    ``urls`` has url, label (0 rejected, 1 accepted, NULL undecided) and learn
    among its columns. Each of a block's keys has its counts in the rejected and
    accepted URLs to learn from, and tells whether a URL to judge needs it.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum([len(url) for url in batch["url"].to_pylist()])
            cuts = [0, *(np.flatnonzero(np.diff(size // BLOCK_CHARS)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                owner, contexts, pairs = _keys(rows["url"].to_pylist())
                keys, place = np.unique(np.concatenate([contexts, pairs]), return_inverse=True)
                learn, label = (rows[name].to_numpy(zero_copy_only=False) for name in ("learn", "label"))
                place, learn, accepted = place.reshape(-1, len(owner)), learn.astype(bool)[owner], (label == 1)[owner]
                count = lambda chosen: np.bincount(place[:, chosen].ravel(), minlength=len(keys))
                found = pa.StructArray.from_arrays(
                    [pa.array(keys), pa.array(count(learn & ~accepted)), pa.array(count(learn & accepted)), pa.array(count(~learn) > 0)],
                    ["key", "rejected", "accepted", "needed"])
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays([pa.array([number]), whole(rows.to_struct_array()), whole(found)], ["block", "urls", "keys"])
                number += 1

    return urls.mapInArrow(gather, f"block long, urls array<{urls.schema.simpleString()}>, "
                                   "keys array<struct<key: bigint, rejected: bigint, accepted: bigint, needed: boolean>>")


def _scored(blocks: DataFrame) -> DataFrame:
    """The URLs of all blocks with their ``score``, NULL for those to learn from."""
    keys = blocks.select("block", F.inline("keys"))
    totals = (keys.where("rejected + accepted > 0").groupBy("key")
              .agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")))
    counts = (keys.where("needed").select("block", "key").join(totals, "key").groupBy("block")
              .agg(F.array_sort(F.collect_list(F.struct("key", "rejected", "accepted"))).alias("counts")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for urls, counts in zip(batch["urls"], batch["counts"]):
                urls = urls.values
                judge = ~urls.field("learn").to_numpy(zero_copy_only=False).astype(bool)
                texts = urls.field("url").filter(pa.array(judge)).to_pylist()
                scores = np.zeros(len(urls))
                scores[judge] = _scores(texts, counts.values)
                yield pa.RecordBatch.from_arrays([*urls.flatten(), pa.array(scores, mask=~judge)], [*(f.name for f in urls.type), "score"])

    row = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema["urls"].dataType.elementType.fields)
    return blocks.select("block", "urls").join(counts, "block", "left").select("urls", "counts").mapInArrow(score, f"{row}, score double")


def _threshold(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected URLs held out from training."""
    step = F.floor((F.greatest(F.lit(-_RANGE), F.least(F.lit(_RANGE * 0.999), "score")) + _RANGE) / (2 * _RANGE) * _BINS)
    graded = np.zeros((2, _BINS))
    for row in scored.where("label is not null and not learn").groupBy("label", step.alias("step")).count().collect():
        graded[row["label"], row["step"]] = row["count"]
    if not graded.any(axis=1).all():
        return -np.inf
    rejected, accepted = (np.concatenate([[0], np.cumsum(n)]) / n.sum() for n in graded)
    errors = accepted - rejected
    # The middle of the thresholds that separate best.
    return float(np.median(np.flatnonzero(errors <= errors.min() + 1e-9)) / _BINS * 2 * _RANGE - _RANGE)


def url_verdicts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple = RULES) -> DataFrame:
    """Judge every URL: page_id, host, path, rule, verdict and score.

    ``rule`` is the longest rule that fits, else NULL; its verdict counts. Other
    URLs are allowed if their score reaches the calibrated threshold; ``score`` is
    NULL where a rule decides. NULL URLs and URLs without a host are blocked. Where
    the rules decide URLs of one kind only, there is nothing to compare and the rest
    are allowed. Repeated rows are kept; other columns are not read.
    """
    host, path = split_url(url_col)
    decided = F.col("found").isNotNull()
    # One URL in five is held out to calibrate the threshold.
    urls = (pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
            .withColumn("found", _rule(rules).cast("struct<verdict:string,rule:string>"))
            .select("page_id", "host", "path", F.concat("host", "path").alias("url"), F.col("found.rule").alias("rule"),
                    F.when(decided, (F.col("found.verdict") == "allow").cast("int")).alias("label"),
                    (decided & (F.pmod(F.xxhash64("host", "path"), F.lit(5)) != 0)).alias("learn")))
    spark, folder = pages.sparkSession, new_state_dir(pages.sparkSession, "url-verdicts")
    # Blocks give both the counts and the URLs to judge, and scores both the threshold and the verdicts.
    _blocks(urls).write.parquet(f"{folder}/blocks")
    _scored(spark.read.parquet(f"{folder}/blocks")).write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    allowed = F.coalesce(F.col("label") == 1, (F.col("score") >= _threshold(scored)) & (F.col("host") != ""))
    return scored.select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"),
                         F.when(F.col("label").isNull(), F.col("score")).alias("score"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return url_verdicts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
