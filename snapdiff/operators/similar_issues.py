"""Issues of a repository that are most alike, as possible duplicates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Issues compared with as many others in one go, and words that are multiplied at a time.
BLOCK = 512
WORDS = 4096


def weighted_words(issues: DataFrame) -> DataFrame:
    """Each issue's words with their weights, as a vector of length 1.

    ``issues`` has target, id and text, one row per issue. A word counts more if
    its issue repeats it and if few issues of the repository have it. Returns
    target, id, words (hashes) and weights; an issue whose words are in every
    issue, or that has none, has no row.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    used = (issues.select("target", "id", F.explode(words).alias("word"))
            .groupBy("target", "id", F.xxhash64("word").alias("word")).agg(F.count("*").alias("n")))
    known = (used.groupBy("target", "word").agg(F.count("*").alias("n_with"))
             .join(issues.groupBy("target").agg(F.count("*").alias("n_issues")), "target").where("n_with < n_issues"))
    weight = (1 + F.log("n")) * F.log(F.col("n_issues") / F.col("n_with"))
    vectors = (used.join(known, ["target", "word"]).withColumn("weight", weight).groupBy("target", "id")
               .agg(F.array_sort(F.collect_list(F.struct("word", "weight"))).alias("words"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")))
    return vectors.select("target", "id", F.col("words.word").alias("words"),
                          F.transform("words.weight", lambda w: w / F.col("norm")).alias("weights"))


def _products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Products of all vectors of one table with those of another, a bounded number of words at a time."""
    parts = []
    for table in (left, right):
        words, weights = (table[name].combine_chunks() for name in ("words", "weights"))
        parts.append((np.repeat(np.arange(len(words)), words.value_lengths().to_numpy()), words.flatten().to_numpy(), weights.flatten().to_numpy()))
    shared = np.intersect1d(parts[0][1], parts[1][1])
    out = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), WORDS):
        some = shared[start:start + WORDS]
        dense = []
        for n, (rows, words, weights) in zip(out.shape, parts):
            place = np.minimum(np.searchsorted(some, words), len(some) - 1)
            here = some[place] == words
            matrix = np.zeros((n, len(some)))
            matrix[rows[here], place[here]] = weights[here]
            dense.append(matrix)
        out += dense[0] @ dense[1].T
    return out


def similar_issues(issues: DataFrame, n_similar: int = 3) -> DataFrame:
    """For each open issue, the earlier ones of its repository that are most alike.

    ``issues`` has target, id, text and is_open, one row per issue. Likeness is
    the cosine of both issues' word weights, rounded to six decimals; ties go to
    the smaller id.

    A repository's issues are dealt to blocks, and each pair of blocks is compared
    in a group of its own that passes on only the best of every open issue. So a
    repository with very many issues spreads over many tasks.
    """
    best = Window.partitionBy("target", "id").orderBy(F.desc("similarity"), "similar_id")
    sizes = issues.groupBy("target").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    vectors = (weighted_words(issues).join(issues.select("target", "id", "is_open"), ["target", "id"]).join(sizes, "target")
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks"))))
    every = F.explode(F.expr("sequence(0, n_blocks - 1)"))
    columns = ["id", "words", "weights"]
    asking = vectors.where("is_open").select("target", F.col("block").alias("open_block"), every.alias("block"), F.lit(True).alias("asks"), *columns)
    asked = vectors.select("target", every.alias("open_block"), "block", F.lit(False).alias("asks"), *columns)

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        left, right = group.filter(pa.array(asks)), group.filter(pa.array(~asks)).sort_by("id")
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        scores = np.round(_products(left, right), 6) if len(ids) and len(others) else np.zeros((len(ids), len(others)))
        scores[others[None] >= ids[:, None]] = 0
        # A stable sort leaves equal scores in order of their ids.
        top = np.argsort(-scores, axis=1, kind="stable")[:, :n_similar]
        rows, places = np.repeat(np.arange(len(ids)), top.shape[1]), top.ravel()
        found = scores[rows, places] > 0
        rows, places = rows[found], places[found]
        return pa.table({"target": pa.array([group["target"][0].as_py()] * len(rows), pa.string()), "id": ids[rows],
                         "similar_id": others[places], "similarity": scores[rows, places]})

    return (asking.union(asked).groupBy("target", "open_block", "block")
            .applyInArrow(compare, "target string, id long, similar_id long, similarity double")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= n_similar)
            .select("target", "id", "rank", "similar_id", "similarity"))
