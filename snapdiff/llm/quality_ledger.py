"""Quality rules of documents, kept as a ledger of failure bits.

Each rule is evaluated once per document. The ledger stores what was measured
and one bit per failed rule, so policies (named sets of rules) can be applied,
compared and taken apart later without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.words import words

#: Name and failure condition of each rule; a rule's place is its bit and never changes.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("capitals", "10 * n_capitals > 4 * word_chars"),
)
#: Versions of the policies: the rules that a document must pass.
POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "standard-1": tuple(name for name, _ in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def _repeated_words(tokens: str) -> list[tuple[str, Column]]:
    """Steps that count the words in 3-word windows found twice or more.

    Windows are sorted by hash, so equal ones become neighbours. Each repeated
    window then adds those of its three words that the one before it doesn't cover.
    """
    windows = F.transform(
        F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i")))
    h = lambda i: F.get("sorted_windows", i)["h"]
    repeated = F.filter("sorted_windows", lambda w, i: F.coalesce(w["h"] == h(i - 1), F.lit(False))
                        | F.coalesce(w["h"] == h(i + 1), F.lit(False)))
    return [
        ("sorted_windows", F.sort_array(windows)),
        ("starts", F.sort_array(F.transform(repeated, lambda w: w["i"]))),
        ("n_repeat_words", F.aggregate(
            "starts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
            lambda done, i: F.struct((done["n"] + F.least(F.lit(3), i - done["last"])).alias("n"), i.alias("last")),
            lambda done: done["n"])),
    ]


def _measured(docs: DataFrame, kept: Column, text_col: str) -> DataFrame:
    """``kept`` as the column row, the measurements and the failure bits."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.select(kept.alias("row"), text.alias("text")).withColumns({
        "tokens": words("text"),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long"),
    })
    for name, step in _repeated_words("tokens"):
        out = out.withColumn(name, step)
    out = out.select(
        "row", F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"), "n_capitals")
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return out.withColumn("failed", failed)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every document and evaluate every rule.

    Returns one row per input row: doc_id, the measurements as longs and
    ``failed``, the bits of the failed rules. A NULL text counts as empty. Other
    columns are not read.
    """
    return _measured(docs, F.col(id_col), text_col).withColumnRenamed("row", "doc_id")


def passing_documents(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule of a policy, with all their columns."""
    # A filter would be pushed below the measurements and repeat them in every condition.
    kept = F.explode(F.when(passes(policy), F.array("row"))).alias("row")
    return _measured(docs, F.struct("*"), text_col).select(kept).select("row.*")


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that it rejects, and those that only it rejects.

    The ledger is first counted by its failure bits, so at most one row for each
    combination of rules leaves a task.
    """
    counted = (ledger.select(F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("bits"))
               .groupBy("bits").agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    return (counted.select("bits", "n", F.inline(rules)).groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of all documents under the current policies."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base-1")).alias("base_failed"), passes("standard-1").alias("kept"), "failed")
