"""Tell the language of texts with error-correcting output codes.

Every language has a codeword of bits. For each bit, a classifier on character
n-grams tells the languages that have it from the others. A text gets the
language whose codeword loses least against the predicted bits, weighted by how
sure each classifier is; a close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.shingles import mix, text_chunks
from snapdiff.llm.slot_counts import slot_counts

GRAMS = (1, 2, 3, 4)
SLOTS = 1 << 14
#: Texts are read in pieces whose n-grams stay in the processor's cache.
PIECE_BYTES = 1 << 17
#: A text is ambiguous if its best score isn't this much above the next one.
AMBIGUOUS = 0.2
#: Languages are few; a table with more labels than this has something else in its column.
MAX_LANGUAGES = 1000
UNKNOWN = "und"
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of n languages, any two far apart.

    Up to five languages get all ways to split them in two; more get the best of
    several random codes.
    """
    if n <= 5:
        splits = np.arange(1, max(2, 2 ** (n - 1)))
        return np.where(splits[None] >> np.arange(n)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(n)
    size = int(np.ceil(10 * np.log2(n)))
    codes = [rng.choice([-1, 1], (n, size)) for _ in range(50)]
    return max(codes, key=lambda c: (size - (c @ c.T - 2 * size * np.eye(n)).max()) / 2)


def _gram_slots(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows, and the slots of all their n-grams of letters with each one's row; other characters count as one space."""
    for row, end, data, offsets in text_chunks(texts, PIECE_BYTES):
        owner = np.repeat(np.arange(end - row), np.diff(offsets))
        letter = _LETTER[data]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes, owner = np.where(letter, _LOWER[data], 32)[keep].astype(np.uint64), owner[keep]
        gram, slots, owners = np.zeros(len(codes), np.uint64), [], []
        for n in GRAMS:
            gram = gram[:len(codes) - n + 1] * np.uint64(257) + codes[n - 1:]
            same = owner[:len(gram)] == owner[n - 1:]
            slots.append((mix(gram + np.uint64(n << 40)) & np.uint64(SLOTS - 1)).astype(np.int64)[same])
            owners.append(owner[:len(gram)][same])
        yield row, end, np.concatenate(slots), np.concatenate(owners)


def identify_languages(docs: DataFrame, learn_from: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "lang") -> DataFrame:
    """Predict the language of every text: doc_id, lang_pred, score and ambiguous.

    ``learn_from`` has labelled texts; all of them are counted, and rows with a
    NULL text or label are left out. Scores lie between 0 and 1. NULL texts and
    texts without letters get ``und`` with score 0, as does every text if there is
    nothing to learn from. Repeated rows are kept; other columns are not read.
    """
    spark = docs.sparkSession
    labelled = learn_from.select(F.col(label_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        own = np.array([number[lang] for lang in batch.column(0).to_pylist()], np.int64)
        for row, _, slots, owner in _gram_slots(batch.column(1)):
            yield own[row + owner] * SLOTS + slots

    counts = slot_counts(labelled, count, max(1, len(languages)) * SLOTS).reshape(-1, SLOTS) + 0.5
    chances = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(chances))
    # For each bit, how much a slot speaks for the languages that have it.
    weights = np.stack([np.log(chances[bit > 0].mean(axis=0)) - np.log(chances[bit < 0].mean(axis=0))
                        if (bit > 0).any() and (bit < 0).any() else np.zeros(SLOTS) for bit in codes.T], axis=1)
    model = spark.sparkContext.broadcast(weights.astype(np.float32))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = np.ascontiguousarray(model.value.T, np.float64)
        for batch in batches:
            for row, end, slots, owner in _gram_slots(batch.column(1)):
                n = np.bincount(owner, minlength=end - row)
                sums = np.stack([np.bincount(owner, column[slots], end - row) for column in columns], axis=1)
                margins = sums / np.maximum(n, 1)[:, None] * np.minimum(n, 100)[:, None] / 10
                losses = np.logaddexp(0, -margins[:, None] * codes[None]).sum(axis=2)
                scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
                scores /= scores.sum(axis=1, keepdims=True)
                best = scores.argmax(axis=1)
                top = np.sort(scores, axis=1)
                second = top[:, -2] if len(codes) > 1 else np.zeros(end - row)
                known = batch.column(2).slice(row, end - row).to_numpy(zero_copy_only=False).astype(bool) & bool(languages)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row),
                    pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                    pa.array(np.where(known, top[:, -1], 0.0)), pa.array(~known | (top[:, -1] - second < AMBIGUOUS))],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean"
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(predict, schema))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return (identify_languages(docs, docs.where(~held_out()))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"))
