"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text into byte ranges. Where ranges of both overlap, their
tokens are linked; how often two ids are linked over all texts tells which tokens
of one vocabulary stand for which of the other, for example to carry embeddings
from one model to another.

Tasks work on whole columns with Arrow. Texts are gathered into blocks of a bounded
size, and a block's tokens lie flat in one array, with running byte sums that tell
where each token ends. A hash join on these ends merges both tokenizations. Each
block counts its pairs of ids; Spark adds the counts up and sends every block the
totals of its own pairs only, so no table of all pairs has to fit into a task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.session import new_state_dir

#: Bytes of text that are tokenized at once, and that share a table of pairs. One longer text is a block of its own.
STEP_BYTES = 1 << 20
BLOCK_BYTES = 1 << 23
#: How byte-level tokenizers cut a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PER_DOC = ("n_a", "n_b", "n_groups", "n_links")


def _letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Bytes and length of each token id, and the id as text."""

    tokens: pa.Array

    def __post_init__(self) -> None:
        self.lengths = pc.binary_length(self.tokens).to_numpy(zero_copy_only=False).astype(np.int64)
        self.names = pa.array(map(str, range(len(self.tokens))), pa.string())


class ByteTokenizer:
    """A byte-level BPE tokenizer from its JSON file. Ids must follow the order of merges."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        letters, special = _letters(), {token["id"] for token in saved["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in saved["model"]["vocab"].items() if i not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: token for token, i in ranks.items()}
        self.vocabulary = Vocabulary(pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.vocabulary = Vocabulary(pa.array(
            [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in enumerate(pieces)], pa.binary()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self._model.encode(texts, num_threads=1)]


def _same_bytes(ids: list[np.ndarray], vocabulary: Vocabulary, texts: list[bytes]) -> np.ndarray:
    """Which texts their tokens give back exactly."""
    flat = vocabulary.tokens.take(pa.array(np.concatenate(ids)))
    ends = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1)[np.cumsum([0, *map(len, ids)])]
    data = memoryview(flat.buffers()[2] or b"").cast("B")
    return np.array([data[start:end] == text for start, end, text in zip(ends, ends[1:], texts)])


def _joined(names: pa.Array, ids: np.ndarray, last: np.ndarray) -> pa.Array:
    """The ids as text, joined by commas up to each marked last one."""
    bounds = np.concatenate([[0], np.flatnonzero(last) + 1]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), names.take(pa.array(ids))), ",")


def _merge(a_ids: list[np.ndarray], b_ids: list[np.ndarray], a: Vocabulary, b: Vocabulary) -> tuple[np.ndarray, dict]:
    """Merge two tokenizations of the same texts.

    Every stretch between two neighbouring token ends lies in one token of each
    side, and any two overlapping tokens share one stretch, so stretches are
    links. Returns each link's pair of ids as one number, and each text's figures.
    """
    flat_a, flat_b = np.concatenate(a_ids), np.concatenate(b_ids)
    side_a = pa.table({"end": np.cumsum(a.lengths[flat_a]), "a": flat_a})
    side_b = pa.table({"end": np.cumsum(b.lengths[flat_b]), "b": flat_b})
    links = side_a.join(side_b, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    ends_a, ends_b = (links[c].is_valid().to_numpy() for c in ("a", "b"))
    both = ends_a & ends_b
    pairs = (pc.fill_null_backward(links["a"]).to_numpy().astype(np.int64) << 32) | pc.fill_null_backward(links["b"]).to_numpy()

    # The last token of a text ends it on both sides.
    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
    text_ends = np.flatnonzero(ends_a)[np.cumsum(n_a) - 1] + 1
    n_groups = np.diff(np.cumsum(both)[text_ends - 1], prepend=0)
    groups = pc.binary_join_element_wise(
        _joined(a.names, flat_a, both[ends_a]), _joined(b.names, flat_b, both[ends_b]), "|")
    bounds = np.concatenate([[0], np.cumsum(n_groups)]).astype(np.int32)
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds), groups), ";")
    return pairs, {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.diff(text_ends, prepend=0),
                   "groups_sha256": [hashlib.sha256(group.as_buffer()).hexdigest() for group in groups]}


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in runs of about ``STEP_BYTES`` of text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(size // STEP_BYTES)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _planes(numbers: np.ndarray) -> bytes:
    """Pack whole numbers below 2**32: byte by byte of all numbers, which compresses well."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    data = pa.decompress(packed, 4 * n, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, n).T).view("<u4").ravel()


def aligned_blocks(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize and align all texts, in blocks.

    Returns one row per block: ``block``, ``docs`` (for each row of the input its
    id, numbers of tokens, groups and links, and the hash of its groups),
    ``pairs`` (the ids linked in the block and how often) and ``links`` (the packed
    places in ``pairs`` of all links, in order of the texts).
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    figures = ", ".join(f"{name}: bigint" for name in _PER_DOC)
    schema = (f"block long, docs array<struct<doc_id: {id_type}, {figures}, groups_sha256: string>>, "
              "pairs array<struct<a: int, b: int, n: bigint>>, links binary")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = ByteTokenizer(byte_vocabulary), PieceTokenizer(piece_model)
        number = TaskContext.get().partitionId() << 32
        rows, links, size = [], [], 0

        def block() -> pa.RecordBatch:
            """What has been gathered, as one row. Frequent pairs come first and get small numbers."""
            counted = pa.table({"pair": np.concatenate([np.empty(0, np.int64), *links])}).group_by("pair", use_threads=False).aggregate(
                [("pair", "count")]).sort_by([("pair_count", "descending")])
            known = counted["pair"].to_numpy()
            order = np.argsort(known)
            places = [order[np.searchsorted(known, part, sorter=order)] for part in links]
            pairs = pa.StructArray.from_arrays(
                [pa.array((known >> 32).astype(np.int32)), pa.array((known & 0xFFFFFFFF).astype(np.int32)),
                 counted["pair_count"].combine_chunks().cast(pa.int64())], ["a", "b", "n"])
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), whole(pa.concat_arrays(rows)), whole(pairs),
                 pa.array([_planes(np.concatenate([np.empty(0, np.int64), *places]))], pa.binary())],
                ["block", "docs", "pairs", "links"])

        for step in _steps(batches):
            texts = [text or "" for text in step.column(1).to_pylist()]
            a_ids, b_ids = side_a.encode(texts), side_b.encode(texts)
            spaced = [b" " + text.encode() for text in texts]
            fits = (np.array([text != "" for text in texts]) & _same_bytes(a_ids, side_a.vocabulary, spaced)
                    & _same_bytes(b_ids, side_b.vocabulary, spaced))
            found = {name: np.zeros(len(texts), np.int64) for name in _PER_DOC} | {"groups_sha256": np.full(len(texts), "", object)}
            if fits.any():
                chosen = np.flatnonzero(fits)
                pairs, merged = _merge([a_ids[i] for i in chosen], [b_ids[i] for i in chosen], side_a.vocabulary, side_b.vocabulary)
                links.append(pairs)
                for name, values in merged.items():
                    found[name][chosen] = values
            rows.append(pa.StructArray.from_arrays([step.column(0), *map(pa.array, found.values())], ["doc_id", *found]))
            size += sum(map(len, spaced))
            if size >= BLOCK_BYTES:
                yield block()
                number, rows, links, size = number + 1, [], [], 0
        if rows:
            yield block()

    return docs.select(id_col, text_col).mapInArrow(align, schema)


def pair_totals(blocks: DataFrame) -> DataFrame:
    """How often ids are linked over all texts: a, b, total, and whether no other a is linked with b more often.

    A window holds one id of the second vocabulary, so no more rows than the
    first one has ids.
    """
    totals = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("total"))
    return totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))


def alignment_scores(blocks: DataFrame) -> DataFrame:
    """Score each text's links by the totals of their pairs.

    Returns one row per text: its figures of ``aligned_blocks``, ``n_best`` (links
    whose pair is the most frequent one of its second id, ties included) and
    ``count_sum`` (the totals of its links' pairs, added up).
    """
    placed = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.a", "pair.b")
    scores = (placed.join(pair_totals(blocks), ["a", "b"]).groupBy("block")
              .agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("scores")))
    row = blocks.schema["docs"].dataType.elementType
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in row.fields) + ", n_best long, count_sum long"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs, packed, totals = (batch.column(c)[i] for c in range(3))
                docs = docs.values
                ends = np.concatenate([[0], np.cumsum(docs.field("n_links").to_numpy())])
                sums = [np.zeros(len(docs), np.int64)] * 2
                if ends[-1]:
                    links = _unpacked(packed.as_py(), int(ends[-1]))
                    for k, name in enumerate(("best", "total")):
                        values = totals.values.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
                        running = np.concatenate([[0], np.cumsum(values[links])])
                        sums[k] = running[ends[1:]] - running[ends[:-1]]
                yield pa.RecordBatch.from_arrays([*docs.flatten(), *map(pa.array, sums)],
                                                 [*(f.name for f in docs.type), "n_best", "count_sum"])

    return blocks.select("block", "docs", "links").join(scores, "block", "left").select("docs", "links", "scores").mapInArrow(score, schema)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align two tokenizations of every text and score them by all texts.

    ``byte_vocabulary`` and ``piece_model`` are paths that every executor can
    open. Both tokenizers see the text after one space; strings of special tokens
    are plain text. Returns one row per input row: doc_id, n_a and n_b (tokens),
    n_groups (stretches between places where tokens of both end), n_links, n_best,
    count_sum and groups_sha256 (the hash of the groups as ``a1,a2|b1;a3|b2``).
    NULL and empty texts, and those that a tokenizer doesn't give back byte for
    byte, have no tokens: zeros and an empty hash. Repeated rows and NULL ids are
    kept, and count each time. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = new_state_dir(spark, "token-alignment")
    # Both the totals and the scores read the blocks, which are costly to make.
    aligned_blocks(docs, byte_vocabulary, piece_model, id_col, text_col).write.parquet(f"{folder}/blocks")
    found = alignment_scores(spark.read.parquet(f"{folder}/blocks"))
    return found.select("doc_id", *_PER_DOC, "n_best", "count_sum", "groups_sha256")


def document_token_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a piece tokenizer on all documents; their folder is $TOKENIZER_DIR by default."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json",
                        f"{folder}/piece_bpe_32k.model")
