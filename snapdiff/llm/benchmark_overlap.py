"""Find passages of a benchmark in documents, with a few edits allowed.

By the q-gram lemma, a text that matches an item of L characters with at most k
edits shares at least L + 1 - q * (k + 1) of its q-grams, all on neighbouring
diagonals (place in the text minus place in the item). Shared q-grams are
counted in overlapping diagonal bands. Regions that reach the bound are
verified by an alignment within their band.

A text may also quote only a part of an item. Items of 80 characters or more are
therefore searched in overlapping windows too, by the same bound and alignment.
Any 80 percent of such an item in a row hold a whole window.

Texts and items are compared in lower case, with runs of white space as one space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 12
#: Edits allowed for every hundred characters of an item.
EDITS_PERCENT = 5
#: Least and greatest length of a window; between them it is three quarters of its item.
WINDOW = (60, 100)
#: Items are searched in blocks of about so many characters, which bounds what each task holds.
BLOCK_CHARS = 4_000_000
#: Longer texts are searched in stretches of so many characters.
STRETCH = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.array([9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                    0x202F, 0x205F, 0x3000], np.uint32)
_TABLE_BITS = 22


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case with single spaces, and each one's place in the text."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = codes <= 32
    wide = codes > 127
    if wide.any():
        space = space | (wide & np.isin(codes, _SPACES))
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[:1] = ~space[:1]
    at = np.flatnonzero(keep)
    out = np.where(space, np.uint32(32), codes)[at]
    return (out[:-1], at[:-1]) if len(out) and out[-1] == 32 else (out, at)


def _grams(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of Q code points, built from runs of 2, 4 and 8."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    runs = {1: codes.astype(np.uint64) + np.uint64(1)}
    for length in (1, 2, 4):
        run = runs[length]
        runs[2 * length] = run[:-length] * np.uint64(pow(int(_BASE), length, 2**64)) + run[length:]
    n = len(codes) - Q + 1
    out = runs[8][:n] * np.uint64(pow(int(_BASE), Q - 8, 2**64)) + runs[Q - 8][8:8 + n]
    return (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class GramIndex:
    """The q-grams of a block of items, sorted, with where they occur."""

    ids: list
    items: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple]) -> GramIndex:
        """Items shorter than ``Q`` characters can't be told from chance and are left out."""
        found = [(i, codes) for i, text in rows if text and len(codes := normalise(text)[0]) >= Q]
        sizes = np.array([len(codes) for _, codes in found], np.int64)
        edits = np.minimum(sizes * EDITS_PERCENT // 100, np.maximum(sizes // Q - 1, 0))
        grams = [_grams(codes) for _, codes in found]
        every = np.concatenate([np.empty(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(found)), [len(g) for g in grams])
        place = np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]]).astype(np.int64)
        order = np.argsort(every, kind="stable")
        distinct, starts = np.unique(every[order], return_index=True)
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[distinct >> np.uint64(64 - _TABLE_BITS)] = True
        return cls([i for i, _ in found], [codes for _, codes in found], edits, sizes + 1 - Q * (edits + 1),
                   distinct, np.append(starts, len(every)), item[order], place[order], table)

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place in the item and diagonal of every shared q-gram, in order of item and diagonal."""
        grams = _grams(codes)
        at = np.flatnonzero(self.table[grams >> np.uint64(64 - _TABLE_BITS)])
        if not len(at) or not len(self.grams):
            return (np.empty(0, np.int64),) * 3
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[slot] == grams[at]
        at, slot = at[hit], slot[hit]
        counts = self.starts[slot + 1] - self.starts[slot]
        source = np.repeat(self.starts[slot] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        item, place = self.item[source], self.place[source]
        diagonal = np.repeat(at, counts) - place
        order = np.lexsort((diagonal, item))
        return item[order], place[order], diagonal[order]


def _bands(item: np.ndarray, diagonal: np.ndarray, edits: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Item, first and last diagonal of each band with at least ``least`` shared q-grams of the item."""
    if not len(item):
        return
    band = diagonal // (edits[item] + 1)
    offset = int(np.abs(diagonal).max()) + 2
    keys = np.concatenate([item * 4 * offset + band + offset * 2, item * 4 * offset + band - 1 + offset * 2])
    keys, shared = np.unique(keys, return_counts=True)
    item, band = keys // (4 * offset), keys % (4 * offset) - 2 * offset
    for i, b in zip(*(x[shared >= least[item]].tolist() for x in (item, band))):
        w = int(edits[i]) + 1
        yield i, b * w, (b + 2) * w - 1


def align(item: np.ndarray, text: np.ndarray, reach: int, limit: int) -> tuple[int, int]:
    """Fewest edits between the whole item and a part of the text, and where that part ends.

    The part starts within ``reach`` places of the text's start. Only cells within
    ``limit`` edits of such a match are computed, so higher results may be too high.
    """
    width = reach + 2 * limit + 1
    steps = np.arange(width, dtype=np.int32)
    inside = (steps >= limit) & (steps <= limit + len(text))
    row = np.where(inside, 0, len(item) + 1).astype(np.int32)
    # Each row lies one place further in the text; -1 is no character.
    padded = np.full(len(item) + max(width, len(text) + limit), -1, np.int64)
    padded[limit:limit + len(text)] = text
    for i, code in enumerate(item.tolist()):
        new = row + (padded[i:i + width] != code)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), min(max(0, end + len(item) - limit), len(text))


def _add(passages: list[tuple[int, int, int]], new: tuple[int, int, int], best: Callable) -> None:
    """Add a passage; of those that overlap it, only the best stays."""
    same = [x for x in passages if x[1] < new[2] and new[1] < x[2]]
    passages[:] = [x for x in passages if x not in same] + [best([*same, new])]


def _locate(item: np.ndarray, codes: np.ndarray, low: int, high: int, limit: int) -> tuple[int, int, int]:
    """Edits, start and end of the best match of an item that starts between two places of the text."""
    a = max(0, low)
    region = codes[a:max(a, high + len(item) + limit)]
    edits, end = align(item, region, max(0, high - a), limit)
    size = align(item[::-1], region[:end][::-1], 0, limit)[1]
    return edits, a + end - size, a + end


def _quotes(index: GramIndex, codes: np.ndarray, hits: tuple[np.ndarray, np.ndarray, np.ndarray],
            whole: dict[int, list[tuple[int, int, int]]]) -> Iterator[tuple[int, int, int, int]]:
    """Item, edits, start and end of every part of an item that holds a matching window, outside of whole items."""
    item, place, diagonal = hits
    sizes = np.array([len(codes) for codes in index.items], np.int64)
    windows = np.clip(sizes * 3 // 4, *WINDOW)
    limits = windows * EDITS_PERCENT // 100
    least = np.where(windows * 4 <= sizes * 3 + 3, windows + 1 - Q * (limits + 1), np.iinfo(np.int64).max)
    for i, low, high in _bands(item, diagonal, limits, least):
        first, last = np.searchsorted(item, [i, i + 1])
        first, last = first + np.searchsorted(diagonal[first:last], [low, high + 1])
        places = np.sort(place[first:last])
        size, limit = int(windows[i]), int(limits[i])
        starts = np.arange(0, sizes[i] - size + 1, size // 20)
        shared = np.searchsorted(places, starts + size - Q, "right") - np.searchsorted(places, starts)
        starts = starts[shared >= least[i]].tolist()
        if not starts or any(a < high + starts[-1] + size and low + starts[0] < b for _, a, b in whole.get(i, [])):
            continue

        def matches(start: int) -> bool:
            a = max(0, low + start)
            region = codes[a:max(a, high + start + size + limit)]
            return align(index.items[i][start:start + size], region, max(0, high + start - a), limit)[0] <= limit

        begin = next(filter(matches, starts), None)
        if begin is not None:
            end = next(filter(matches, reversed(starts))) + size
            yield i, *_locate(index.items[i][begin:end], codes, low + begin, high + begin, limit)


def find_passages(index: GramIndex, text: str | None) -> list[tuple]:
    """Item id, start and end in the text, and edits of every passage; overlapping finds of an item are one."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    quotes: dict[int, list[tuple[int, int, int]]] = {}
    codes, places = normalise(text or "")
    margin = max((len(item) + 2 * int(k) + 2 for item, k in zip(index.items, index.edits)), default=0)
    for first in range(0, max(1, len(codes)), STRETCH):
        part = codes[first:first + STRETCH + margin]
        hits = index.hits(part)
        whole: dict[int, list[tuple[int, int, int]]] = {}
        for i, low, high in _bands(hits[0], hits[2], index.edits, index.least):
            edits, start, end = _locate(index.items[i], part, low, high, int(index.edits[i]))
            if edits <= index.edits[i]:
                whole.setdefault(i, []).append((edits, start, end))
                _add(found.setdefault(i, []), (edits, first + start, first + end), min)
        for i, edits, start, end in _quotes(index, part, hits, whole):
            _add(quotes.setdefault(i, []), (edits, first + start, first + end), lambda same: max(same, key=lambda x: (x[2] - x[1], -x[0])))
    for i, passages in quotes.items():
        others = found.setdefault(i, [])
        others += [x for x in passages if not any(x[1] < end and start < x[2] for _, start, end in others)]
    return [(index.ids[i], int(places[start]), int(places[end - 1]) + 1, edits)
            for i, passages in found.items() for edits, start, end in sorted(passages, key=lambda x: x[1])]


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[GramIndex]:
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_blocks = -(-chars // BLOCK_CHARS)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block).collect()
        yield GramIndex.build([tuple(row) for row in rows])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every passage of a document that matches a benchmark item, or a window of it, within the edit budget.

    Returns doc_id, item_id, start and end (code points of the text) and edits,
    one row per passage and input row. Documents without one, with a NULL text or
    an empty one have no rows. Repeated items are each reported. Other columns
    are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, "
              f"item_id {benchmark.schema[item_id_col].dataType.simpleString()}, start long, end long, edits long")
    out = spark.createDataFrame([], schema)
    for index in _item_blocks(benchmark, item_id_col, item_text_col):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(row, *passage) for row, text in enumerate(batch.column(1))
                        for passage in find_passages(shared.value, text.as_py())]
                if rows:
                    row, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, columns)],
                                                     ["doc_id", "item_id", "start", "end", "edits"])

        out = out.union(texts.mapInArrow(search, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    place = docs.columns.index(text_col)
    for index in _item_blocks(benchmark, item_id_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not find_passages(shared.value, text.as_py())
                                             for text in batch.column(place)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                              spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
