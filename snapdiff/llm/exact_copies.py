"""Find texts that are the same, byte for byte, and the row that stays of each.

Texts are kept in a compressed radix trie. Its keys are the whole texts, led by a
hash and the length, so paths stay short and texts with different hashes part at
the top. The node where a text ends holds its owner: the row that stays.

Each task first puts its own rows into a trie and passes on one node per text, so
the copies of a very frequent text don't meet in one task. These nodes are dealt by
hash and length and merged by a second trie. A trie that outgrows its memory gives
up its largest subtrees, whose nodes are merged later like those of other tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapdiff.session import new_state_dir

#: Bytes of text that one trie may hold, and about how many go into one batch of rows.
TRIE_BYTES = 1 << 26
BATCH_BYTES = 1 << 23


class _Node:
    """A node with the bytes that lead to it from its parent, and what ends there."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes, children: dict[int, _Node], value=None):
        self.label, self.children, self.value = label, children, value


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common start, found by halving so that long ones are compared as a whole."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed radix trie from byte strings to values."""

    def __init__(self) -> None:
        self.root = _Node(b"", {})
        self.size = 0

    def node(self, key: bytes) -> _Node:
        """The node where ``key`` ends, made if it is new; its value is then None."""
        at, done = self.root, 0
        while done < len(key):
            child = at.children.get(key[done])
            if child is None:
                child = at.children[key[done]] = _Node(key[done:], {})
                self.size += len(child.label)
                return child
            if not key.startswith(child.label, done):
                n = _shared(child.label, key[done:done + len(child.label)])
                upper = at.children[key[done]] = _Node(child.label[:n], {child.label[n]: child})
                child.label = child.label[n:]
                child = upper
            at, done = child, done + len(child.label)
        return at

    @staticmethod
    def _below(top: _Node, start: bytes) -> Iterator[tuple[bytes, object]]:
        stack = [(top, start)]
        while stack:
            node, start = stack.pop()
            key = start + node.label
            if node.value is not None:
                yield key, node.value
            stack.extend((child, key) for child in node.children.values())

    def give_up(self, limit: int) -> Iterator[tuple[bytes, object]]:
        """Remove the largest subtrees until at most ``limit`` bytes are left; yields their keys and values."""
        if self.size <= limit:
            return
        sizes = {first: sum(len(node.label) for node in self._nodes(child)) for first, child in self.root.children.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= limit:
                return
            self.size -= sizes[first]
            yield from self._below(self.root.children.pop(first), b"")

    @staticmethod
    def _nodes(top: _Node) -> Iterator[_Node]:
        stack = [top]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(node.children.values())


class _Owner:
    """Of the rows with one text: the row that stays, their number, and the nodes merged into this one."""

    __slots__ = ("node", "row", "n", "merged")

    def __init__(self, node: int):
        self.node, self.row, self.n, self.merged = node, None, 0, []

    def add(self, row: tuple, n: int, largest: bool) -> None:
        """Count ``n`` rows, of which ``row`` (an id and a place) may stay."""
        if self.row is None or _stays(row, self.row, largest):
            self.row = row
        self.n += n


def _stays(new: tuple, old: tuple, largest: bool) -> bool:
    """Whether a row stays rather than another. A NULL id gives way, and of equal ids the first row stays."""
    if new[0] == old[0]:
        return new[1] < old[1]
    if new[0] is None or old[0] is None:
        return old[0] is None
    return (new[0] > old[0]) == largest


#: Bytes of hash and length before the text in a key.
LEAD = 16


def _key(digest: bytes, text: bytes) -> bytes:
    """A text led by its hash and length."""
    return digest[:8] + len(text).to_bytes(8, "big") + text


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_at: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a bounded size."""
    gathered, size = [], 0
    for row in rows:
        gathered.append(row)
        size += 100 + (len(row[size_at] or b"") if size_at is not None else 0)
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*gathered), schema)], schema=schema)
            gathered, size = [], 0
    if gathered:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*gathered), schema)], schema=schema)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Group equal texts and choose the row that stays: the one with the ``smallest`` or ``largest`` id.

    Returns one row per input row: doc_id, keep_id (id of the row that stays),
    group_size, kept and text_sha256. A NULL text counts as empty. A NULL id stays
    only if the group has no other; of repeated rows exactly one stays. Other
    columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    largest, limit = keep == "largest", TRIE_BYTES
    spark = docs.sparkSession
    id_type, id_arrow = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)

    def own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with the number of its text's node, and one per node with the text."""
        start = TaskContext.get().partitionId() << 40
        trie, n_rows, n_nodes = TextTrie(), 0, 0

        def rows() -> Iterator[tuple]:
            nonlocal n_rows, n_nodes
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    data = text.as_py() or b""
                    digest = hashlib.sha256(data).digest()
                    node = trie.node(_key(digest, data))
                    if node.value is None:
                        node.value = _Owner(start + n_nodes)
                        n_nodes += 1
                    node.value.add((doc_id, start + n_rows), 1, largest)
                    yield doc_id, start + n_rows, node.value.node, digest, None, None, None
                    n_rows += 1
                    if trie.size > limit:
                        yield from map(given_up, trie.give_up(limit // 2))
            yield from map(given_up, trie.give_up(-1))

        def given_up(item: tuple[bytes, _Owner]) -> tuple:
            key, owner = item
            return owner.row[0], owner.row[1], owner.node, None, key[:LEAD], key[LEAD:], owner.n

        schema = pa.schema([("doc_id", id_arrow), ("row", pa.int64()), ("node", pa.int64()), ("digest", pa.binary()),
                            ("key", pa.binary()), ("data", pa.binary()), ("n", pa.int64())])
        yield from _batches(rows(), schema, 5)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge nodes that come ordered by hash and length: those before the present ones are complete."""
        trie = TextTrie()

        def rows() -> Iterator[tuple]:
            last = None
            for batch in batches:
                for doc_id, row, node, key, data, n in zip(*(column.to_pylist() for column in batch.columns)):
                    if key != last and trie.size > limit:
                        yield from settled()
                    last = key
                    at = trie.node(key + data)
                    at.value = at.value or _Owner(node)
                    at.value.add((doc_id, row), n, largest)
                    at.value.merged.append(node)
            yield from settled()

        def settled() -> Iterator[tuple]:
            for _, owner in trie.give_up(-1):
                for node in owner.merged:
                    yield node, *owner.row, owner.n

        yield from _batches(rows(), pa.schema([("node", pa.int64()), ("keep_id", id_arrow), ("keep_row", pa.int64()), ("n", pa.int64())]))

    folder = new_state_dir(spark, "exact-copies")
    # Rows and nodes of a task refer to each other, so both are read from one written run.
    (docs.select(id_col, F.col(text_col).cast("binary"))
     .mapInArrow(own_texts, f"doc_id {id_type}, row long, node long, digest binary, key binary, data binary, n long")
     .write.parquet(f"{folder}/texts"))
    written = spark.read.parquet(f"{folder}/texts")
    nodes = written.where("key is not null").select("doc_id", "row", "node", "key", "data", "n")
    owners = (nodes.repartition("key").sortWithinPartitions("key")
              .mapInArrow(merge, f"node long, keep_id {id_type}, keep_row long, n long"))
    return (written.where("key is null").select("doc_id", "row", "node", "digest").join(owners, "node")
            .select("doc_id", "keep_id", F.col("n").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal documents; the newest one, with the largest id, stays."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep="largest")
