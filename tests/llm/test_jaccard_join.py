"""The similarity join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapdiff.llm.jaccard_join import _key_map, _marked, _room, similar_text_groups
from snapdiff.llm.shingles import shingle_sets


def plain_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_groups(rows, threshold=75):
    sets = [plain_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((rows[i][0], len(sets[i]),
                   min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows)))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies at all distances, a hot group, shared passages and odd rows."""
    rng = random.Random(3)
    word = lambda: rng.choice(["aa", "Bb", "cc", "é", "dd1", "ee", "ff", "gg"]) + str(rng.randrange(60))
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three four", "One two  three\nfour", " x y"]
    common = " ".join(word() for _ in range(60))
    for n in (6, 12, 40, 90, 300):
        base = [word() for _ in range(n)]
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = word()
            texts.append(" ".join(copy))
        texts.append(common + " " + " ".join(base))
    base = [word() for _ in range(120)]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(120)] = word()
        texts.append("  ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_those_of_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, set_id string, n int")
    assert sorted(map(tuple, similar_text_groups(docs.repartition(5)).collect())) == plain_groups(rows)


def test_texts_link_with_themselves_plus_added_text(spark):
    rows = []
    for n, added in enumerate((15, 20, 25, 30, 33, 34)):
        words = [f"w{n}x{i}" for i in range(104 + added)]
        rows += [(2 * n, " ".join(words[:104])), (2 * n + 1, " ".join(words if n % 2 else words[104:] + words[:104]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_text_groups(docs).collect())) == plain_groups(rows)
    for pair in (rows[:2], rows[6:8]):
        assert {r.component_id for r in similar_text_groups(docs.where(docs.doc_id.isin([i for i, _ in pair]))).collect()} == {pair[0][0]}


def test_repeated_rows_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (7, "other"), (None, "A b c d e f"),
                                  (None, "alone"), (None, None)], schema)
    got = sorted(map(tuple, similar_text_groups(docs).collect()), key=str)
    assert got == sorted([(7, 2, 7), (7, 2, 7), (7, 1, 7), (None, 2, 7), (None, 1, None), (None, 0, None)], key=str)
    assert similar_text_groups(docs.limit(0)).collect() == []


def test_shingle_hashes_do_not_depend_on_neighbouring_texts():
    texts = ["a b c d e f g", None, "x", "a  B c d e f g ", "", "a b c d e f"]
    alone = [next(shingle_sets(pa.array([t], pa.string())))[2].tolist() for t in texts]
    (_, _, hashes, bounds), = shingle_sets(pa.array(texts))
    assert [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == alone
    assert alone[0] == alone[3] and len(alone[0]) == 3 and set(alone[5]) < set(alone[0])


def test_maps_grow_with_the_texts():
    assert [_room(n, (8, 64)) for n in (0, 8, 9, 33, 1000)] == [8, 8, 16, 64, 64]


def test_a_larger_map_marks_fewer_other_keys(spark):
    keys = spark.range(1 << 20).select(F.xxhash64("id"))
    others = np.random.default_rng(1).integers(-2**63, 2**63, 100_000)
    small, large = (_marked(_key_map(keys, size), others).mean() for size in (1 << 20, 1 << 24))
    assert small > 0.5 and large < 0.1
