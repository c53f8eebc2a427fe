"""Benchmark passages against planted copies and a plain edit distance."""

import random

import numpy as np

from snapdiff.llm.benchmark_overlap import GramIndex, align, benchmark_passages, find_passages, without_benchmark


def invented(rng, n):
    return " ".join("".join(rng.choice("abcdeéfgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_alignment_equals_the_plain_edit_distance():
    rng = random.Random(1)
    for _ in range(60):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, 15))) for _ in range(2))
        codes = [np.array([ord(c) for c in x], np.uint32) for x in (a, b)]
        assert align(*codes, len(b), len(a))[0] == plain_distance(a, b)


def test_edited_passages_are_found_and_others_are_not():
    rng = random.Random(2)
    items = [(i, invented(rng, rng.randrange(12, 50))) for i in range(40)]
    index = GramIndex.build(items)
    for i, item in items:
        budget = len(item) * 5 // 100
        for edits in (0, 1, budget, 3 * budget + 3):
            copy = list(item.upper().replace(" ", " \n", 3))
            for at in rng.sample(range(len(copy)), edits):
                copy[at] = rng.choice(["z", "", copy[at] + "y"])
            text = invented(rng, 30) + "  " + "".join(copy) + " " + invented(rng, 30)
            got = find_passages(index, text)
            close = plain_distance(item, " ".join(text.lower().split())) <= budget
            assert [g[0] for g in got] == [i] * close
            if close and not edits:
                assert " ".join(text[got[0][1]:got[0][2]].lower().split()) == item


def test_quotes_of_most_of_an_item_are_found():
    rng = random.Random(4)
    items = [(i, item) for i in range(40) if len(item := invented(rng, rng.randrange(16, 90))) >= 80]
    index = GramIndex.build(items)
    for i, item in items:
        size = -(-len(item) * 4 // 5)
        for start in (0, (len(item) - size) // 2, len(item) - size):
            quote = item[start:start + size]
            text = f"{invented(rng, 30)} # {quote} # {invented(rng, 30)}"
            (found, a, b, edits), = find_passages(index, text)
            # A window at either end may reach over the quote by as many edits as it may have.
            assert found == i and edits <= 10 and len(set(range(a, b)) & set(range(text.index(quote), text.index(quote) + size))) >= 0.7 * size
        assert find_passages(index, f"{invented(rng, 30)} {item[:40]} {invented(rng, 30)}") == []


def test_items_and_texts_of_every_short_length():
    letters = "the quick brown fox jumps over a lazy dog"
    for size in range(len(letters) + 1):
        item = letters[:size].rstrip()
        found = find_passages(GramIndex.build([(1, item)]), item)
        assert found == ([(1, 0, len(item), 0)] if len(item) >= 12 else [])
        assert find_passages(GramIndex.build([(1, letters)]), letters[:size // 2]) == []


def test_tables_with_odd_rows(spark):
    rng = random.Random(3)
    item = invented(rng, 20)
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "short"), (None, invented(rng, 9))],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, f"x {item} y {item}", "a"), (1, item, "b"), (None, item, None), (4, None, "c"),
                                  (5, "", "d"), (6, "short", "e")], "doc_id long, text string, item_id string")
    got = sorted((r.doc_id or 0, r.item_id, r.start, r.edits) for r in benchmark_passages(docs, items).collect())
    assert got == sorted([(1, 1, 2, 0), (1, 1, len(item) + 5, 0), (1, 1, 0, 0), (0, 1, 0, 0)] * 2)
    assert sorted(r.item_id for r in without_benchmark(docs, items).collect()) == ["c", "d", "e"]
    assert benchmark_passages(docs, items.limit(0)).count() == 0
    assert without_benchmark(docs.limit(0), items).count() == 0


def test_a_very_long_item_is_aligned_within_its_band():
    pick = random.Random(4)
    long = " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(9000))
    quoted = "x y " + long[:30000] + "##" + long[30001:] + " z"
    [(item, start, end, edits)] = find_passages(GramIndex.build([(1, long)]), quoted)
    assert item == 1 and start == 4 and end == len(quoted) - 2 and 0 < edits <= 2
