"""Prefix tries on small made-up conversations, against a dictionary of all starts."""

import hashlib
import random
from collections import defaultdict

import pytest

from snapdiff.llm import conversation_trie, euler_tour
from snapdiff.llm.conversation_trie import prefix_trie


def plain_trie(turns, others=()):
    talks = defaultdict(list, {c: [] for c in others})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    starts, ends = defaultdict(list), defaultdict(list)
    for conv_id, talk in talks.items():
        talk = tuple(t[2:] for t in sorted(talk))
        ends[talk].append(conv_id)
        for depth in range(len(talk) + 1):
            starts[talk[:depth]].append(conv_id)
    out = []
    for start, members in starts.items():
        below = [s for s in starts if s[:len(start)] == start]
        children = lambda node: sum(len(s) == len(node) + 1 and s[:-1] == node for s in starts)
        listed = ",".join(map(str, sorted(ends.get(start, []))))
        out.append((min(members), len(start), min(starts[start[:-1]]) if start else None, len(members), children(start),
                    sum(not children(s) for s in below), sum((len(starts[s]) - 1) * len(s[-1][1].encode()) for s in below if s),
                    hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("span, chunk", [(4096, 1 << 20), (3, 40)])
def test_equals_plain_starts(spark, monkeypatch, span, chunk):
    """Also where siblings lie in many spans and most of the list is ranked by jumps."""
    monkeypatch.setattr(conversation_trie, "SPAN", span)
    monkeypatch.setattr(euler_tour, "CHUNK_ARCS", chunk)
    pick = random.Random(5)
    # Made-up turns: few texts, so that many conversations start alike.
    turns = [(pick.choice([*range(-4, 30), None]), pick.choice([None, *range(6)]), pick.choice(["user", "user", None]), pick.choice(["hi", "é", "", None]))
             for _ in range(120)]
    turns += turns[:10]
    rows = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    others = spark.createDataFrame([(77,), (78,), (78,), (None,), (3,)], "conv_id long")
    assert sorted(map(tuple, prefix_trie(rows, others).collect()), key=repr) == plain_trie(turns, (77, 78, 3))


def test_without_conversations_or_turns(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(nothing).collect() == []
    ids = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(nothing, ids).collect()] == plain_trie([], (4, 2))
