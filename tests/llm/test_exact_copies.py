"""Exact copies on small made-up rows, against a plain dictionary."""

import hashlib
import random
from collections import defaultdict

import pytest

from snapdiff.llm import exact_copies
from snapdiff.llm.exact_copies import TextTrie


def plain_copies(rows, largest):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max if largest else min)(known) if known else None
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("limit", [1 << 26, 300])
def test_equals_plain_groups(spark, monkeypatch, keep, limit):
    """Also with tries so small that they give up subtrees all the time."""
    monkeypatch.setattr(exact_copies, "TRIE_BYTES", limit)
    pick = random.Random(3)
    texts = [None, "", "a", "ab", "abc", "é", "a" * 5000, "a" * 4999 + "b", "\0", " a", "A"]
    rows = [(pick.choice([None, i, i, i // 2]), pick.choice(texts)) for i in range(300)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int").repartition(5)
    got = exact_copies.exact_copies(docs, keep=keep).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=repr) == plain_copies(rows, keep == "largest")
    stays = [r for r in got if r.kept]
    assert len(stays) == len({t or "" for _, t in rows}) and all(r.doc_id == r.keep_id for r in stays)


def test_empty_table_and_text_ids(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([("b", "x"), ("a", "x"), (None, "x")], "doc_id string, text string")
    assert {r.keep_id for r in exact_copies.exact_copies(docs).collect()} == {"a"}


def test_trie_gives_back_its_keys():
    pick = random.Random(1)
    keys = {bytes(pick.choices(b"ab", k=pick.randint(1, 12))) for _ in range(500)}
    trie = TextTrie()
    for key in keys:
        trie.node(key).value = key
    part = dict(trie.give_up(trie.size // 2))
    rest = dict(trie.give_up(-1))
    assert part and rest and not set(part) & set(rest)
    assert part | rest == {key: key for key in keys} and trie.size == 0
