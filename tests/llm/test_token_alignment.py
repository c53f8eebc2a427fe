"""Token alignment on small made-up texts, against a walk over both token lists."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from snapdiff.llm import token_alignment
from snapdiff.llm.token_alignment import align_tokens, aligned_blocks, pair_totals

TEXTS = [None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  blanks\n\n\nand lines\t", "naïve café, 東京 🎉",
         "<|endoftext|> <s> </s> <unk> <0x41>", "▁ is a sign of its own", "x" * 3000, "can't won't 12345 ?!?!", "\0 zero", "é" * 40 + " ​"]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_tokens(text):
    """Ids and bytes of both tokenizers' tokens, by their own libraries."""
    letters = token_alignment._letters()
    first = tokenizers.Tokenizer.from_file(files()[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    return [(i, bytes(letters[c] for c in t)) for i, t in zip(a.ids, a.tokens)], list(zip(b, pieces))


def plain_alignment(text):
    if not text:
        return None
    sides = plain_tokens(text)
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return None
    spans = []
    for side in sides:
        at = 0
        spans.append([(i, at, at := at + len(t)) for i, t in side])
    links = [(i, j) for i, a, b in spans[0] for j, c, d in spans[1] if a < d and c < b]
    cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
    return len(sides[0]), len(sides[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_equals_overlaps_of_byte_ranges(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "STEP_BYTES", 60)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 100)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, links int").repartition(3)
    plain = [plain_alignment(t) for t in TEXTS]
    assert sum(p is None for p in plain) >= 2 and sum(p is not None for p in plain) > 8
    counts = Counter(link for p in plain if p for link in p[3])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = {i: (p[0], p[1], p[2], len(p[3]), sum(counts[x] == most[x[1]] for x in p[3]), sum(counts[x] for x in p[3]), p[4])
            if p else (0, 0, 0, 0, 0, 0, "") for i, p in enumerate(plain)}
    assert {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *files()).collect()} == want
    assert {(r.a, r.b): r.total for r in pair_totals(aligned_blocks(docs, *files())).collect()} == counts


def test_tables_without_tokens(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files()).collect() == []
    rows = align_tokens(spark.createDataFrame([(None, None), (None, None)], "doc_id long, text string"), *files()).collect()
    assert [tuple(r) for r in rows] == [(None, 0, 0, 0, 0, 0, 0, "")] * 2
