"""Token alignment against a plain reading of its rules. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerlens.llm import alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["Hello there, un­believable café 日本語 🙂!", None, "", " ", "a<|endoftext|>b <s> </s> <0x41>", "x▁y", "tabs\t\tand\n\nlines  ", "internationalisation " * 40,
         "b" * 500, "Hello there, un­believable café 日本語 🙂!", "0123456789 \x00 \x07", "y" + " " * 10_050 + "z"]


def plain(texts):
    """Per text the counts and groups, by comparing every token with every other."""
    tokenizer, pieces = Tokenizer.from_file(A), alignment.PieceTokens(B)
    tokenizer.encode_special_tokens = True
    names = alignment.byte_characters()
    rows, seen = [], Counter()
    for text in texts:
        spelled = (" " + (text or "")).encode()
        a = [(i, bytes(names[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, pieces.bytes[i]) for i in pieces.model.encode(text)] if text else []
        if any(b"".join(t for _, t in side) != spelled for side in (a, b)):
            a, b = [], []
        spans = []
        for side in (a, b):
            at, out = 0, []
            for i, t in side:
                out.append((i, at, at + len(t)))
                at += len(t)
            spans.append(out)
        links = [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans) for start, end in zip([0, *cuts], cuts))
        seen.update(links)
        rows.append((len(a), len(b), len(cuts), links, groups))
    top = {}
    for (_, j), n in seen.items():
        top[j] = max(top.get(j, 0), n)
    return [(a, b, g, len(links), sum(seen[p] == top[p[1]] for p in links), sum(seen[p] for p in links), groups) for a, b, g, links, groups in rows]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20, 0])
def test_alignment(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment._with_pair_counts, "__defaults__", (frequent,))
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(rows, A, B).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain(TEXTS)
    assert found[5][:4] == (0, 0, 0, 0) and found[5][-1] == ""


def test_digest_and_odd_rows(spark):
    rows = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, "other text")], "doc_id long, text string")
    texts = sorted(r.groups for r in alignment.align_tokens(rows, A, B).collect())
    digests = sorted(r.groups for r in alignment.align_tokens(rows, A, B, digest=True).collect())
    assert sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts) == digests
    assert alignment.align_tokens(rows.where("false"), A, B).count() == 0


def test_gallop_finds_every_place():
    rng = random.Random(4)
    for _ in range(50):
        long = np.array(sorted(rng.sample(range(1000), rng.randint(1, 300))))
        short = np.array(sorted(rng.choices(range(long[-1] + 1), k=40)))
        start = np.array([rng.randrange(len(long)) for _ in short])
        assert (alignment.gallop(short, long, start) == np.searchsorted(long, short)).all()


def test_both_byte_level_encoders_agree():
    tokens = alignment.ByteLevelTokens(A)
    rng = random.Random(3)
    texts = ["".join(chr(rng.choice([*range(32, 127), 10, 9, 0xA0, *range(0xC0, 0x500), 0x4E2D, 0x1F600])) for _ in range(200)) for _ in range(200)]
    assert tokens.fast and tokens.encode(texts) == [tokens._slow(" " + t) for t in texts]
