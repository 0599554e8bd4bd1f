"""Token alignment against a plain walk over both token sequences, on odd texts made up here."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from kosha.llm.alignment import align_tokenizers, vocabularies
from kosha.llm.tables import tokenizer_path

PARTS = ["a", "b", " ", "  ", "\n", "\r", "\r\n", ";", "{", " the", "▁", "é", "语言", "<|endoftext|>", "<s>", " ", "　", "\x1c", "\x85"]
PARTS += ["'s", "don't", "123", "\t", "😀", "\0", "Hello", "ing", "tion", ")", "हिन्दी", " of", " and", " water"]


def walk(text, first, second, bytes_of):
    """Groups and links of one text, token by token."""
    if not text:
        return [], []
    whole = (" " + text).encode()
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    sides = [[bytes_of[k][i] for i in ids] for k, ids in enumerate((a, b))]
    if any(b"".join(s) != whole for s in sides):
        return [], []
    spans = []
    for ids, tokens in zip((a, b), sides):
        ends = [0]
        for t in tokens:
            ends.append(ends[-1] + len(t))
        spans.append(list(zip(ids, ends, ends[1:])))
    links = [(x, y) for x, s, e in spans[0] for y, t, f in spans[1] if s < f and t < e]
    cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    inside = lambda side, s, e: ",".join(str(i) for i, p, q in side if s <= p and q <= e)
    return [f"{inside(spans[0], s, e)}|{inside(spans[1], s, e)}" for s, e in zip([0, *cuts], cuts)], links


@pytest.mark.parametrize("lookup_pairs", [1_000_000, 40, 0])
def test_equals_walk_over_tokens(spark, lookup_pairs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = [None, "", " ", "\n", "the water of " * 30] + ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(400)]
    rows = [(None if i % 50 == 7 else i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[4:6], "doc_id long, text string, n_a string").repartition(3)
    a_path, b_path = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    bytes_of = vocabularies(a_path, b_path).tokens
    found = [(i, *walk(t, first, second, bytes_of)) for i, t, _ in rows + rows[4:6]]
    counts = Counter(link for _, _, links in found for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = [
        (i, ";".join(groups), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for i, groups, links in found
    ]
    got = align_tokenizers(docs, a_path, b_path, lookup_pairs).select("doc_id", "groups", "n_groups", "n_links", "n_best", "count_sum", "n_a", "n_b")
    rows = [tuple(r) for r in got.collect()]
    assert sorted((r[:6] for r in rows), key=repr) == sorted(want, key=repr)
    for r in rows:
        sides = [g.split("|") for g in r[1].split(";")] if r[1] else []
        assert r[6:] == tuple(sum(len(g[k].split(",")) for g in sides) for k in (0, 1))


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    assert align_tokenizers(docs, *paths).collect() == []
