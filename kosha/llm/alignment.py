"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both token sequences cut a text's bytes; where both cut at the same offset a group ends. Most
groups are one token on each side with the same bytes. For these the partner is known in
advance, so they are counted in one array over the vocabulary. Only tokens of other groups are
counted as pairs, which are summed in each task before they are shuffled.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.llm.encoding import WIDE_SPACE, PieceEncoder
from kosha.llm.tables import summed_arrays
from kosha.llm.words import Words, chunks, text_bytes
from kosha.session import stored

PAIRS_IN_MEMORY = 1 << 20

# How byte-level vocabularies write bytes: these as the character of the same number, all
# others as the characters from U+0100 on, in order.
PRINTED_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


def _byte_of_character() -> dict[str, int]:
    others = [b for b in range(256) if b not in PRINTED_BYTES]
    return {chr(b): b for b in PRINTED_BYTES} | {chr(256 + i): b for i, b in enumerate(others)}


class _SentencePieces:
    """A sentencepiece model behind the one call that ``PieceEncoder`` makes.

    The model puts a space before every text but an empty one. So the one that a piece begins with
    is left out, a piece of a single space is looked up, and of one that begins with a line end
    the first token is dropped.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)

    def encode_batch_fast(self, texts: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
        found = self.model.encode([t if t[0] == "\n" else t[1:] for t in texts], num_threads=1)
        space = [self.model.piece_to_id("▁")]
        return [SimpleNamespace(ids=x[1:] if t[0] == "\n" else x or space) for t, x in zip(texts, found)]


class _PieceIds(PieceEncoder):
    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.forget()


class Vocabularies:
    """Both tokenizers, the bytes of their tokens, and the partner of each A token.

    ``partner[a]`` is the smallest B id with the same bytes, or -1.
    """

    def __init__(self, a_path: str, b_path: str):
        from tokenizers import Tokenizer

        first = Tokenizer.from_str(Path(a_path).read_text(encoding="utf-8"))
        first.encode_special_tokens = True
        second = _SentencePieces(b_path)
        self.encoders = _PieceIds(first), _PieceIds(second)
        byte, model = _byte_of_character(), second.model
        a = [bytes(byte[c] for c in first.id_to_token(i)) for i in range(first.get_vocab_size())]
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        b = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.tokens = tuple(np.array(x, object) for x in (a, b))
        self.lengths = tuple(np.array([len(t) for t in x]) for x in (a, b))
        same = {t: i for i, t in reversed(list(enumerate(b)))}
        self.partner = np.array([same.get(t, -1) for t in a])
        # Texts may be cut before spaces and line ends only if no B token goes on there.
        self.cuts = not any(b" " in t.lstrip(b" ") or b"\n" in t and t != b"\n" for t in b)
        digits = lambda n, ends: np.array([[b"%d%s" % (i, e) for i in range(n)] for e in ends], object)
        self.digits = digits(len(a), (b",", b"|")), digits(len(b), (b",", b";"))


_loaded: dict[tuple[str, str], Vocabularies] = {}


def vocabularies(a_path: str, b_path: str) -> Vocabularies:
    """This worker's copy of both vocabularies; it outlives a task."""
    if (a_path, b_path) not in _loaded:
        _loaded[a_path, b_path] = Vocabularies(a_path, b_path)
    return _loaded[a_path, b_path]


def spaced_pieces(column: pa.Array, cut: bool = True) -> Words:
    """Each text with a space before it, cut before every space or line end that follows a word.

    Neither tokenizer joins a word to what comes there, so pieces can be encoded one by one.
    """
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    data, offsets = text_bytes(pc.binary_join_element_wise(nothing, column.cast(pa.large_string()).fill_null(""), space))
    space = np.zeros(256, bool)
    space[list(b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")] = True
    space = space[data]
    for m in WIDE_SPACE.finditer(data.tobytes()):
        space[m.start() : m.end()] = True
    begin = np.zeros(len(data), bool)
    begin[1:] = ((data[1:] == 32) | (data[1:] == 10)) & ~space[:-1] & cut
    begin[offsets[:-1]] = True
    starts = np.flatnonzero(begin)
    return Words(data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets))


class Aligned(NamedTuple):
    """Tokens, groups and links of a batch of texts, all in text order."""

    ids: tuple[np.ndarray, np.ndarray]
    first: tuple[np.ndarray, np.ndarray]  # text i has A tokens first[0][i] to first[0][i + 1]
    group: tuple[np.ndarray, np.ndarray]  # the group of each token
    group_first: np.ndarray
    links: np.ndarray  # positions of the linked A and B tokens, one row each
    link_first: np.ndarray


def _flat(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All positions of the ranges with the given starts and lengths."""
    total = np.cumsum(count)
    return np.repeat(begin - total + count, count) + np.arange(total[-1] if len(total) else 0)


def align(column: pa.Array, both: Vocabularies) -> Aligned:
    """Encode texts by both tokenizers and find where their tokens overlap.

    A text that is null or empty, or whose tokens do not give back its bytes, has no tokens.
    """
    pieces = spaced_pieces(column, both.cuts)
    tokens, lost = [], pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) == 0
    for side, encoder in enumerate(both.encoders):
        begin, count = encoder.lookup(pieces)
        ids = encoder.ids[_flat(begin, count)]
        tokens.append((ids, np.concatenate([[0], np.cumsum(count)])[pieces.first]))
    text_ends = np.append(pieces.starts, len(pieces.data))[pieces.first]
    for side, (ids, first) in enumerate(tokens):
        ends = np.concatenate([[0], np.cumsum(both.lengths[side][ids])])
        whole = np.diff(ends[first]) == np.diff(text_ends)
        for i in np.flatnonzero(~lost & whole).tolist():
            given = b"".join(both.tokens[side][ids[first[i] : first[i + 1]]].tolist())
            whole[i] = given == pieces.data[text_ends[i] : text_ends[i + 1]].tobytes()
        lost = lost | ~whole
    kept = [(ids[np.repeat(~lost, np.diff(first))], np.concatenate([[0], np.cumsum(np.where(lost, 0, np.diff(first)))])) for ids, first in tokens]
    (a, a_first), (b, b_first) = kept
    ends = np.zeros((2, int(both.lengths[0][a].sum()) + 1), bool)
    for side, ids in enumerate((a, b)):
        ends[side, np.cumsum(both.lengths[side][ids])] = True
    # Between two neighbouring cuts of either side lies one link.
    cuts = np.flatnonzero(ends[0] | ends[1])
    in_a, in_b = ends[:, cuts]
    before = lambda flags: np.cumsum(flags) - flags
    group = before(in_a & in_b)
    links = np.stack([before(in_a), before(in_b)])
    link_first = np.searchsorted(links[0], a_first)
    return Aligned(
        (a, b), (a_first, b_first), (group[in_a], group[in_b]), np.append(group, np.sum(in_a & in_b))[link_first], links, link_first
    )


def group_texts(found: Aligned, both: Vocabularies) -> list[bytes]:
    """The groups of each text, written as ``a1,a2|b1;a3|b2,b3``."""
    (a, b), (in_a, in_b) = found.ids, found.group
    groups = int(found.group_first[-1])
    last = lambda g: np.append(g[1:] != g[:-1], np.ones(min(len(g), 1), bool)).astype(int)
    n_a, n_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=groups))]) for g in (in_a, in_b))
    out = np.empty(len(a) + len(b), object)
    out[np.arange(len(a)) + n_b[in_a]] = both.digits[0][last(in_a), a]
    out[np.arange(len(b)) + n_a[in_b + 1]] = both.digits[1][last(in_b), b]
    first = (found.first[0] + found.first[1]).tolist()
    return [b"".join(out[i:j].tolist())[:-1] for i, j in zip(first, first[1:])]


def _pair_keys(found: Aligned) -> np.ndarray:
    """Each link's A and B id in one number."""
    return found.ids[0][found.links[0]].astype(np.int64) << 32 | found.ids[1][found.links[1]]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def count_links(docs: DataFrame, a_path: str, b_path: str) -> tuple[np.ndarray, DataFrame]:
    """How often each A token is alone with its partner, and ``pair``, ``n`` of all other links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(a_path, b_path)
        alone, parts, held = np.zeros(len(both.partner), np.int64), [], 0
        rows = lambda keys, n, vector: pa.record_batch([pa.array(keys), pa.array(n), pa.array(vector, pa.binary())], ["pair", "n", "alone"])
        for batch in chunks(batches):
            found = align(batch.column("text"), both)
            a, b = found.ids
            single = [np.bincount(g, minlength=int(found.group_first[-1])) == 1 for g in found.group]
            link_group = found.group[0][found.links[0]]
            regular = (single[0] & single[1])[link_group] & (both.partner[a[found.links[0]]] == b[found.links[1]])
            alone += np.bincount(a[found.links[0][regular]], minlength=len(alone))
            parts.append(np.unique(_pair_keys(found)[~regular], return_counts=True))
            held += len(parts[-1][0])
            if held > PAIRS_IN_MEMORY:
                parts = [_merged(parts)]
                held = len(parts[0][0])
                if held > PAIRS_IN_MEMORY // 2:
                    yield rows(*parts[0], [None] * held)
                    parts, held = [], 0
        if parts:
            keys, n = _merged(parts)
            yield rows(keys, n, [None] * len(keys))
        yield rows([0], [0], [alone.tobytes()])

    found = stored(docs.select("text").mapInArrow(count, "pair long, n long, alone binary"), "token-links")
    alone = summed_arrays(found, "alone", np.int64)
    return alone, found.where("alone is null").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, lookup_pairs: int = 1_000_000) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) on each text.

    Both encode the text with a space before it, special strings as plain text. Returns one row
    per input row: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), ``n_links`` (pairs of an A and a B token with bytes in common),
    ``n_best`` (links whose pair of ids is linked as often in all texts as any pair with that B
    id) and ``count_sum`` (that number of links, summed over the text's links).

    Texts that are null or empty, or whose tokens do not give back their bytes, have no tokens:
    all numbers are 0 and ``groups`` is empty. Repeated rows and null ids are kept; other
    columns are ignored; an empty table gives an empty result. Texts are never cut short.

    Counts of the commonest pairs, at most ``lookup_pairs``, go to every task. Texts with rarer
    pairs get these by a join.
    """
    alone, irregular = count_links(docs, a_path, b_path)
    both = vocabularies(a_path, b_path)
    spark = docs.sparkSession
    partner = [(int(a) << 32 | int(both.partner[a]), int(alone[a])) for a in np.flatnonzero(alone)] if alone is not None else []
    counts = irregular.union(spark.createDataFrame(partner, "pair long, n long")).groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts, "token-pairs")
    # One row for each B id, whatever the texts.
    best = np.zeros(len(both.tokens[1]), np.int64)
    for r in counts.groupBy(F.expr("cast(pair & 4294967295 as int)").alias("b")).agg(F.max("n").alias("n")).collect():
        best[r.b] = r.n
    # The least count, as a power of two, at which all pairs with at least that count fit.
    sizes = {r.level: r.pairs for r in counts.groupBy(F.floor(F.log2("n")).cast("int").alias("level")).agg(F.count("*").alias("pairs")).collect()}
    level, room = max(sizes, default=0) + 1, lookup_pairs
    while level > 0 and sizes.get(level - 1, 0) <= room:
        level -= 1
        room -= sizes.get(level, 0)
    common = counts.where(F.col("n") >= 2**level).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast((common["pair"].to_numpy(), common["n"].to_numpy(), best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(a_path, b_path)
        pairs, n, best = known.value
        for batch in chunks(batches):
            found = align(batch.column("text"), both)
            keys = _pair_keys(found)
            at = np.searchsorted(pairs, keys)
            at[at == len(pairs)] = 0
            hit = pairs[at] == keys if len(pairs) else np.zeros(len(keys), bool)
            count = np.where(hit, n[at], 0) if len(pairs) else np.zeros(len(keys), np.int64)
            top = hit & (count == best[keys & 0xFFFFFFFF])
            summed = lambda x: np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[found.link_first])
            missing = np.concatenate([[0], np.cumsum(~hit)])[found.link_first]
            rare = pa.ListArray.from_arrays(pa.array(missing.astype(np.int32)), pa.array(keys[~hit]))
            numbers = [np.diff(found.first[0]), np.diff(found.first[1]), np.diff(found.group_first), np.diff(found.link_first), summed(top), summed(count)]
            texts = pa.array([t.decode() for t in group_texts(found, both)], pa.string())
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, numbers), texts, rare], [*names, "groups", "rare"])

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + "".join(f"{c} long, " for c in names[1:]) + "groups string, rare array<long>"
    scored = docs.select("doc_id", "text").mapInArrow(score, schema)
    if level == 0:
        return scored.drop("rare")
    # Stored, because a row could get another number when it is computed again.
    scored = stored(scored.withColumn("number", F.monotonically_increasing_id()), "aligned-texts")
    tops = spark.createDataFrame([(i, int(x)) for i, x in enumerate(best) if x], "b int, top long")
    rest = counts.where(F.col("n") < 2**level).withColumn("b", F.expr("cast(pair & 4294967295 as int)")).join(F.broadcast(tops), "b")
    added = (
        scored.select("number", F.explode("rare").alias("pair"))
        .join(rest, "pair")
        .groupBy("number")
        .agg(F.count_if(F.col("n") == F.col("top")).alias("more_best"), F.sum("n").alias("more"))
    )
    total = lambda c, more: (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
    return scored.join(added, "number", "left").select(*names[:-2], total("n_best", "more_best"), total("count_sum", "more"), "groups")
