"""Tokenizer output for many texts, with each distinct text piece encoded once.

Byte-pair tokenizers first cut a text at white space and encode each part by itself. Cutting
there beforehand therefore changes nothing, and most parts of a corpus repeat: a task encodes
a part when it first sees it and looks it up afterwards.
"""

from __future__ import annotations

import re

import numpy as np

from kosha.llm.words import _BYTE, Words, runs, span_hashes, split_words, text_bytes

MAX_PIECES = 1_500_000
ENCODE_BYTES = 1 << 17

# UTF-8 forms of the white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 to U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

_KIND = np.zeros(256, np.uint8)  # 1: ASCII letter or digit, 2: ASCII sign other than an apostrophe
_KIND[33:127] = 2
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KIND[ord("'")] = 0


def _merged(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The positions in either array, in order, each once."""
    found = np.zeros(size + 1, bool)
    found[a] = found[b] = True
    return np.flatnonzero(found)


def cut_signs(words: Words) -> Words:
    """Cut words also between an ASCII letter or digit and an ASCII sign.

    Tokenizers that split at word, number and sign boundaries never join the two, except in
    their special strings, so a batch that may hold one stays as it is. An apostrophe can
    belong to a short ending and is never cut off.
    """
    if b"<|" in words.data.tobytes():
        return words
    kind = _KIND[words.data]
    cuts = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
    starts, ends = (_merged(x, cuts, len(kind)) for x in (words.starts, words.ends))
    first = np.searchsorted(starts, np.append(words.starts, len(words.data))[words.first])
    return Words(words.data, starts, ends, first)


class PieceEncoder:
    """Token ids of text pieces, remembered by hash until the memory is full, then anew."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted hashes of known pieces
        self.slots = np.zeros(0, np.int32)  # where each key's piece ends in ``ends``
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        """Encode new pieces in batches of bounded size and remember their ids."""
        size = np.cumsum([len(p) for p in pieces]) // ENCODE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(pieces)]
        used, ends = int(self.ends[-1]), [self.ends]
        for a, b in zip(cuts, cuts[1:]):
            texts = [p.decode("utf-8", "replace") for p in pieces[a:b]]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ends.append(used + np.cumsum([len(x) for x in found]))
            end = int(ends[-1][-1])
            self.ids = _grown(self.ids, end)
            self.ids[used:end] = np.fromiter((i for x in found for i in x), np.uint32, end - used)
            used = end
        at = np.searchsorted(self.keys, keys)
        self.slots = np.insert(self.slots, at, np.arange(len(self.ends), len(self.ends) + len(keys)))
        self.keys = np.insert(self.keys, at, keys)
        self.ends = np.concatenate(ends)

    def lookup(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin in ``self.ids``, and how many there are."""
        if len(self.keys) > MAX_PIECES:
            self.forget()
        keys, at, back = np.unique(
            span_hashes(_BYTE[words.data], words.starts, words.ends), return_index=True, return_inverse=True
        )
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            self._encode(keys[new], [words.text(i, i) for i in at[new].tolist()])
        slot = self.slots[np.searchsorted(self.keys, keys)][back]
        begin = self.ends[slot - 1]
        return begin, self.ends[slot] - begin


def _grown(a: np.ndarray, n: int) -> np.ndarray:
    return a if n <= len(a) else np.concatenate([a, np.zeros(max(n, 2 * len(a)) - len(a), a.dtype)])


def lower_words(column) -> Words:
    """Words for a tokenizer that drops white space and case; parts of words where safe."""
    words = cut_signs(split_words(column, lower=True))
    return split_words(column) if b"<|" in words.data.tobytes() else words


_encoders: dict[str, PieceEncoder] = {}


def encoder(definition: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer definition; it outlives a task."""
    if definition not in _encoders:
        _encoders[definition] = PieceEncoder(definition)
    return _encoders[definition]


def spaced_words(column) -> Words:
    """Cut texts before each run of white space that follows a word.

    A piece is a run of white space with the word after it, as byte-level tokenizers with a
    leading-space rule need. White space beyond ASCII counts, so no run is ever cut in two.
    """
    data, offsets = text_bytes(column)
    space = np.zeros(256, bool)
    space[list(b" \t\n\x0b\x0c\r")] = True
    space = space[data]
    for m in WIDE_SPACE.finditer(data.tobytes()):
        space[m.start() : m.end()] = True
    starts, _, _ = runs(space, offsets)
    starts = _merged(starts, offsets[:-1][np.diff(offsets) > 0], len(data))
    ends = np.append(starts[1:], len(data))[: len(starts)]
    return cut_signs(Words(data, starts, ends, np.searchsorted(starts, offsets)))
