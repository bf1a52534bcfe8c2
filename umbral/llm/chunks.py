"""Encode texts piecewise, so that a word that was encoded before is only looked up.

The split pattern of byte-level tokenizers starts a new piece at a space or line end, unless it
belongs to a longer run of white space. Texts can therefore be cut there, encoded part by part
and joined again, with the same ids as in one go.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs that the pattern keeps together: of three or more, and of two at the end of a text.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_RUN = rf"{_SPACE}{{3}}|{_SPACE}{{2}}$"
_LONE_SPACE = re.compile(r"(?<=\S)(?=[ \n]\S)")
LONGEST_KEPT = 64
AT_ONCE = 1 << 21  # bytes, which bounds the memory for a group of texts
# Signs that form a piece of their own behind letters and digits.
MARKS = ".,;:!?*$%&#|"


_newest: dict[str, object] = {}


def newest(key: str, make: Callable[[], object]) -> object:
    """What was made for ``key``, if that was the last one made, or else a new one in its place.

    Spark uses Python workers again, so whatever they keep for each query would add up.
    """
    if key not in _newest:
        _newest.clear()
        _newest[key] = make()
    return _newest[key]


class ChunkEncoder:
    """Keeps the ids of up to ``limit`` recent words and marks, in Arrow arrays, which are far smaller than Python objects.

    ``encode_new`` turns an array of texts into one of their ids, as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_new: Callable[[pa.Array], pa.Array], limit: int = 500_000):
        self.encode_new, self.limit = encode_new, limit
        self.known, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Ids of the texts in order, null counting as empty: an array for every few megabytes of text."""
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for a, z in zip(edges, edges[1:], strict=False):
            if a < z:
                yield self._encode_group(texts[a:z])

    def _encode_group(self, texts: pa.Array) -> pa.Array:
        # A private-use character that no text has marks the cuts.
        sign = next(c for c in map(chr, range(0xF0000, 0xFFFFE)) if not pc.any(pc.match_substring(texts, c)).as_py())
        cut = pc.replace_substring(pc.replace_substring(texts, " ", f"{sign} "), "\n", f"{sign}\n")
        runs = pc.match_substring_regex(texts, _RUN)
        if pc.any(runs).as_py():
            careful = [_LONE_SPACE.sub(sign, text) for text in texts.filter(runs).to_pylist()]
            cut = pc.replace_with_mask(cut, runs, pa.array(careful, texts.type))
        parts = pc.split_pattern(cut, sign)
        codes = parts.flatten().dictionary_encode()
        ids = self._ids(codes.dictionary).take(codes.indices)
        return recut(ids, offsets_of(ids)[offsets_of(parts) - parts.offsets[0].as_py()])

    def _ids(self, parts: pa.Array) -> pa.Array:
        """Ids of different parts. A word and the marks behind it are looked up apart."""
        words = pc.utf8_rtrim(parts, MARKS)
        ends_word = pc.match_substring_regex(words, r"[\p{L}\p{N}]$").to_numpy(zero_copy_only=False)
        edges = offsets_of(parts)
        middle = np.where(ends_word, edges[:-1] + np.diff(offsets_of(words)), edges[1:])
        halves = recut(parts, np.append(np.stack((edges[:-1], middle), 1), edges[-1])).dictionary_encode()
        ids = self._look_up(halves.dictionary).take(halves.indices)
        return recut(ids, offsets_of(ids)[::2])

    def _look_up(self, parts: pa.Array) -> pa.Array:
        at = pc.index_in(parts, value_set=self.known)
        new = pc.is_null(at)
        fresh = parts.filter(new)
        if not len(fresh):
            return self.ids.take(at)
        own = self.encode_new(fresh)
        places = pa.array(np.arange(len(self.known), len(self.known) + len(fresh)), pa.int32())
        ids = pa.concat_arrays([self.ids, own]).take(pc.replace_with_mask(at, new, places))
        if len(self.known) + len(fresh) > self.limit:  # begin again with these parts, which have the frequent ones
            self.known, self.ids, fresh, own = self.known[:0], self.ids[:0], parts[: self.limit], ids[: self.limit]
        short = pc.less_equal(pc.binary_length(fresh), LONGEST_KEPT)
        self.known = pa.concat_arrays([self.known, fresh.filter(short)])
        self.ids = pa.concat_arrays([self.ids, own.filter(short)])
        return ids


def offsets_of(values: pa.Array) -> np.ndarray:
    """Where each string, byte string or list of an array begins in its data, and where the last one ends."""
    return np.frombuffer(values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset) if len(values) else np.zeros(1, np.int32)


def recut(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """The data of strings or byte strings, not copied, cut at other places."""
    return pa.Array.from_buffers(values.type, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), values.buffers()[2]])
