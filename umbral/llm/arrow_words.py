"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

AT_ONCE = 1 << 22  # bytes, which bounds the memory for a group of texts


def groups(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in parts of about ``AT_ONCE`` bytes; null becomes the empty text. None for no texts."""
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts[a:z] for a, z in zip(edges, edges[1:], strict=False) if a < z)


def flat_words(parts: pa.ListArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The non-empty words of all lists in a row, and the place in it where each list starts; the end comes last."""
    words = pc.list_flatten(parts)
    filled = pc.not_equal(words, "")
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    return words.filter(filled).dictionary_encode(), before[parts.offsets.to_numpy() - parts.offsets[0].as_py()]


def sums_between(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the stretches of ``values`` between neighbouring ``edges``."""
    upto = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return upto[edges[1:]] - upto[edges[:-1]]
