"""Find stretches of text that repeat the same words over and over, and collapse them.

A dictionary of basic factors names every sequence of 1, 2, 4, 8, ... words, so that equal names
mean equal sequences. Where a sequence comes again within its own length, all its occurrences
nearby stand at equal steps: that step is a period. Neighbouring places with the same step belong to one run,
which reaches from the first place to the end of the last sequence. The texts of a batch are named together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from umbral.llm.arrow_words import flat_words, groups

RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
FOUND = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def find_runs(words: np.ndarray, text_of: np.ndarray, least_length: int = 6, least_repeats: int = 4) -> np.ndarray:
    """Start, length and smallest period of each maximal run, a row each, by start and then period.

    ``words`` are numbers of words, ``text_of`` the rising numbers of the texts they belong to.
    ``least_repeats`` is 3 at least: in shorter runs, a sequence may not come again.
    """
    proposed = [np.zeros((0, 3), np.int64)]
    at, names, length = np.arange(len(words)), words.astype(np.int64), 1
    while len(at):
        # Occurrences of one sequence in a row, each before its successor.
        order = np.argsort(names, kind="stable")
        place, name = at[order], names[order]
        again = (name[1:] == name[:-1]) & (text_of[place[1:]] == text_of[place[:-1]])
        step = np.diff(place)
        near = again & (step <= length)
        proposed.append(progressions(place[:-1][near], step[near], length))
        # Only a sequence whose halves both come again in their text can come again itself.
        repeated = np.zeros(len(words) + 1, np.int64)
        repeated[place[np.append(again, False) | np.append(False, again)]] = 1
        named = np.zeros(len(words) + 1, np.int64)
        named[at] = names
        at = at[at + length < len(words)]
        at = at[(repeated[at] & repeated[at + length]).astype(bool) & (text_of[at] == text_of[at + length])]
        _, names = np.unique(named[at] * (len(words) + 1) + named[at + length], return_inverse=True)
        length *= 2
    found = np.unique(np.concatenate(proposed), axis=0)  # longer sequences find a run again
    found = found[found[:, 1] >= np.maximum(least_length, least_repeats * found[:, 2])]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def progressions(place: np.ndarray, step: np.ndarray, length: int) -> np.ndarray:
    """Start, length and period of the runs that sequences of ``length`` words with their successors' steps make up."""
    order = np.argsort(place)
    place, step = place[order], step[order]
    breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(step) != 0)) + 1
    first, last = np.concatenate(([0], breaks)), np.append(breaks, len(place)) - 1
    if not len(place):
        return np.zeros((0, 3), np.int64)
    return np.stack([place[first], place[last] - place[first] + step[first] + length, step[first]], 1)


def collapse(texts: pa.Array, least_length: int, least_repeats: int) -> pa.StructArray:
    words, edges = flat_words(pc.ascii_split_whitespace(texts))
    text_of = np.repeat(np.arange(len(texts)), np.diff(edges))
    runs = find_runs(words.indices.to_numpy(), text_of, least_length, least_repeats)
    # Every word of a run but its first period goes.
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(inside[:-1]) == 0
    offsets = lambda places: pa.array(places.astype(np.int32))
    left = pa.ListArray.from_arrays(offsets(np.concatenate(([0], np.cumsum(kept)))[edges]), words.filter(pa.array(kept)).dictionary_decode())
    of = text_of[runs[:, 0]]
    columns = [pa.array(x) for x in (runs[:, 0] - edges[of], runs[:, 1], runs[:, 2])]
    lists = pa.ListArray.from_arrays(offsets(np.searchsorted(of, np.arange(len(texts) + 1))), pa.StructArray.from_arrays(columns, fields=list(RUN)))
    return pa.StructArray.from_arrays([pa.array(np.diff(edges)), lists, pc.binary_join(left, " ")], ["n_words", "runs", "collapsed"])


def repeated_stretches(text: str, least_length: int = 6, least_repeats: int = 4) -> Column:
    """Struct of a text's ``n_words``, its ``runs`` and the text ``collapsed`` to the first period of each run.

    Words are separated by ASCII white space and numbered from 0. A run has ``least_length`` words and
    ``least_repeats`` times its period or more. Collapsed texts have single spaces between words. Null
    counts as the empty text.
    """

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [collapse(texts, least_length, least_repeats) for texts in groups(batch)]
            yield pa.concat_arrays(parts) if parts else collapse(pa.array([], pa.string()), least_length, least_repeats)

    return find(F.col(text))
