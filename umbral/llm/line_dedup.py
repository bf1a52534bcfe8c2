"""Delete passages that a document shares with an earlier one, by aligning their lines.

A run is as few consecutive lines as reach a number of words that makes them rare, counted from
each line forwards and backwards. Whatever longer passage two documents share consists of such
runs. Each run is linked to the earliest document that holds it, so a run shared by many
documents costs as many links, not pairs of all. The runs that a document shares with one
earlier document are aligned by patience: those that occur once in both form the longest
sequence in the same order, then repeated runs fill the gaps. The lines of the aligned runs are
deleted from the later document.

Runs are taken at several sizes, each four times the one before, and aligned size by size. So a
long passage meets the earliest document that has it in one piece, even if others have parts of
it earlier and in another order. The whole text counts as a run too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from umbral.llm.common import in_parts, stored, text_or_empty
from umbral.operators.membership import may_be_among

RUNS = "array<struct<key:binary,scale:int,start:int,end:int,once:boolean>>"
TYPE = pa.list_(pa.struct({"key": pa.binary(), "scale": pa.int32(), "start": pa.int32(), "end": pa.int32(), "once": pa.bool_()}))
CUT = pa.struct({"text": pa.string(), "deleted": pa.list_(pa.int32())})
WHOLE = -1  # scale of the run that is the whole text
PRIME, BASE = (1 << 127) - 1, 0x5DEECE66D1CE4E5B9
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: scripts without spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")


def word_count(line: str) -> int:
    """Words of a line; three characters of a script without spaces count as one."""
    return len(line.split()) + (0 if line.isascii() else len(UNSPACED.findall(line)) // 3)


def shortest_runs(total: list[int], least_words: int) -> list[tuple[int, int]]:
    """First line and end of each shortest run of ``least_words`` that starts or ends with a line, given the running ``total`` of the lines' words."""
    runs = set()
    for i in range(len(total) - 1):
        end = bisect_left(total, total[i] + least_words)
        if end < len(total):
            runs.add((i, end))
        start = bisect_right(total, total[i + 1] - least_words) - 1
        if start >= 0:
            runs.add((start, i + 1))
    # No shortest run lies inside another one with lines to spare on both sides, so start and end together order them.
    return sorted(runs, key=sum)


def run_keys(text: str, least_words: int) -> list[dict]:
    """A row for each run: ``key`` (128-bit hash of its lines, its scale and how often the run came before), ``scale``,
    ``start`` and ``end`` among the lines with words, ``once`` (it does not recur)."""
    lines = [" ".join(line.split()) for line in text.split("\n") if line.strip()]
    total = [0, *accumulate(map(word_count, lines))]
    if total[-1] < least_words:
        return []
    runs, scale = [(WHOLE, 0, len(lines))], 0
    while total[-1] >= least_words * 4**scale:
        runs += [(scale, start, end) for start, end in shortest_runs(total, least_words * 4**scale)]
        scale += 1
    # Sums by powers give the hash of any stretch of lines in constant time.
    sums, powers = [0], [1]
    for line in lines:
        sums.append((sums[-1] * BASE + xxhash.xxh3_128_intdigest(line.encode())) % PRIME)
        powers.append(powers[-1] * BASE % PRIME)
    hashes = [(scale, (sums[end] - sums[start] * powers[end - start]) % PRIME) for scale, start, end in runs]
    times, seen, rows = Counter(hashes), Counter(), []
    for (scale, start, end), run in zip(runs, hashes):
        key = xxhash.xxh3_128_digest(b"%d %d %d" % (*run, seen[run]))
        seen[run] += 1
        rows.append({"key": key, "scale": scale, "start": start, "end": end, "once": times[run] == 1})
    return rows


def longest_in_order(matches: list[tuple[int, int]]) -> list[int]:
    """Places in ``matches``, sorted by their first number, of the longest run whose second number rises."""
    tails, ends, previous = [], [], []
    for i, (_, there) in enumerate(matches):
        k = bisect_left(tails, there)
        tails[k : k + 1], ends[k : k + 1] = [there], [i]
        previous.append(ends[k - 1] if k else -1)
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = previous[i]
    return chain[::-1]


def aligned_runs(matches: list[dict]) -> list[tuple[int, int]]:
    """Start and end of the runs to delete from the later document, given those of one scale that it shares with one earlier document."""
    rows = sorted({(m["start"] + m["end"], m["there"], m["once"], m["start"], m["end"]) for m in matches})
    anchors = [r for r in rows if r[2]]
    anchors = [anchors[i] for i in longest_in_order([r[:2] for r in anchors])]
    gaps = defaultdict(list)
    starts = [a[0] for a in anchors]
    for r in rows:
        k = bisect_left(starts, r[0])
        low = anchors[k - 1][1] if k else -1
        high = anchors[k][1] if k < len(anchors) else float("inf")
        if not r[2] and low < r[1] < high:
            gaps[k].append(r)
    aligned = anchors + [own[i] for own in gaps.values() for i in longest_in_order([r[:2] for r in own])]
    return [r[3:] for r in aligned]


def covered_lines(runs: list[tuple[int, int]]) -> list[int]:
    """Numbers of the lines that lie in any of the runs, rising."""
    lines, reached = [], 0
    for start, end in sorted(runs):
        lines += range(max(start, reached), end)
        reached = max(reached, end)
    return lines


def lines_to_delete(matches: list[dict]) -> list[int]:
    """Lines of a document that lie in runs aligned with an earlier document, given all runs it shares with any."""
    together = defaultdict(list)
    for m in matches:
        together[m["other"], m["scale"]].append(m)
    return covered_lines([run for own in together.values() for run in aligned_runs(own)])


def without_lines(text: str, lost: list[int]) -> dict:
    """The text without the lines ``lost``, numbered among those with words, and their numbers among all lines."""
    lines = text.split("\n")
    filled = [n for n, line in enumerate(lines) if line.strip()]
    gone = [filled[n] for n in lost]
    left = set(gone)
    return {"text": "\n".join(line for n, line in enumerate(lines) if n not in left), "deleted": gone}


def text_key(text: str) -> Column:
    """Tells apart rows that share an id."""
    return F.xxhash64(F.col(text))


def shared_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = 15) -> DataFrame:
    """Documents that lose lines: ``id``, ``text_key`` and ``lines``, the numbers of those lines from 0, among lines with words.

    A document is earlier if its id is smaller. Rows that repeat an id take no lines from
    each other; rows without an id neither lose lines nor take any from others.
    """

    @F.arrow_udf(RUNS)
    def keys(texts: pa.Array) -> pa.Array:
        return in_parts(lambda part: [run_keys(t, least_words) for t in part], TYPE, texts)

    found = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), text_key(text).alias("text_key"), F.inline(keys(text_or_empty(text))))
    runs = stored(found, "runs")
    place = F.struct("id", (F.col("start") + F.col("end")).alias("there"), "once")
    first = runs.groupBy("key").agg(F.min(place).alias("first"), F.max("id").alias("last")).where("last > first.id")
    matches = runs.join(stored(first.select("key", "first"), "first-runs"), "key").where("id > first.id")
    match = F.struct("scale", "start", "end", "first.there", (F.col("once") & F.col("first.once")).alias("once"), F.col("first.id").alias("other"))

    @F.arrow_udf("array<int>")
    def deleted(documents: pa.Array) -> pa.Array:
        return in_parts(lambda part: [lines_to_delete(matches) for matches in part], pa.list_(pa.int32()), documents)

    # At each scale a document has at most twice as many matches as lines.
    grouped = matches.groupBy("id", "text_key").agg(F.collect_list(match).alias("matches"))
    return grouped.select("id", "text_key", deleted("matches").alias("lines")).where("size(lines) > 0")


def drop_shared_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = 15) -> DataFrame:
    """``docs`` with the passages that an earlier document has too deleted from ``text``, and the column ``deleted_lines`` added.

    ``deleted_lines`` has the numbers of the lines deleted, from 0, and is empty where a text is
    unchanged. A document all of whose lines go keeps its row with an empty text; null texts
    stay null. A column of ``docs`` named ``deleted_lines`` is replaced. ``docs`` is read three
    times; only texts that may lose lines are shuffled.
    """
    lost = stored(shared_lines(docs, id, text, least_words), "deleted-lines").select(F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("lines").alias("__lines"))
    hashed = lost.select(F.xxhash64("__id", "__key").alias("key"))
    flagged = may_be_among(docs.drop("deleted_lines"), hashed, F.xxhash64(F.col(id), text_key(text)), "__may")

    @F.arrow_udf("struct<text:string,deleted:array<int>>")
    def cut(texts: pa.Array, lines: pa.Array) -> pa.Array:
        both = lambda *part: [without_lines(t, gone) if gone else {"text": t, "deleted": []} for t, gone in zip(*part)]
        return in_parts(both, CUT, texts, lines)

    apart = flagged.where("NOT __may").withColumn("deleted_lines", F.array().cast("array<int>")).drop("__may")
    joined = flagged.where("__may").join(lost, (F.col(id) == F.col("__id")) & (text_key(text) == F.col("__key")), "left")
    changed = joined.withColumn("__cut", cut(text, "__lines")).withColumns({text: F.col("__cut.text"), "deleted_lines": F.col("__cut.deleted")})
    return apart.unionByName(changed.drop("__may", "__id", "__key", "__lines", "__cut"))
