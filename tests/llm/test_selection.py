"""Quality rules, importance resampling and run detection against plain versions of themselves.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from umbral.llm import queries, quality_rules
from umbral.llm.importance import resample
from umbral.llm.periodic import find_runs, repeated_stretches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
rnd = random.Random(5)
SENTENCES = [" ".join(rnd.choice(["ka", "lo", "Mi", "né", "|", "#x", "42"]) for _ in range(rnd.randint(0, 90))) for _ in range(40)]
TEXTS = [
    *SENTENCES,
    None,
    "",
    " \n\t ",
    "one two",
    "a b c a b c",
    "go " * 70,
    "again and\nagain and\n\n \nagain and",
    "x\x00y Ünïcödé 日本語　wide\x1fsign",
    "\n".join(SENTENCES[:8] * 6),
    "the same few words over and " * 12 + "end",
]
DOCS = "doc_id bigint, text string, lang string, id string, measures int, stratum string, rank int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, some repeated, with extra columns whose names the operators use themselves."""
    rows = [(i, text, "en" if i % 2 else None, "i", 1, "s", 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "en", "i", 1, "s", 2)], DOCS)


def test_text_counts(docs):
    found = quality_rules.with_counts(docs.select("doc_id", "text")).where("doc_id IS NOT NULL").collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = TEXTS[row["doc_id"]] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (row["n_symbols"], row["n_capitals"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(re.findall("[A-Z]", text)))
        assert (row["n_lines"], row["n_dup_lines"]) == (len(lines), len(lines) - len(set(lines)))


def test_allowed_rejections_follow_the_exact_binomial_distribution(spark):
    def most(n: int, risk: float, error: float) -> int:
        ways = lambda k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        chance, k = 0.0, -1
        while k < n and (chance := chance + math.exp(ways(k + 1) + (k + 1) * math.log(risk) + (n - k - 1) * math.log(1 - risk))) <= error:
            k += 1
        return k

    sizes = [0, 1, 44, 45, 200, 1000, 5000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n bigint")
    for risk, error in ((0.05, 0.1), (0.0125, 0.003)):
        got = {r["n"]: r["most"] for r in rows.select("n", quality_rules.most_allowed(F.col("n"), risk, F.lit(error)).alias("most")).collect()}
        assert got == {n: most(n, risk, error) for n in sizes}
    many = rows.select(quality_rules.most_allowed(F.lit(3_000_000), 0.05, F.lit(0.01)).alias("most")).first()["most"]
    assert 148_500 < many < 150_000


def test_rules_are_learned_only_where_enough_labels_prove_them(spark, docs):
    sentence = lambda k, odd: " ".join(f"w{k * 100 + j}{odd}" for j in range(60))
    rows = [(k, sentence(k, "##" if k % 4 == 0 else ""), "en" if k < 2400 else "fr") for k in range(2440)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = labelled.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    judged = {r["doc_id"]: r for r in quality_rules.judge(labelled, labels).collect()}
    assert {k for k, r in judged.items() if not r["kept"]} == {k for k, _, lang in rows if k % 4 == 0 and lang == "en"}
    assert judged[0]["rejected_by"] == ["symbols"]

    odd = quality_rules.judge(docs, labels.limit(0))
    assert odd.columns == ["doc_id", *quality_rules.COUNTS, "base_failed", "rejected_by", "kept"]
    rows = odd.collect()
    assert len(rows) == docs.count() and all(r["kept"] != r["base_failed"] for r in rows)
    assert {r["doc_id"] for r in rows if r["n_words"] >= 50 and r["base_failed"]} >= {TEXTS.index("go " * 70)}
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


def plain_resample(rows: list[tuple[int, str | None]], target: list[str], longest: int, buckets: int, percent: int, least: int) -> Counter:
    lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    bucket = lambda words: [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    of, aim = [bucket(split(text)) for _, text in rows], Counter(b for text in target for b in bucket(split(text)))
    corpus = Counter(b for own in of for b in own)
    s, t = sum(corpus.values()) + buckets, sum(aim.values()) + buckets
    out = []
    for (i, text), own in zip(rows, of, strict=True):
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s / ((corpus[b] + 1) * t))) for b in own)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append((i, len(split(text)), len(own), weight, score))
    enough = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = len(enough) * percent // 100
    return Counter([(*r, None) for r in out if r[1] < least] + [(*r, k + 1 if k < drawn else None) for k, r in enumerate(enough)])


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_resampling(spark, docs, longest):
    target = spark.createDataFrame([("Ka lo, ka lo!",), (None,), ("Ünïcödé mi 42",)], "text string")
    got = resample(docs, target, percent=40, longest=longest, buckets=50, least_words=5)
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert Counter(map(tuple, got.collect())) == plain_resample(rows, ["Ka lo, ka lo!", "Ünïcödé mi 42"], longest, 50, 40, 5)


def test_resampling_without_rows(docs):
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).count() == docs.count()


def plain_runs(words: list, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // repeats + 1):
        same, start = [a == b for a, b in zip(words, words[period:], strict=False)], 0
        while start < len(same):
            end = start
            while end < len(same) and same[end]:
                end += 1
            length = end - start + period
            shorter = (words[start : start + length - d] == words[start + d : start + length] for d in range(1, period))
            if end > start and length >= max(least, repeats * period) and not any(shorter):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_by_every_period():
    pick = random.Random(3)
    for _ in range(1500):
        texts = []
        for _ in range(pick.randint(1, 4)):
            text = [pick.choice("abc") for _ in range(pick.randint(0, 12))]
            for _ in range(pick.randint(0, 3)):
                text += ([pick.choice("ab") for _ in range(pick.randint(1, 5))] * 9)[: pick.randint(1, 30)]
            texts.append(text)
        starts = np.cumsum([0, *map(len, texts)])
        got = find_runs(np.array([ord(c) for text in texts for c in text], np.int64), np.repeat(np.arange(len(texts)), np.diff(starts)))
        assert got.tolist() == [[s + at, n, p] for at, text in zip(starts.tolist(), texts, strict=False) for s, n, p in plain_runs(text)]


def test_repeated_stretches_are_collapsed(docs):
    rows = docs.select("text", repeated_stretches("text").alias("found")).collect()
    digests = queries.periodic_run_digests(docs).collect()
    for row, digest in zip(rows, digests, strict=True):
        words, found = WORD.findall(row["text"] or ""), row["found"]
        runs = plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found["n_words"], [tuple(r) for r in found["runs"]], found["collapsed"]) == (len(words), runs, collapsed)
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digest)[1:6] == (len(runs), *top, 1000 * top[1] // top[2] if runs else None)
        assert tuple(digest)[6:] == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed))
    assert docs.limit(0).select(repeated_stretches("text")).count() == 0
