"""Quality rules whose cut-offs are learned under a proven limit on wrong rejections.

A document is measured by plain counts. A rule rejects it when a measure, in per cent, reaches a
cut-off. Labelled documents decide the cut-offs, separately for each stratum, such as a language:

* Each rule tries its cut-offs from the highest down. A cut-off is safe if so few good labelled
  documents reach it that, by the exact binomial distribution, a true share of wrong rejections
  above ``risk`` would almost never show so few. The first unsafe one ends the search.
* The tests of all rules and strata share ``error``, the chance that any of the safe cut-offs is
  wrong (Bonferroni); cut-offs of one rule are tried in a fixed order and need no further share.
* The rules of a stratum share ``risk``, so that together they reject no more than that.
* Of the safe cut-offs, the one that best tells bad documents from good ones is taken, unless it
  wins less than it may cost.

A stratum with too few labelled documents to prove anything has no cut-offs. Everything is
DataFrame functions; texts stay in their rows and are read once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from umbral.llm.common import WORD, stored, text_or_empty

SYMBOL = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ALL_COUNTS = [*COUNTS, "n_lines", "n_capitals"]
# What the rules measure, in per cent.
MEASURES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words of an array lie in a window of three that the array has twice or more."""
    last = F.size(words) - 2
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    places = lambda: F.sequence(F.lit(0), last - 1)

    def covered(in_order: Column) -> Column:
        same = lambda x, k: F.get(in_order, k)["h"] == x["h"]
        twice = F.transform(F.filter(in_order, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
        return let(twice, lambda at: F.size(F.array_distinct(F.concat(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))))

    def among(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < last, let(in_order, covered)).otherwise(0)

    return F.when(last < 2, 0).otherwise(let(F.transform(places(), window), among))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with whole numbers about each text in place of it; null counts as a text without words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals``, ``n_lines`` (with a
    word), ``n_dup_lines`` (of these, equal to an earlier one), ``n_repeat_words`` (see :func:`repeated_words`).
    """
    whole = text_or_empty(text)
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    of_words = lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words"))
    of_lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    signs = [F.regexp_count(whole, F.lit(kind)).alias(name) for name, kind in (("n_symbols", SYMBOL), ("n_capitals", "[A-Z]"))]
    others = [f"`{c}`" for c in docs.columns if c != text]
    counted = docs.select(*others, let(words, of_words).alias("__words"), let(lines, of_lines).alias("__lines"), *signs)
    return counted.select(*others, "__words.*", "__lines.*", "n_symbols", "n_capitals").withColumns({c: F.col(c).cast("bigint") for c in ALL_COUNTS})


def base_failed() -> Column:
    """Under 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def percents() -> Column:
    """The measures as an array of structs of ``measure`` and ``level`` (0 to 100)."""
    share = lambda part, whole: F.least(F.lit(100), F.coalesce(F.floor(100 * F.col(part) / F.nullif(F.col(whole), F.lit(0))), F.lit(0))).cast("int")
    return F.array(*[F.struct(F.lit(name).alias("measure"), share(*of).alias("level")) for name, of in MEASURES.items()])


def most_allowed(n: Column, risk: float, error: Column) -> Column:
    """Most rejections among ``n`` good documents that still prove a true share of at most ``risk``.

    That is the greatest k with P(X <= k) <= ``error`` for X binomial with ``n`` and ``risk``; -1 if
    there is none. Probabilities are added as logarithms, so they don't vanish for great ``n``.
    """
    odds = math.log(risk / (1 - risk))
    none = n * math.log(1 - risk)
    start = F.struct(none.alias("term"), none.alias("total"), F.when(none <= F.log(error), 0).otherwise(-1).cast("bigint").alias("most"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((n - k + 1) / k) + odds
        total = F.greatest(state["total"], term) + F.log1p(F.exp(-F.abs(state["total"] - term)))
        return let(F.struct(term.alias("term"), total.alias("total")), lambda s: F.struct(s["term"], s["total"], F.when(s["total"] <= F.log(error), k).otherwise(state["most"]).alias("most")))

    upto = F.floor(n * risk).cast("bigint")  # beyond the mean, nothing is proven
    ks = F.when(upto > 0, F.sequence(F.lit(1).cast("bigint"), upto)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(ks, start, add, lambda s: s["most"])


def safe_cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The cut-offs of each stratum: ``stratum``, ``cutoffs`` (a map from measure to the least level rejected).

    ``labelled`` has ``stratum``, ``good`` (boolean) and ``measures`` as :func:`percents` gives them.
    Measures without a useful safe cut-off are absent from the map.
    """
    levels = labelled.select("stratum", "good", F.inline("measures")).groupBy("stratum", "measure", "level")
    # Up to 101 levels of each measure in a stratum.
    levels = stored(levels.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")), "label-levels")
    group = Window.partitionBy("stratum", "measure")
    reached = group.orderBy(F.desc("level"))
    tried = levels.select("stratum", "measure", "level", *[F.sum(x).over(reached).alias(x) for x in ("good", "bad")], *[F.sum(x).over(group).alias(f"all_{x}") for x in ("good", "bad")])
    tests = levels.select("stratum", "measure").distinct().agg(F.count(F.lit(1)).alias("tests"))
    groups = tried.select("stratum", "all_good", "measure").distinct().crossJoin(tests)  # one row
    limits = groups.select("stratum", "measure", most_allowed(F.col("all_good"), risk / len(MEASURES), F.lit(error) / F.col("tests")).alias("most"))
    limited = tried.alias("t").join(limits.alias("m"), F.col("t.stratum").eqNullSafe(F.col("m.stratum")) & (F.col("t.measure") == F.col("m.measure")))
    gain = F.col("bad") / F.greatest("all_bad", F.lit(1)) - F.col("good") / F.greatest("all_good", F.lit(1))
    safe = limited.where((F.col("good") <= F.col("most")) & (F.col("level") > 0)).select("t.stratum", "t.measure", "level", gain.alias("gain")).where(F.col("gain") > risk / len(MEASURES))
    best = safe.groupBy("stratum", "measure").agg(F.max(F.struct("gain", "level")).alias("best"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "best.level"))).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", stratum: str = "lang", label: str = "quality", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: ``id``, the counts of its text, ``base_failed``, ``rejected_by`` (measures) and ``kept``.

    A document stays if it passes the base rules and reaches no cut-off of its stratum. Labels are 1
    for good and 0 for bad; others, and those without an id, are ignored. Only labelled documents
    that pass the base rules count. Null is a stratum of its own; repeated rows are judged alike.
    """
    counted = with_counts(docs.select(F.col(id).alias("id"), F.col(stratum).alias("stratum"), F.col(text).alias("text")))
    measured = stored(counted.withColumn("base_failed", base_failed()).withColumn("measures", percents()), "text-counts")
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).select(F.col(id).alias("id"), (F.col(label) == 1).alias("good")).distinct()
    cutoffs = stored(safe_cutoffs(measured.where("NOT base_failed").join(known, "id"), risk, error), "cutoffs")
    both = measured.alias("d").join(cutoffs.alias("c"), F.col("d.stratum").eqNullSafe(F.col("c.stratum")), "left")
    over = F.filter("measures", lambda m: m["level"] >= F.element_at("cutoffs", m["measure"]))
    judged = both.withColumn("rejected_by", F.coalesce(F.transform(over, lambda m: m["measure"]), F.array().cast("array<string>")))
    return judged.select(F.col("id").alias(id), *COUNTS, "base_failed", "rejected_by", (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"))
