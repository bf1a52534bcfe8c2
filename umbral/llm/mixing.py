"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Every document gets an exponential key scaled by its quality weight; the smallest keys are taken
first. A source whose target exceeds its size is first taken whole as often as it fits, and
only the rest is selected by key, as far as the running sum of sizes reaches.

Only the row at which a source's running sum reaches its target is searched for. Every row then
compares itself with that one, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from umbral.llm.common import WORD, stored, text_or_empty

BINS_PER_E = 512  # bins of keys while these grow by the factor e
LEAST_WEIGHT = 0.01


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``.

    The sources, by code point and null last, take ``weights`` in turn and share the total
    size. A target stops at ``most_epochs`` times its source's size; what is over goes to the
    others by weight. The table has a row for each source, so its windows stay small.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("w", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)).withColumn("cap", F.col("source_size") * most_epochs)
    by_cap = Window.orderBy(F.col("cap") / F.col("w"), F.asc_nulls_last("source"))
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("w").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # Share of one unit of weight once the sources before this one stand at their caps; the true one is the highest.
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - capped) / others)
    share = F.max("level").over(everything) * F.col("w")
    return levels.select("source", "source_size", F.least(F.col("cap").cast("double"), share).alias("target"))


def key_bin(key: Column) -> Column:
    """Number of a sampling key's bin, rising with the key.

    Bins are even in the key's logarithm. Keys are exponential at a rate that is the quality
    weight, so whatever the weights are, a bin expects at most 1 / (e * ``BINS_PER_E``) of a source.
    """
    return F.floor(F.log(key) * BINS_PER_E)


def boundary_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source the last row, in order of ``key`` and ``row``, before which fewer words than ``wanted`` lie.

    The search narrows from a bin of keys to one key, to one stored part of its rows and to the
    row, so no task orders more than a sliver of a source, however many rows are equal. Returns
    ``from``, ``wanted``, ``before`` (words before the row), ``words`` (its own) and ``at_key``, ``at_row``.
    """
    found = wanted.select("from", "wanted", F.lit(0).cast("bigint").alias("before"))
    same = F.col("source").eqNullSafe(F.col("from"))
    ats: list[str] = []
    for level in ("bin", "key", "part", "row"):
        sums = rows.join(found, same).groupBy("from", "wanted", "before", *ats, level).agg(F.sum("size").alias("words"))
        earlier = Window.partitionBy("from").orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        reached = sums.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(earlier), F.lit(0))).where("before < wanted")
        last = reached.groupBy("from", "wanted", *ats).agg(F.max(F.struct(level, "before", "words")).alias("last"))
        found = stored(last.select("from", "wanted", *ats, F.col(f"last.{level}").alias(f"at_{level}"), "last.before", "last.words"), f"mix-{level}").drop(*(["words"] if level != "row" else []))
        same = same & (F.col(level) == F.col(f"at_{level}"))
        ats.append(f"at_{level}")
    return found


def _taken(docs: DataFrame, carried: list[str], id: str, source: str, text: str, quality: Column | None, seed: int) -> DataFrame:
    """The columns ``carried`` of every row, as ``doc``, with its ``size``, ``source_size``, ``target`` and ``copies``."""
    weight = F.greatest(F.lit(LEAST_WEIGHT), F.lit(1.0) if quality is None else quality)
    chance = (F.pmod(F.xxhash64(F.lit(seed), F.col(id), F.col(text)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"),
        F.col(source).alias("source"),
        F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("bigint").alias("size"),
        (-F.log(chance) / weight).alias("key"),
        # Tells equal rows apart; once stored, it stays the same.
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(keyed, "mix-rows").withColumns({"bin": key_bin(F.col("key")), "part": F.shiftright("row", 33)})
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    plan = targets.select(F.col("source").alias("from"), "source_size", "target", epochs.alias("epochs")).withColumn("wanted", F.col("target") - F.col("epochs") * F.col("source_size"))
    ends = boundary_rows(rows, plan).drop("wanted").withColumnRenamed("from", "of")
    plan = stored(plan.join(ends, F.col("from").eqNullSafe(F.col("of")), "left").drop("of"), "mix-plan")

    # The row at the boundary is selected if more than half of it is wanted.
    at_end = (F.col("row") == F.col("at_row")) & (F.col("before") + F.col("words") / 2 < F.col("wanted"))
    selected = (F.col("key") < F.col("at_key")) | (F.col("key") == F.col("at_key")) & ((F.col("row") < F.col("at_row")) | at_end)
    copies = F.col("epochs") + F.coalesce(selected, F.lit(False)).cast("bigint")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("from"))).select("doc", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", quality: Column | None = None, seed: int = 1) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``size`` (words), ``source_size``, ``target``, ``copies``, ``taken`` (words).

    ``quality`` is a weight of 0 to 1, 1 for all if left out; documents of twice the weight are
    selected about twice as readily. The selection depends on ids, texts, weights and ``seed``
    alone, so reruns agree; of equal rows, any may be the ones selected. Null texts have size 0;
    null is a source of its own. Ids may be null or repeated.
    """
    rows = _taken(docs, [id], id, source, text, quality, seed)
    return rows.select(F.col(f"doc.`{id}`").alias(id), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", quality: Column | None = None, seed: int = 1) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, each as often as ``mix`` takes it."""
    rows = _taken(docs, docs.columns, id, source, text, quality, seed).where("copies > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))).select("doc.*")
